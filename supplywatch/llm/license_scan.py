"""License notices in documents, by diagonal voting.

Every run of three words in a document is joined by its hash to the places where the
same run stands in a license template. A match at word p of the document and word q
of the template votes for the diagonal p - q, which is where the template would start.
A phrase stands in the document exactly where one diagonal has all of the phrase's
votes. Longer notices may have words added or missing, which moves later votes to a
neighbouring diagonal, so nearby diagonals are merged before their votes are counted.

One word more or less can make another license of a notice ("GNU Lesser General Public
License"). The words of a found span that tell licenses apart are therefore compared with
the template's, and the span counts only if both name the same license.

Only built-in expressions are used. The exploded runs go through a broadcast join with
the small template table, so nothing but the matches is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplywatch.llm.grams import NOT_ALPHANUMERIC, gram_hashes, lower_ascii, words

GRAM_WORDS = 3
#: Diagonals at most this far apart belong to one copy of a notice.
NEIGHBOURS = 3
#: A notice is found if this share of its runs of words is there.
MIN_COVERAGE = 0.7

#: Phrases that name a license; each place where one stands word by word counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Sentences by which common licenses are known, as they stand in source files or in the license itself.
#: They may be slightly changed in a document.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file you can obtain one at": "mpl-2",
    "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
    "compile sell or distribute this software either in source code form or as a compiled binary": "unlicense",
    "has waived all copyright and related or neighboring rights to": "cc0",
    "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of "
    "his or her rights to the work worldwide under copyright law": "cc0",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "bsl-1",
    "this software is provided as is without any express or implied warranty in no event will the authors be held "
    "liable for any damages arising from the use of this software": "zlib",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "permission is granted to copy distribute and or modify this document under the terms of the gnu free "
    "documentation license": "gfdl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation": "agpl",
} | {
    f"this work is licensed under a creative commons attribution {terms}{version} license": label
    for version in ("4 0 international", "3 0 unported")
    for terms, label in {
        "": "cc-by",
        "noncommercial ": "cc-by-nc",
        "non commercial ": "cc-by-nc",
        "noderivatives ": "cc-by-nd",
        "no derivatives ": "cc-by-nd",
        "noderivs ": "cc-by-nd",
        "sharealike ": "cc-by-sa",
        "share alike ": "cc-by-sa",
        "noncommercial sharealike ": "cc-by-nc-sa",
        "non commercial share alike ": "cc-by-nc-sa",
        "noncommercial noderivatives ": "cc-by-nc-nd",
        "non commercial no derivatives ": "cc-by-nc-nd",
        "noncommercial noderivs ": "cc-by-nc-nd",
    }.items()
}

#: Identifiers that follow ``SPDX-License-Identifier:`` in source files, without what may come after them.
SPDX_IDS = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc", "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense", "CC0-1.0": "cc0", "BSL-1.0": "bsl-1", "Zlib": "zlib", "EPL-1.0": "epl", "EPL-2.0": "epl",
    "GFDL-1.3": "gfdl", "GPL-2.0": "gpl", "GPL-3.0": "gpl", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl",
} | {
    f"{name}-{version}": name.lower()
    for name in ("CC-BY", "CC-BY-NC", "CC-BY-ND", "CC-BY-SA", "CC-BY-NC-SA", "CC-BY-NC-ND")
    for version in ("3.0", "4.0")
}

#: Words, alone or with the next one, that tell a license from others with nearly the same notice.
TELLING = {
    "apache": "apache", "version 1": "version 1", "gnu": "gnu", "affero": "affero",
    "lesser": "lesser", "library general": "lesser", "creative": "creative",
    "nc": "nc", "noncommercial": "nc", "non commercial": "nc",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "no derivatives": "nd", "no derivative": "nd", "no derivs": "nd",
    "sa": "sa", "sharealike": "sa", "share alike": "sa",
}


def telling_words(words: Column) -> Column:
    """Place and meaning of every word in ``TELLING``, in order."""
    firsts = sorted({phrase.split()[0] for phrase in TELLING})
    meaning = F.create_map(*(F.lit(x) for pair in TELLING.items() for x in pair))
    few = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(firsts), F.struct(i.alias("at"), w.alias("word"), F.get(words, i + 1).alias("next")))),
        lambda x: x.isNotNull(),
    )
    named = F.transform(
        few, lambda x: F.struct(x["at"].alias("at"), F.coalesce(meaning[x["word"]], meaning[F.concat_ws(" ", x["word"], x["next"])]).alias("name"))
    )
    return F.filter(named, lambda x: x["name"].isNotNull())


#: What is known of a template besides its runs of words.
TEMPLATE = ["template", "label", "phrase", "base", "runs", "names"]


def _names(telling: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(telling, lambda x: x["name"])))


def license_templates(spark: SparkSession) -> DataFrame:
    """The notices and SPDX lines that are known by default: ``template``, ``label``, ``exact``.

    A notice that is not ``exact`` may have words added, missing or changed in a document.
    """
    rows = [(text, label, False) for text, label in NOTICES.items()]
    rows += [(f"SPDX-License-Identifier: {name}", label, True) for name, label in SPDX_IDS.items()]
    return spark.createDataFrame(rows, "template string, label string, exact boolean")


def template_grams(templates: DataFrame) -> DataFrame:
    """One row per run of words of each phrase and template: its hash and place, with its number of runs and telling words."""
    phrases = templates.sparkSession.createDataFrame(
        [(text, label, True, True) for text, label in PHRASES.items()], "template string, label string, phrase boolean, base boolean"
    )
    others = templates.select("template", "label", F.col("exact").alias("phrase"), F.lit(False).alias("base")).distinct()
    split = words(lower_ascii(F.col("template")), NOT_ALPHANUMERIC)
    grams = gram_hashes(split, GRAM_WORDS)
    described = phrases.unionByName(others).withColumn("runs", F.size(grams)).withColumn("names", _names(telling_words(split)))
    return described.select(*TEMPLATE, F.posexplode_outer(grams).alias("template_at", "gram"))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """License phrases and notices of every document.

    ``templates`` replaces :func:`license_templates`; a template needs three words at least.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the phrases;
    ``labels`` adds notices; ``score`` is the largest share of any template that is there.
    A null text has no words. Repeated rows each get their own, equal, result, also when
    one id has several texts. Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    split = keyed.select("doc_id", "text_key", words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("words"))
    # the default templates have some 1,500 runs of words; how many a table handed in has is for Spark to see
    grams = F.broadcast(template_grams(license_templates(docs.sparkSession))) if templates is None else template_grams(templates)
    votes = (
        split.select("doc_id", "text_key", F.posexplode_outer(gram_hashes(F.col("words"), GRAM_WORDS)).alias("at", "gram"))
        .join(grams, "gram")
        .withColumn("diagonal", F.col("at") - F.col("template_at"))
        .groupBy("doc_id", "text_key", *TEMPLATE, "diagonal")
        .agg(F.count_distinct("template_at").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    own = Window.partitionBy("doc_id", "text_key", "template", "label").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(own)
    # a phrase never merges: its places are told apart and counted one by one
    copies = (
        votes.withColumn("begins", (F.col("phrase") | gap.isNull() | (gap > NEIGHBOURS)).cast("int"))
        .withColumn("copy", F.sum("begins").over(own))
        .groupBy("doc_id", "text_key", *TEMPLATE, "copy")
        .agg(
            F.min("diagonal").alias("start"),
            F.sum("votes").alias("votes"),
            F.min("first").alias("first"),
            (F.max("last") + GRAM_WORDS - 1).alias("last"),
        )
        .withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
    )
    whole = F.col("phrase") & (F.col("votes") == F.col("runs"))
    base = F.col("base") & whole
    likely = ~F.col("phrase") & (F.col("coverage") >= MIN_COVERAGE)
    per_doc = copies.groupBy("doc_id", "text_key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("phrases"),
        F.collect_set(F.when(whole, F.col("label"))).alias("exact"),
        F.collect_list(F.when(likely, F.struct("label", "names", "first", "last"))).alias("notices"),
        F.max("coverage").alias("score"),
    )
    counted = split.select(
        F.col("doc_id").alias("id"),
        F.col("text_key").alias("key"),
        F.size("words").cast("long").alias("n_words"),
        telling_words(F.col("words")).alias("telling"),
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return counted.join(per_doc, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", "phrases").alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("exact", _verified(F.col("notices"), F.col("telling"))))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _verified(notices: Column, telling: Column) -> Column:
    """Labels of the notices whose span in the document has the same telling words as the template."""

    def same_license(notice: Column) -> Column:
        return _names(F.filter(telling, lambda x: x["at"].between(notice["first"], notice["last"]))) == notice["names"]

    return F.transform(F.filter(notices, same_license), lambda notice: notice["label"])


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents of ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
