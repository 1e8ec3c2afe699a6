"""Benchmark leaks, license phrases and the source mixture against plain computations."""

from __future__ import annotations

import random
import re

import pytest

from supplywatch.llm import decontamination, license_scan, mixture
from tests.llm.rows import edited, frame, passage, texts


def test_benchmark_leaks_equal_exact_containment(spark):
    rng = random.Random(4)
    items = [passage(rng, n) for n in (4, 5, 9, 20, 40, 60, 3)] + [None, ""]
    rows = texts(seed=4, families=3)
    for item in items[:7]:
        for changes in (0, 1, 3):
            rows.append(f"{passage(rng, 300)}\n{edited(rng, item, changes).upper()} {passage(rng, 2000)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def shingles(text: str | None) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i : i + n]) for n in (3, 4, 5) for i in range(len(words) - n + 1)}

    def item_shingles(text: str | None) -> set:
        n = min(5, len((text or "").split()))
        return {s for s in shingles(text) if len(s) == n}

    expected = {
        (d, i)
        for i, item in enumerate(items)
        for d, text in enumerate(rows)
        if item_shingles(item) and 10 * len(item_shingles(item) & shingles(text)) >= 8 * len(item_shingles(item))
    }
    docs = frame(spark, rows)
    found = decontamination.contaminated_pairs(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(expected)
    assert {i for _, i in expected} == set(range(7))
    assert decontamination.contaminated_pairs(docs, benchmark.limit(0)).count() == 0
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(rows))) - {d for d, _ in expected}


def test_a_full_source_takes_no_empty_documents_again(spark):
    rows = [(i, "two words" if i % 2 else "", "a") for i in range(40)] + [(100 + i, "w " * 9, "b") for i in range(40)]
    mixed = mixture.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert max(r.copies for r in mixed) <= 2


def test_license_phrases_and_notices(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "bsd").replace("source", "any source")
    rows = [
        "Under the MIT license. under, the mit (license) CC-BY-NC",
        "apache license version 2.0 and apache license version 3",
        "under the mit", "MIT license", notice, None, "", "éapache license version 2 cc by nc cc by nc",
    ]
    found = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (at, label)
            for phrase, label in license_scan.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[4].labels == "bsd"
    assert 0 < found[4].score < 1


def test_notices_of_similar_licenses_are_told_apart(spark):
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    free = "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
    file = 'Licensed under the {} License, Version {} (the "License"); you may not use this file except in compliance with the License.'
    expected = {
        work.format(""): "cc-by",
        work.format("-NonCommercial"): "cc-by-nc",
        work.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        work.format("-NoDerivatives"): "cc-by-nd",
        work.format("-ShareAlike"): "cc-by-sa",
        work.format(" Non-Commercial Share-Alike"): "cc-by-nc-sa",
        free.format("program", "GNU General Public License"): "gpl",
        free.format("library", "GNU General Public License"): "gpl",
        free.format("program", "GNU Lesser General Public License"): "lgpl",
        free.format("library", "GNU Library General Public License"): "lgpl",
        free.format("program", "GNU Affero General Public License"): "agpl",
        file.format("Apache", "2.0"): "apache-2",
        file.format("Educational Community", "2.0"): "",
        file.format("Apache", "1.1"): "",
    }
    rows = [*expected, " and ".join(list(expected)[:2])]
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == [*expected.values(), "cc-by,cc-by-nc"]


def test_notices_of_more_licenses_and_spdx_lines(spark):
    expected = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "mpl-2",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled\nbinary, "
        "for any purpose, commercial or non-commercial, and by any means.": "unlicense",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.": "cc0",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "cc-by-nd",
        "// SPDX-License-Identifier: MIT\nint main;": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "gpl",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by-nc,cc-by-nc-sa",
        "SPDX-License-Identifier: LicenseRef-Ours": "",
        "the software has waived the public domain and all copies of the license": "",
    }
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, [*expected])).collect()}
    assert [found[i] for i in range(len(expected))] == [*expected.values()]

    own = [("Our own license, Version 7", "ours", True), ("Our own license, Version 7", "ours", True), ("too short", "never", True)]
    templates = spark.createDataFrame(own, "template string, label string, exact boolean")
    rows = ["our own license version 7 under the mit license", "too short", "SPDX-License-Identifier: MIT", None]
    found = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, rows), templates).collect()}
    assert [found[i].labels for i in range(4)] == ["mit,ours", "", "", ""]
    assert (found[0].n_base, found[0].base_labels) == (1, "mit")
    assert license_scan.scan_licenses(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 5000, "b": 300, "c": 9000, None: 800}, {"a": 10}, {"a": 0, "b": 50}])
def test_mixture_targets_and_takes(spark, sizes):
    rng = random.Random(6)
    rows = []
    for source, total in sizes.items():
        while total >= 0:
            n = min(total, rng.randint(1, 12))
            rows.append((len(rows), source, n))
            total -= max(n, 1)
    docs = spark.createDataFrame([(i, s, "w " * n, 7) for i, s, n in rows], "doc_id long, source string, text string, copies int")
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    own = {s: sum(n for _, x, n in rows if x == s) for s in names}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(own.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * own[s]}
        for s in full or free:
            target[s] = 2 * own[s] if full else share[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    table = mixture.document_sizes(docs)
    quotas = {r.source: r for r in mixture.source_quotas(table).collect()}
    assert {s: round(q.target, 6) for s, q in quotas.items()} == {s: round(t, 6) for s, t in target.items()}
    mixed = mixture.mix_documents(docs).collect()
    taken = {s: sum(r.copies * len(r.text.split()) for r in mixed if r.source == s) for s in names}
    assert all(abs(taken[s] - target[s]) <= 12 for s in names)
    assert {r.copies for r in mixed} <= {1, 2}
    assert sorted(mixed) == sorted(mixture.mix_documents(docs.repartition(3)).collect())
