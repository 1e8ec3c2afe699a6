"""Packages whose description copies an older package of another publisher.

Packages with the same words are compared once, as one set of words. Sets are linked through their rarest
words: two sets that are similar enough share several of those (:func:`_link_keys`), so no link is lost and
sets without a chance rarely meet, even if all texts are made of the same few words. How many packages a
package copies is then a matter of counting those created before it, so no row is made per pair of packages
either. Sets that are similar to the same sets share these counts.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.operators.joins import join_per_key
from supplywatch.session import materialize

MIN_WORDS = 5
#: Sets of up to this many words are linked by combinations of rare words, larger ones by single words.
SHORT = 60
#: Most combinations that one size of sets may take; within this, they have as many words as possible.
COMBINATIONS = 91


def copied_descriptions(packages: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per package that copies at least one other: the earliest original and how many it copies.

    A package copies another if the words of their descriptions are similar (words in both divided by words
    in either), their publishers differ and the other was created earlier. Case, punctuation, order and
    repetition do not matter. Packages without an id, publisher, description or creation time, ids listed
    with different values of these, and descriptions of fewer than five words are left out.
    """
    members = materialize(_described(packages), "descriptions")
    links = materialize(_similar_sets(members.groupBy("words_id").agg(F.any_value("words").alias("words")), similarity), "links")
    members = members.drop("words")
    # sets that are similar to the same sets have the same packages around them
    near_id = F.md5(F.array_join(F.array_sort(F.collect_list("other_id")), " "))
    near = materialize(links.groupBy("words_id").agg(near_id.alias("near_id")), "neighbourhoods")
    near_sets = links.join(near, "words_id").select("near_id", "other_id").distinct()
    around = near_sets.join(members.withColumnRenamed("words_id", "other_id"), "other_id")

    by_age = Window.partitionBy("near_id").orderBy("first")
    per_publisher = around.groupBy("near_id", "publisher_id").agg(F.min(F.struct("created_at", "package_id", "other_id")).alias("first"))
    # the earliest package of another publisher is one of the first packages of the two earliest publishers
    earliest = per_publisher.withColumn("rank", F.row_number().over(by_age)).where("rank <= 2").groupBy("near_id")
    earliest = earliest.agg(F.array_sort(F.collect_list(F.struct("first", "publisher_id"))).alias("earliest"))

    everyone = _created_before(around, ["near_id"], "earlier")
    themselves = _created_before(around, ["near_id", "publisher_id"], "own_earlier")
    original = F.get(F.filter("earliest", lambda x: x["publisher_id"] != F.col("publisher_id")), F.lit(0))["first"]
    counted = (
        members.join(near, "words_id")
        .join(everyone, ["near_id", "created_at"])
        .join(themselves, ["near_id", "publisher_id", "created_at"])
        .join(earliest, "near_id")
        .withColumns({"copied_packages": F.col("earlier") - F.col("own_earlier"), "original": original})
    )
    copied = counted.where("copied_packages > 0").select(
        "package_id", F.col("original.package_id").alias("original_package_id"), "copied_packages", "words_id", "original.other_id"
    )
    return copied.join(links, ["words_id", "other_id"]).select("package_id", "original_package_id", "similarity", "copied_packages")


def _described(packages: DataFrame) -> DataFrame:
    """Usable packages with the sorted distinct words of their description, and an id for these."""
    needed = ["publisher_id", "description", "created_at"]
    values = packages.dropna(subset=["package_id", *needed]).groupBy("package_id")
    values = values.agg(F.min(F.struct(*needed)).alias("least"), F.max(F.struct(*needed)).alias("most")).where("least = most")
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("least.description"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))
    described = values.select("package_id", "least.publisher_id", "least.created_at", words.alias("words"))
    return described.where(F.size("words") >= MIN_WORDS).withColumn("words_id", F.md5(F.array_join("words", " ")))


def _others(size: int, similarity: float) -> int:
    """How many of a set's ``size`` words a similar set may lack."""
    return size - math.ceil(size * similarity - 1e-9)


def _combined(hashes: Column, count: int) -> Column:
    """One number for every choice of ``count`` of the ``hashes``."""
    chosen = F.array(F.struct(F.lit(0).alias("next"), F.lit(0).cast("long").alias("key")))
    for _ in range(count):
        extended = lambda c: F.transform(
            F.slice(hashes, c["next"] + 1, F.size(hashes)),
            lambda h, i: F.struct((c["next"] + i + 1).alias("next"), c["key"].bitwiseXOR(h).alias("key")),
        )
        chosen = F.flatten(F.transform(chosen, extended))
    return F.transform(chosen, lambda c: c["key"])


def _link_keys(hashes: Column, similarity: float) -> Column:
    """Keys of which two similar sets share at least one; ``hashes`` are those of a set's words, rarest first.

    If a similar set may lack up to ``r`` words of a set, their ``k`` rarest common words are among its first
    ``r + k`` words, so every choice of ``k`` of these is a key. The larger ``k``, the fewer sets meet by
    chance; how large it can be depends on ``r``, and so on the size of the larger set of a pair. A set has
    the keys for all sizes that its partners may have. In long texts the choices would be too many; there the
    rarest common word alone is the key.
    """
    size, none = F.size(hashes), F.array().cast("array<bigint>")
    keys = []
    for others, sizes in groupby(range(MIN_WORDS, SHORT + 1), lambda n: _others(n, similarity)):
        sizes = list(sizes)
        common = sizes[0] - others
        smallest = max(MIN_WORDS, common)
        fits = lambda k: math.comb(others + k, k) <= COMBINATIONS and (k <= others or others + k <= smallest)
        k = max(k for k in range(1, max(1, common) + 1) if fits(k))
        rare = F.slice(hashes, 1, others + k)
        if k <= others:
            chosen = _combined(rare, k)
        else:  # fewer words are left out than taken
            total = F.aggregate(rare, F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h))
            chosen = F.transform(_combined(rare, others), lambda left_out: total.bitwiseXOR(left_out))
        keys.append(F.when(size.between(smallest, sizes[-1]), chosen).otherwise(none))
    single = F.slice(hashes, 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    return F.concat(*keys, F.when(size > int(SHORT * similarity), single).otherwise(none))


def _similar_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """``words_id``, ``other_id`` and ``similarity`` of all similar sets, both ways and each with itself."""
    exploded = sets.select("words_id", F.explode("words").alias("word"))
    common = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = join_per_key(exploded, materialize(common, "word-counts"), ["word"]).groupBy("words_id")
    rarest_first = F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda x: x["word"])
    ranked = materialize(ranked.agg(rarest_first.alias("words")), "word-sets")

    hashed = ranked.select("words_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    keys = hashed.select("words_id", F.size("hashes").alias("size"), F.explode(F.array_distinct(_link_keys(F.col("hashes"), similarity))).alias("key"))
    others = keys.select(F.col("words_id").alias("other_id"), F.col("size").alias("other_size"), "key")
    fits = (F.col("words_id") < F.col("other_id")) & (
        F.least("size", "other_size") >= F.greatest("size", "other_size") * similarity - 1e-9
    )
    candidates = keys.join(others, "key").where(fits).select("words_id", "other_id").distinct()
    both = candidates.join(ranked, "words_id").join(
        ranked.select(F.col("words_id").alias("other_id"), F.col("words").alias("other_words")), "other_id"
    )
    shared = F.size(F.array_intersect("words", "other_words"))
    alike = both.select("words_id", "other_id", (shared / (F.size("words") + F.size("other_words") - shared)).alias("similarity"))
    alike = materialize(alike.where(F.col("similarity") >= similarity), "similar-sets")
    turned = alike.select(F.col("other_id").alias("words_id"), F.col("words_id").alias("other_id"), "similarity")
    itself = ranked.select("words_id", F.col("words_id").alias("other_id"), F.lit(1.0).alias("similarity"))
    return alike.unionByName(turned).unionByName(itself)


def _created_before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key and ``created_at``: how many rows of the key were created earlier.

    Running sums go over the times of one day and over the days of a key, so a key with very many rows is
    not sorted in one task.
    """
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    times = rows.groupBy(*keys, "created_at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("created_at"))
    days = times.groupBy(*keys, "day").agg(F.sum("n").alias("n"))
    days = days.select(*keys, "day", F.sum("n").over(before(*keys).orderBy("day")).alias("days_before"))
    within = times.withColumn("same_day", F.sum("n").over(before(*keys, "day").orderBy("created_at")))
    earlier = F.coalesce("days_before", F.lit(0)) + F.coalesce("same_day", F.lit(0))
    return within.join(days, [*keys, "day"]).select(*keys, "created_at", earlier.alias(name))
