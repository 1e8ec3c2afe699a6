"""Benchmark decontamination: short test items inside long documents.

A similarity of whole texts cannot find a 40-word item in a 20,000-word document, so
the search is for containment. An item's MinHash sketch holds its smallest shingle
hashes. Items are partitioned by size, and the sketch length of a partition is such
that a document containing the required share of an item's shingles must contain at
least one sketch member: only ``m - ceil(share * m)`` of the ``m`` shingles may be
missing, and the sketch has one more. No contaminated document is missed. Documents
that share a sketch member are then verified by exact shingle containment.

An item with fewer than five words is one shingle, its whole word sequence, and is looked for
among the runs of that many words.

Everything is built-in expressions. Document texts are neither shuffled nor collected: what
meets the items are shingle hashes with the id of their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.grams import gram_hashes, words
from supplywatch.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _split(rows: DataFrame, key: str) -> DataFrame:
    """Each row's key, its words, and a hash of its text, which tells rows with one key apart."""
    return rows.where(F.col(key).isNotNull()).select(F.col(key), words(F.lower("text")).alias("words"), F.xxhash64("text").alias("text_hash"))


def _item_shingles(benchmark: DataFrame) -> DataFrame:
    """Per benchmark text: its distinct shingles, their number, and how many words each has."""
    length = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    shingles = F.coalesce(*(F.when(length == n, gram_hashes(F.col("words"), n)) for n in range(1, SHINGLE_WORDS + 1)))
    items = _split(benchmark, "item_id").select(
        "item_id", "text_hash", length.alias("n_words"), F.array_distinct(shingles).alias("shingles")
    )
    return items.where("n_words > 0").distinct().withColumn("n_shingles", F.size("shingles"))


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item whose shingles it contains to ``min_containment`` or more.

    Returns doc_id, item_id, n_shingles (distinct shingles of the item) and containment, one row per
    pair. Texts without words, null texts and rows without an id never match. Repeated rows give one
    pair; for different texts under one id the highest containment counts. Other columns are ignored,
    and empty tables give an empty result.

    The items and their sketches are written first, so that Spark broadcasts them if their size allows
    and otherwise deals the shingles of both sides by their hashes.
    """
    items = materialize(_item_shingles(benchmark), "benchmark-items")
    needed = F.ceil(F.col("n_shingles") * F.lit(min_containment))
    sketch = F.slice(F.array_sort("shingles"), F.lit(1), (F.col("n_shingles") - needed + 1).cast("int"))
    sketches = materialize(items.select("item_id", F.explode_outer(sketch).alias("shingle")).distinct(), "benchmark-sketches")
    lengths = sorted(r.n_words for r in items.select("n_words").distinct().collect())  # at most SHINGLE_WORDS

    def shingles_of(rows: DataFrame) -> DataFrame:
        grams: list[Column] = [gram_hashes(F.col("words"), n) for n in lengths or [SHINGLE_WORDS]]
        return rows.select("doc_id", "text_hash", F.explode_outer(F.array_distinct(F.concat(*grams))).alias("shingle"))

    shingles, pair = shingles_of(_split(docs, "doc_id")), ["doc_id", "text_hash", "item_id"]
    found = materialize(shingles.join(sketches, "shingle").select(*pair).distinct(), "benchmark-candidates")
    # the shingles of found items are counted in the documents they were found in
    wanted = items.join(found.select("item_id").distinct(), "item_id", "left_semi")
    wanted = wanted.select("item_id", F.col("text_hash").alias("item_text"), "n_shingles", F.explode_outer("shingles").alias("shingle"))
    shared = shingles.join(wanted, "shingle").join(found, pair, "left_semi").groupBy(*pair, "item_text", "n_shingles")
    contained = shared.agg(F.count("*").alias("shared")).where(F.col("shared") >= needed)
    best = F.max(F.struct((F.col("shared") / F.col("n_shingles")).alias("containment"), F.col("n_shingles").cast("long").alias("n_shingles")))
    return contained.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.n_shingles", "best.containment")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without an id stay."""
    return docs.join(contaminated_pairs(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder`` that contain items of its benchmark table."""
    return contaminated_pairs(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
