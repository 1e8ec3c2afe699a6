"""Mixing sources to target weights with hash thresholds.

Every source gets a token budget by weight. How much of a source is taken follows from
a threshold on a hash of the document id: budgets are nested, so a larger budget takes
the same documents and more. The threshold comes from a histogram of tokens by source
and hash bucket; only the bucket in which the budget ends is refined by a second
histogram. Documents are then filtered by comparing two numbers, without any sort, and
reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplywatch.llm.grams import BLANKS
from supplywatch.session import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
#: Hash values are 0 .. 2^24 - 1; the first histogram uses the upper half of the bits, the second the lower.
FINE_BITS = 12
SPOTS = 1 << (2 * FINE_BITS)


def token_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for a null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), BLANKS)
    return F.size(F.array_remove(pieces, "")).cast("long")


def spot(doc_id: Column) -> Column:
    """Where a document stands among all hash values."""
    return F.pmod(F.xxhash64(doc_id, F.lit("mixture")), F.lit(SPOTS))


def source_targets(totals: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh 5, 2, 1 and again 5, 2, 1 and so on.
    They share 150% of all tokens by weight, each at most twice its own size; what a full
    source cannot take goes to the others by weight. That is one common level L with
    target = min(2 * size, weight * L). Going through the sources by how early they fill
    up, L is what remains per remaining weight at the first source that does not fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weight = F.get(F.array(*(F.lit(float(w)) for w in WEIGHTS)), place)
    rows = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MAX_REPEATS))
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    remaining = F.sum("source_size").over(everything) * TOTAL_SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", remaining / open_weight)
    not_full = F.col("most") >= F.col("level") * F.col("weight")
    level = F.min_by(F.when(not_full, F.col("level")), F.when(not_full, F.col("most") / F.col("weight"))).over(everything)
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _boundary(histogram: DataFrame, bucket: str) -> DataFrame:
    """Per source, the first bucket where the running sum passes ``rest``, and what comes before it."""
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy(bucket))
    at = histogram.withColumn("upto", F.col("taken_before") + running).where("upto > rest")
    return at.groupBy("source").agg(F.min(F.struct(bucket, "upto", "tokens")).alias("at"))


def source_quotas(sizes: DataFrame) -> DataFrame:
    """Per source: its size, target, how often every document is taken, and the threshold for one time more.

    ``sizes`` has ``source``, ``size`` and ``spot`` for each document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = (
        source_targets(totals)
        .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
    )
    quotas = materialize(quotas, "source-quotas")
    named = quotas.select(F.col("source").alias("name"), "rest")
    same_source = F.col("source").eqNullSafe(F.col("name"))

    coarse = F.shiftright("spot", FINE_BITS).alias("coarse")
    by_bucket = sizes.groupBy("source", coarse).agg(F.sum("size").alias("tokens"))
    first = _boundary(by_bucket.join(named, same_source).withColumn("taken_before", F.lit(0)), "coarse")
    first = first.select(
        F.col("source").alias("name"),
        F.col("at.coarse").alias("edge"),
        (F.col("at.upto") - F.col("at.tokens")).alias("taken_before"),
    ).join(named.withColumnRenamed("name", "own"), F.col("name").eqNullSafe(F.col("own")))
    first = materialize(first.select("name", "edge", "taken_before", "rest"), "source-edges")

    inside = sizes.join(first, same_source & (F.shiftright("spot", FINE_BITS) == F.col("edge")))
    by_spot = inside.groupBy("source", "spot", "taken_before", "rest").agg(F.sum("size").alias("tokens"))
    second = _boundary(by_spot, "spot").select(F.col("source").alias("name"), "at").join(named.withColumnRenamed("name", "own"), F.col("name").eqNullSafe(F.col("own")))
    # the document in which the budget ends is taken if that comes nearer to the target
    closer = F.col("at.upto") - F.col("rest") < F.col("rest") - (F.col("at.upto") - F.col("at.tokens"))
    # a source with nothing left to take has no threshold, or its empty documents would be taken again
    threshold = F.when(F.col("rest") > 0, F.col("at.spot") + closer.cast("int")).otherwise(0)
    second = second.select("name", threshold.alias("threshold"))
    return materialize(
        quotas.join(second, same_source, "left").select(
            "source", "source_size", "target", "rounds", F.coalesce("threshold", F.lit(0)).alias("threshold")
        ),
        "source-thresholds",
    )


def with_copies(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add to each row its source's quota columns and ``copies``, the number of times the mix takes it.

    The quota table is one row per source; Spark broadcasts it if its written size allows.
    """
    quotas = quotas.select(F.struct("*").alias("mixture_quota"))
    joined = rows.join(quotas, rows["source"].eqNullSafe(F.col("mixture_quota.source")), "left")
    extra = (spot(F.col("doc_id")) < F.col("mixture_quota.threshold")).cast("long")
    return joined.withColumn("copies", F.col("mixture_quota.rounds") + F.coalesce(extra, F.lit(0)))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source, token count and hash value of every document, written once for all passes."""
    rows = docs.select("doc_id", "source", token_count(F.col("text")).alias("size"), spot(F.col("doc_id")).alias("spot"))
    return materialize(rows, "document-sizes")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents the mix takes, all columns kept, with ``copies`` (how often each is to be repeated).

    A column of that name in ``docs`` is replaced.
    """
    mixed = with_copies(docs, source_quotas(document_sizes(docs)))
    return mixed.where("copies > 0").select(*(c for c in docs.columns if c != "copies"), "copies")


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``folder``, the tokens that the mix takes from it.

    A null text has size 0; documents without a source form a source of their own.
    Documents with one id share a hash value and are taken together.
    """
    sizes = document_sizes(spark.read.parquet(f"{folder}/documents.parquet"))
    return with_copies(sizes, source_quotas(sizes)).select(
        "doc_id", "size", "mixture_quota.source_size", "mixture_quota.target", (F.col("copies") * F.col("size")).alias("taken")
    )
