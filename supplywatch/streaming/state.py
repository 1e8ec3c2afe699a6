"""Keyed tables that micro-batches append to.

A table is a folder with one subfolder per micro-batch. A batch writes only its own
rows, so it costs what it brings; every ``compact_every``-th writes the whole table as of
then, and readers start at the newest such copy. A stopped batch leaves an unfinished
subfolder that readers ignore and that its replay replaces; finished ones are never
changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.sources.sinks import finished_folders, path_exists

BATCH = "_batch"
_WHOLE = "whole"


def _number(folder: str) -> int:
    return int(folder.split("-")[0])


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of all finished batches (those below ``before``) since the newest whole copy, each with its batch number."""
    names = [n for n in finished_folders(spark, path) if before is None or _number(n) < before]
    if not names:
        return None
    newest_whole = max((n for n in names if n.endswith(_WHOLE)), default="")
    return spark.read.parquet(*(f"{path}/{n}" for n in names if n >= newest_whole))


def append_batch(
    rows: DataFrame, path: str, batch_id: int, current: Callable[[DataFrame], DataFrame], compact_every: int
) -> None:
    """Store a batch's rows; ``current`` reduces the rows of several batches to those that still count."""
    spark = rows.sparkSession
    if batch_id in map(_number, finished_folders(spark, path)):
        return  # a replay of a batch that was stored before the stream stopped
    rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    whole = (batch_id + 1) % compact_every == 0
    stored = read_batches(spark, path, batch_id) if whole else None
    if stored is not None:
        rows = current(stored.unionByName(rows))
    rows.write.mode("overwrite").parquet(f"{path}/{batch_id:012d}-{_WHOLE if whole else 'batch'}")


def check_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse to continue a table with a new checkpoint, whose batch numbers would start again."""
    if finished_folders(spark, path) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{path} was written with another checkpoint than {checkpoint}")
