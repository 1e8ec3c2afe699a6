"""Joins for tables in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str = "n", total: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row per key, hot keys included.

    ``per_key[count]`` is how many of ``rows`` have the key, which tells hot keys apart: those with more
    rows than an even share of one shuffle partition. There are fewer of them than partitions, so their
    side is broadcast and their rows stay where they are; all others are shuffled. ``total`` is the number
    of rows over all keys, counted if it is not given; a figure up to twice as large only moves the limit.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if total is None:
        total = per_key.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > total / partitions
    hot = per_key.where(is_hot)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(per_key.where(~is_hot), keys)
    return rows.join(F.broadcast(hot), keys).unionByName(others)
