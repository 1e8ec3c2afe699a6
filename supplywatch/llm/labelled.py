"""Bounded, reproducible training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``key``.

    The choice is a plain filter with one threshold per label value, so it neither
    sorts nor depends on partitioning, and reruns agree. Rows with a null label or
    key are left out. Only the count of each label value comes to the driver.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    chosen = F.lit(False)
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_BUCKETS))
    for value, count in rows.groupBy(label).count().collect():
        chosen = chosen | ((F.col(label) == value) & (bucket < min(_BUCKETS, _BUCKETS * per_label // count)))
    return rows.where(chosen)
