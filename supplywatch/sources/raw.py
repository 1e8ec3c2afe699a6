"""The append-only raw log: one row per landed response page.

A fetch is all rows sharing one ``fetched_at``; a registry snapshot is one
fetch of the package feed. These functions select fetches from the log. The
newest fetch time is computed first as a single value (microseconds since the
epoch, so no time zone is involved) and the selection then reaches the Parquet
scan as a pushed-down equality filter on ``fetched_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.timestamps import date_lit, ts_lit

RAW_TABLES = ("package_raw", "cve_raw", "repo_raw", "issue_raw", "release_raw", "contributor_raw")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_optional_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Like :func:`read_table`, but an absent table or a folder without files reads as empty with ``schema``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except Exception as err:  # the feed is optional: a missing path is an empty table
        if any(reason in str(err) for reason in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return spark.createDataFrame([], schema)
        raise


def micros_lit(micros: int) -> Column:
    """A timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def newest_fetch_micros(raw: DataFrame, at_or_before: str | dt.datetime | None = None) -> int | None:
    """Greatest ``fetched_at`` in microseconds (optionally not after an instant); None when empty."""
    rows = raw if at_or_before is None else raw.where(F.col("fetched_at") <= ts_lit(at_or_before))
    return rows.agg(F.unix_micros(F.max("fetched_at")).alias("t")).first()["t"]


def fetch_rows(raw: DataFrame, micros: int | None) -> DataFrame:
    """All stored rows of the fetch taken at ``micros`` (none when it is None)."""
    if micros is None:
        return raw.where(F.lit(False))
    return raw.where(F.col("fetched_at") == micros_lit(micros))


def fetch_at(raw: DataFrame, micros: int | None) -> DataFrame:
    """The distinct rows of one fetch."""
    return fetch_rows(raw, micros).dropDuplicates()


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Only the newest fetch (distinct rows), whatever day its rows were landed on."""
    return fetch_at(raw, newest_fetch_micros(raw))


def latest_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Rows of the newest fetch as stored; the parsers de-duplicate pages themselves."""
    return fetch_rows(raw, newest_fetch_micros(raw))


def fetch_micros(raw: DataFrame) -> list[int]:
    """Distinct fetch times, ascending, in microseconds (one small row per fetch)."""
    times = raw.select(F.unix_micros("fetched_at").alias("t")).distinct().orderBy("t").collect()
    return [r["t"] for r in times]


def snapshot_as_of(raw: DataFrame, timestamp: str | dt.datetime | None = None, version: int | None = None) -> DataFrame:
    """Time travel on the log: the newest fetch at or before ``timestamp``, or the n-th fetch.

    ``version`` counts distinct fetch times from 1 in ascending order. Exactly
    one of the two must be given.
    """
    if (timestamp is None) == (version is None):
        raise ValueError("give exactly one of timestamp or version")
    if timestamp is not None:
        return fetch_at(raw, newest_fetch_micros(raw, timestamp))
    ranked = (
        raw.select(F.unix_micros("fetched_at").alias("t")).distinct()
        .withColumn("_version", F.dense_rank().over(Window.orderBy("t")))
        .where(F.col("_version") == version)
        .first()
    )
    return fetch_at(raw, ranked["t"] if ranked else None)


def within_retention(raw: DataFrame, as_of: str | dt.date | dt.datetime, days: int = 365) -> DataFrame:
    """Rows whose ingestion day is inside the retention window; nothing is deleted.

    ``ingestion_date`` is compared as a date, so on a table partitioned by it
    the filter prunes whole partitions. Unparsable days are excluded.
    """
    first_day = F.date_sub(date_lit(as_of), days)
    return raw.where(F.col("ingestion_date").try_cast("date") >= first_day)
