"""Data-quality checks whose results are rows, so they can be unioned, stored and summarised.

Every check returns a one-row (or one-row-per-column) DataFrame carrying at
least ``check_name, column_name, passed, observed, message``; the counting is
a single aggregate pass over the checked table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.functions.timestamps import time_text, ts_lit

RESULT_COLUMNS = ["check_name", "column_name", "passed", "observed", "message"]


class CheckFailed(RuntimeError):
    """Raised in strict mode after all results were recorded, when any check failed."""


def _fmt(template: str, *cols: Column) -> Column:
    return F.format_string(template, *cols)


def not_null(df: DataFrame, columns: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Null count and share per column; a column passes when its share is not above ``threshold``.

    One aggregate computes every column's count; the row per column comes from
    ``stack`` on that single row. An empty input passes.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    rows = counts.selectExpr("_rows", f"stack({len(columns)}, {stacked}) as (column_name, null_count)")
    observed = F.when(F.col("_rows") > 0, F.col("null_count") / F.col("_rows")).otherwise(F.lit(0.0)).cast("double")
    return rows.select(
        F.lit("not_null").alias("check_name"),
        "column_name",
        (observed <= F.lit(threshold)).alias("passed"),
        observed.alias("observed"),
        F.col("null_count").cast("bigint").alias("null_count"),
        _fmt("%d of %d values are NULL", F.col("null_count"), F.col("_rows")).alias("message"),
    )


def unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Duplicates = rows − distinct key tuples, NULL counting as a value."""
    # A struct is never NULL itself, so a NULL key still counts as one distinct value.
    key = F.struct(*[F.col(c) for c in columns])
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(key).alias("_distinct"))
    dup = (F.col("_rows") - F.col("_distinct")).cast("double")
    return counts.select(
        F.lit("unique").alias("check_name"),
        F.lit(", ".join(columns)).alias("column_name"),
        (dup == 0).alias("passed"),
        dup.alias("observed"),
        _fmt("%d duplicate key rows", (F.col("_rows") - F.col("_distinct"))).alias("message"),
    )


def row_count_range(df: DataFrame, min_rows: int = 0, max_rows: int | None = None) -> DataFrame:
    """The row count lies within inclusive bounds (no upper bound when ``max_rows`` is None)."""
    n = F.col("_rows")
    ok = n >= min_rows
    if max_rows is not None:
        ok = ok & (n <= max_rows)
    return df.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.lit("row_count").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        ok.alias("passed"),
        n.cast("double").alias("observed"),
        _fmt(f"%d rows, expected at least {min_rows}" + ("" if max_rows is None else f" and at most {max_rows}"), n).alias("message"),
    )


def values_in_set(df: DataFrame, column: str, allowed: Sequence[str | None]) -> DataFrame:
    """Distinct values outside the allowed set; NULL is invalid unless listed.

    Values are reduced to distinct ones first, so the invalid list is built
    from distinct values, never from all rows.
    """
    allow_null = any(a is None for a in allowed)
    listed = [a for a in allowed if a is not None]
    values = df.select(F.col(column).alias("v")).distinct()
    outside = F.col("v").isNotNull() & (~F.col("v").isin(listed) if listed else F.lit(True))
    if not allow_null:
        outside = outside | F.col("v").isNull()
    invalid = values.where(outside)
    agg = invalid.agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.col("v"))).alias("invalid_values"),
    )
    return agg.select(
        F.lit("values_in_set").alias("check_name"),
        F.lit(column).alias("column_name"),
        (F.col("_n") == 0).alias("passed"),
        F.col("_n").cast("double").alias("observed"),
        "invalid_values",
        _fmt("%d distinct values outside the allowed set", F.col("_n")).alias("message"),
    )


def freshness(df: DataFrame, column: str, as_of: str | dt.datetime, max_age_hours: float = 24.0) -> DataFrame:
    """The newest value is at most ``max_age_hours`` old at ``as_of``.

    Text values are parsed first (ISO-8601 with or without offset, or epoch
    seconds), so mixed offsets order correctly. No parsable value fails.
    """
    field = df.schema[column].dataType.simpleString()
    parsed = F.col(column) if field.startswith("timestamp") else time_text(F.col(column))
    newest = df.agg(F.max(parsed).alias("newest"))
    hours = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
    return newest.select(
        F.lit("freshness").alias("check_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(hours <= F.lit(max_age_hours), F.lit(False)).alias("passed"),
        hours.cast("double").alias("observed"),
        "newest",
        F.when(F.col("newest").isNull(), F.lit("no parsable timestamp"))
        .otherwise(_fmt(f"newest value is %.2f hours old, limit {max_age_hours:g}", hours))
        .alias("message"),
    )


def schema_matches(spark: SparkSession, df: DataFrame, expected: Sequence[str], allow_extra: bool = True) -> DataFrame:
    """Missing (and, unless allowed, extra) column names; case-sensitive; types ignored."""
    present = list(df.columns)
    missing = [c for c in expected if c not in present]
    extra = [] if allow_extra else [c for c in present if c not in expected]
    observed = float(len(missing) + len(extra))
    message = f"missing: {missing}; extra: {extra}" if observed else "all expected columns present"
    return spark.range(1).select(
        F.lit("schema").alias("check_name"),
        F.lit(observed == 0).alias("passed"),
        F.lit(observed).alias("observed"),
        _text_array(missing).alias("missing_columns"),
        _text_array(extra).alias("extra_columns"),
        F.lit(message).alias("message"),
    )


def _text_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def values_in_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Count of non-NULL values outside the inclusive range ``[low, high]``."""
    c = F.col(column)
    agg = df.agg(F.count_if(c.isNotNull() & ~c.between(low, high)).alias("_n"))
    return agg.select(
        F.lit("values_in_range").alias("check_name"),
        F.lit(column).alias("column_name"),
        (F.col("_n") == 0).alias("passed"),
        F.col("_n").cast("double").alias("observed"),
        _fmt(f"%d values outside [{low:g}, {high:g}]", F.col("_n")).alias("message"),
    )


def as_result(check: DataFrame) -> DataFrame:
    """Project any check output onto the common result columns."""
    cols = [F.col(c) if c in check.columns else F.lit(None).cast("string").alias(c) for c in RESULT_COLUMNS]
    return check.select(*cols)


def combine(checks: Sequence[DataFrame]) -> DataFrame:
    """All results of a suite as one DataFrame of common result rows."""
    return reduce(DataFrame.unionByName, [as_result(c) for c in checks])


def summarize(results: DataFrame) -> DataFrame:
    """Totals, passes, failures and pass rate (0 with no checks)."""
    agg = results.agg(
        F.count(F.lit(1)).alias("total_checks"), F.count_if(F.col("passed") == F.lit(True)).alias("passed_checks")
    )
    return agg.select(
        "total_checks",
        "passed_checks",
        (F.col("total_checks") - F.col("passed_checks")).alias("failed_checks"),
        F.when(F.col("total_checks") > 0, F.col("passed_checks") / F.col("total_checks")).otherwise(F.lit(0.0)).cast("double").alias(
            "pass_rate"
        ),
    )


def run_checks(results: DataFrame, store_path: str | None = None, strict: bool = False) -> DataFrame:
    """Record a suite's results (appending to ``store_path``) and summarise them.

    In strict mode the results are written first and only then the run fails
    if any check failed. The summary is computed from the stored rows, so the
    checks run once.
    """
    if store_path is not None:
        run_id = uuid.uuid4().hex
        results.withColumn("run_id", F.lit(run_id)).withColumn("checked_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(store_path)
        stored = results.sparkSession.read.parquet(store_path)
        results = stored.where(F.col("run_id") == F.lit(run_id)).select(*RESULT_COLUMNS)
    summary = summarize(results)
    if strict:
        row = summary.first()
        if row["failed_checks"]:
            raise CheckFailed(f"{row['failed_checks']} of {row['total_checks']} data-quality checks failed")
    return summary
