"""Data-quality jobs over the built tables, and the suite that runs them together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplywatch.operators import quality
from supplywatch.plans.inputs import DEFAULT_AS_OF, cve_table, issues_table, packages_table, raw
from supplywatch.session import materialize, new_run_dir

# Columns of the packages table whose NULL share is checked.
NOT_NULL_COLUMNS = ("description", "is_verified", "created_at")
# Columns the packages table is expected to have (case-sensitive).
EXPECTED_PACKAGE_COLUMNS = ("package_id", "name", "description", "version", "publisher_id", "risk_score", "Risk_Flags")


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share of chosen packages-table columns, threshold 0."""
    return quality.not_null(packages_table(spark, folder), NOT_NULL_COLUMNS, threshold=0.0)


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Package ids of the packages table are unique (NULL counts as a value)."""
    return quality.unique(packages_table(spark, folder), ["package_id"])


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """The packages table holds at least one row."""
    return quality.row_count_range(packages_table(spark, folder), min_rows=1, max_rows=None)


def values_in_set_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue state is open or closed (NULL is invalid)."""
    return quality.values_in_set(issues_table(spark, folder), "state", ["open", "closed"])


def freshness_check(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest saved response is at most 24 hours old."""
    return quality.freshness(raw(spark, folder, "api_responses"), "fetched_at", as_of, max_age_hours=24)


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """The packages table has the expected column names (case-sensitive, extras allowed)."""
    return quality.schema_matches(spark, packages_table(spark, folder), EXPECTED_PACKAGE_COLUMNS, allow_extra=True)


def values_in_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """CVSS scores lie in [0, 10]."""
    return quality.values_in_range(cve_table(spark, folder), "cvss_score", 0.0, 10.0)


def check_summary(spark: SparkSession, folder: str, strict: bool = False, store_path: str | None = None) -> DataFrame:
    """Run the seven checks as one suite, record every result, and summarise.

    In strict mode the run fails after the results are recorded if any check failed.
    """
    run_dir = new_run_dir(spark, "checks")
    store_path = store_path or f"{run_dir}/quality_results"
    # four checks read the packages table: build it once for the suite
    packages = materialize(packages_table(spark, folder), "packages", run_dir)
    suite = [
        quality.not_null(packages, NOT_NULL_COLUMNS, threshold=0.0),
        quality.unique(packages, ["package_id"]),
        quality.row_count_range(packages, min_rows=1, max_rows=None),
        values_in_set_check(spark, folder),
        freshness_check(spark, folder),
        quality.schema_matches(spark, packages, EXPECTED_PACKAGE_COLUMNS, allow_extra=True),
        values_in_range_check(spark, folder),
    ]
    return quality.run_checks(quality.combine(suite), store_path=store_path, strict=strict)
