"""Shared inputs of the jobs: landed tables and the entity tables built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.functions.timestamps import ts_lit
from supplywatch.operators import activity, cves, feeds, history, packages, series
from supplywatch.operators.schemas import RAW_ENVELOPE
from supplywatch.session import use_utc
from supplywatch.sources.raw import (
    latest_snapshot_rows,
    micros_lit,
    newest_fetch_micros,
    read_optional_table,
    read_table,
)

# Run time of the daily job being reproduced: right after the 2025-06-01 06:00 UTC registry snapshot.
DEFAULT_AS_OF = "2025-06-01T06:00:00+00:00"
# The repository the daily summary follows.
MONITORED_REPO = "quillstack/quill"

PACKAGE_TABLE_COLUMNS = [
    "package_id", "name", "description", "version", "publisher_id", "publisher_name", "is_verified",
    "downloads", "stars", "license", "repository_url", "keywords", "source_flagged_suspicious",
    "created_at", "updated_at", "risk_flags", "risk_score", "is_suspicious", "_ingested_at",
]
PARSED_PACKAGE_COLUMNS = [
    "fetched_at", "package_id", "name", "description", "version", "publisher_id", "publisher_name",
    "is_verified", "downloads", "stars", "license", "repository_url", "keywords",
    "source_flagged_suspicious", "created_at", "updated_at",
]
REPO_METRIC_COLUMNS = [
    "repo_name", "stars", "forks", "open_issues", "watchers", "repo_size_kb", "primary_language",
    "repo_created_at", "last_push_at", "snapshot_at", "snapshot_date", "stars_delta", "forks_delta",
]
ISSUE_TABLE_COLUMNS = feeds.ISSUE_COLUMNS + ["is_security_related", "days_to_close", "days_open", "_ingested_at"]
RELEASE_TABLE_COLUMNS = feeds.RELEASE_COLUMNS + ["is_security_release", "_ingested_at"]


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table, read in a UTC session."""
    use_utc(spark)
    return read_table(spark, folder, name)


def newest_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed packages of the newest registry snapshot."""
    return feeds.parse_packages(latest_snapshot_rows(raw(spark, folder, "package_raw")))


def packages_table(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The packages table: newest snapshot, standard risk flags, ingestion time."""
    flagged = packages.flag_packages(newest_packages(spark, folder), as_of, packages.STANDARD)
    return flagged.withColumn("_ingested_at", ts_lit(as_of)).select(*PACKAGE_TABLE_COLUMNS)


def snapshot_records(spark: SparkSession, folder: str, before_newest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Usable registry records of every snapshot (optionally all but the newest), and the conflicts."""
    log = raw(spark, folder, "package_raw")
    if before_newest:
        newest = newest_fetch_micros(log)
        log = log.where(F.col("fetched_at") < micros_lit(newest)) if newest is not None else log
    return history.snapshot_records(feeds.parse_packages(log))


def package_history(spark: SparkSession, folder: str, before_newest: bool = False) -> DataFrame:
    """The package history replayed from every snapshot (optionally all but the newest)."""
    records, _ = snapshot_records(spark, folder, before_newest)
    return history.replay_history(records)


def cve_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Every vulnerability of every CVE fetch."""
    return feeds.parse_cve_fetches(raw(spark, folder, "cve_raw"))


def cve_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every vulnerability of every CVE fetch as stored (copies of a page included)."""
    return feeds.cve_appearances(raw(spark, folder, "cve_raw"))


def cve_table(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The CVE details table (standard profile); one row per CVE, so page copies need no extra pass."""
    return cves.cve_details(cve_rows(spark, folder), as_of)


def repo_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """The repository metrics table: one row per snapshot with star and fork deltas."""
    snaps = feeds.parse_repo_snapshots(raw(spark, folder, "repo_raw"))
    return series.snapshot_deltas(snaps).select(*REPO_METRIC_COLUMNS)


def issues_table(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The issues table: newest state per issue, security tag, ages."""
    issues = feeds.parse_issues(raw(spark, folder, "issue_raw"))
    tagged = activity.issue_ages(activity.tag_security_issues(issues), as_of)
    return tagged.withColumn("_ingested_at", ts_lit(as_of)).select(*ISSUE_TABLE_COLUMNS)


def releases_table(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The releases table; a missing release feed gives an empty table."""
    use_utc(spark)
    raw_releases = read_optional_table(spark, folder, "release_raw", RAW_ENVELOPE)
    tagged = activity.tag_security_releases(feeds.parse_releases(raw_releases))
    return tagged.withColumn("_ingested_at", ts_lit(as_of)).select(*RELEASE_TABLE_COLUMNS)
