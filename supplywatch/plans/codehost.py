"""Jobs over code-host activity: repository metrics, issues, releases and contributors."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.operators import activity, feeds, metrics, pseudonyms, reports, series
from supplywatch.plans.inputs import (
    DEFAULT_AS_OF,
    ISSUE_TABLE_COLUMNS,
    RELEASE_TABLE_COLUMNS,
    REPO_METRIC_COLUMNS,
    issues_table,
    raw,
    releases_table,
    repo_metrics_table,
)
from supplywatch.session import new_run_dir
from supplywatch.sources.sinks import replace_table


def build_repo_metrics(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Build and replace the repository metrics table."""
    table_dir = table_dir or new_run_dir(spark, "repo")
    return replace_table(repo_metrics_table(spark, folder), f"{table_dir}/repo_metrics").select(*REPO_METRIC_COLUMNS)


def repo_snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Star and fork change of each repository snapshot since the previous one."""
    snaps = feeds.parse_repo_snapshots(raw(spark, folder, "repo_raw"))
    return series.snapshot_deltas(snaps).select("repo_name", "snapshot_at", "stars", "forks", "stars_delta", "forks_delta")


def build_issues_table(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Build and replace the issues table."""
    table_dir = table_dir or new_run_dir(spark, "issues")
    return replace_table(issues_table(spark, folder, as_of), f"{table_dir}/issues").select(*ISSUE_TABLE_COLUMNS)


def build_releases_table(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Build and replace the releases table (empty when the feed is absent)."""
    table_dir = table_dir or new_run_dir(spark, "releases")
    return replace_table(releases_table(spark, folder, as_of), f"{table_dir}/releases").select(*RELEASE_TABLE_COLUMNS)


def issue_backlog(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each repository's open issues at the end of every day up to that of ``as_of``, with the day's changes."""
    return activity.issue_backlog(issues_table(spark, folder, as_of), as_of)


def deidentified_issues(
    spark: SparkSession, folder: str, secret: bytes | None = None, table_dir: str | None = None
) -> DataFrame:
    """Publish the issues table for analysts without personal data, replacing what was published before.

    ``secret`` is the key of the pseudonyms and is written nowhere. Keep it to get the same pseudonyms next
    time; without one a new key is drawn, and nobody can link the result to another run.
    """
    table_dir = table_dir or new_run_dir(spark, "published")
    issues = issues_table(spark, folder)
    contributors = feeds.parse_contributors(raw(spark, folder, "contributor_raw"))
    logins = issues.select(F.col("author").alias("login")).unionByName(releases_table(spark, folder).select(F.col("author").alias("login")))
    logins = logins.unionByName(contributors.select("login"))
    published = pseudonyms.deidentify_issues(issues, logins, secret or secrets.token_bytes(32)).select(
        "issue_id", "repo_name", "issue_number", "author_key", "title", "body", "state", "labels", "is_pull_request",
        "is_security_related", "created_at", "closed_at",
    )
    return replace_table(published, f"{table_dir}/issues")


def issue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: all, open, security and open security issues."""
    return metrics.issue_stats(issues_table(spark, folder))


def issues_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and security issues per state and pull-request flag."""
    return metrics.issues_by_state(issues_table(spark, folder))


def issue_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's single row of issue counts."""
    return metrics.issue_overview(issues_table(spark, folder))


def search_issues(
    spark: SparkSession,
    folder: str,
    state: str = "open",
    labels: tuple[str, ...] = activity.SEARCH_SECURITY_PRESET,
    match: str = "any",
    per_page: int = 100,
    page: int = 2,
) -> DataFrame:
    """Issues by state and labels, newest update first, one page at a time."""
    return activity.search_issues(issues_table(spark, folder), state, labels, match, per_page, page)


def recent_security_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest security-related issues."""
    return reports.recent_security_issues(issues_table(spark, folder), 10)


def repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's newest snapshot."""
    return reports.repo_activity(repo_metrics_table(spark, folder))


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest contributors of the newest contributor fetch."""
    return reports.top_contributors(feeds.parse_contributors(raw(spark, folder, "contributor_raw")), 5)


def latest_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release count and the newest tag."""
    return reports.latest_release(releases_table(spark, folder))


def issue_label_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly issue and security-issue counts per repository."""
    return metrics.issue_label_trends(issues_table(spark, folder))
