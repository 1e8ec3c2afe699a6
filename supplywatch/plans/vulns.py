"""Jobs over the CVE feed: the details table, statistics, reports, search and the fix timeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.operators import cves, exposure, metrics, reports
from supplywatch.operators.cves import CVE_DETAIL_COLUMNS
from supplywatch.plans.inputs import DEFAULT_AS_OF, cve_rows, cve_table, issues_table, package_history, raw, releases_table
from supplywatch.session import new_run_dir
from supplywatch.sources.sinks import replace_table


def build_cve_table(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Build and replace the CVE details table from every feed fetch."""
    table_dir = table_dir or new_run_dir(spark, "cves")
    return replace_table(cve_table(spark, folder, as_of), f"{table_dir}/cve_details").select(*CVE_DETAIL_COLUMNS)


def cve_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total, critical, high and relevant CVEs with the highest score."""
    return metrics.cve_stats(cve_table(spark, folder))


def severity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per severity: count, mean and top score, relevant count, first and last publication."""
    return metrics.severity_summary(cve_table(spark, folder))


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """CVEs per severity for the dashboard."""
    return metrics.severity_distribution(cve_table(spark, folder))


def top_cves(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scored CVEs."""
    return reports.top_cves(cve_table(spark, folder), 10)


def severe_cves(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scored HIGH or CRITICAL CVEs with their age."""
    return reports.severe_cves(cve_table(spark, folder), 10)


def relevant_cves(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scored CVEs mentioning watched terms."""
    return reports.relevant_cves(cve_table(spark, folder), 10)


def cve_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of a CVE's score, severity or status between feed fetches."""
    return cves.cve_revisions(cve_rows(spark, folder))


def vulnerable_installs(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per package: installs of vulnerable versions, how many were avoidable, and which version is safe."""
    return exposure.vulnerable_installs(
        raw(spark, folder, "installs"), raw(spark, folder, "cve_fixes"), cve_table(spark, folder, as_of), as_of
    )


def exposure_periods(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Periods in which the registry offered a vulnerable version of a package although a fix was out."""
    return exposure.exposure_periods(
        package_history(spark, folder), raw(spark, folder, "cve_fixes"), cve_table(spark, folder, as_of), as_of
    )


def cve_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every CVE named in an issue or a release, with what the feed knows about it."""
    issues = issues_table(spark, folder).select(
        F.lit("ISSUE").alias("item_type"), F.col("issue_id").alias("item_id"), "created_at",
        F.concat_ws("\n", "title", "body").alias("text"),
    )
    releases = releases_table(spark, folder).select(
        F.lit("RELEASE").alias("item_type"), F.col("release_id").alias("item_id"), "created_at",
        F.concat_ws("\n", "name", "release_notes").alias("text"),
    )
    return cves.cve_mentions(issues.unionByName(releases), cve_table(spark, folder))


def search_cves(
    spark: SparkSession,
    folder: str,
    keywords: tuple[str, ...] = ("agent", "parser"),
    severity: str | None = "HIGH",
    start: str | None = "2025-03-01",
    end: str | None = "2025-05-31",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Search the CVE table by keywords, severity and publication window, one page at a time."""
    return cves.search_cves(
        cve_table(spark, folder), keywords=keywords, severity=severity, start=start, end=end, limit=limit, offset=offset
    )


def vulnerability_timeline(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each CVE from disclosure to fix release, with install adoption of the fix."""
    return cves.vulnerability_timeline(
        cve_table(spark, folder, as_of), raw(spark, folder, "cve_fixes"), raw(spark, folder, "installs"), as_of
    )


def fix_latency_by_severity(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many CVEs of each severity have a fix release, and how many days the fixes took."""
    return metrics.fix_latency_by_severity(vulnerability_timeline(spark, folder, as_of))
