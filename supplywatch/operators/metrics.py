"""Aggregates: entity statistics, distributions, health scores and the daily summary.

All counts are conditional aggregates (``count_if``) in one pass over their
input, so Spark combines them map-side and shuffles one small row per task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywatch.functions.timestamps import date_lit, ts_lit


def _is_true(c: str) -> Column:
    return F.col(c) == F.lit(True)


def issue_stats(issues: DataFrame) -> DataFrame:
    """Per repository: all, open, security-related and open security-related issues (pull requests included)."""
    return issues.groupBy("repo_name").agg(*_issue_counts())


def _issue_counts() -> list[Column]:
    open_ = F.col("state") == F.lit("open")
    sec = _is_true("is_security_related")
    return [
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(open_).alias("open_issues"),
        F.count_if(sec).alias("security_issues"),
        F.count_if(open_ & sec).alias("open_security_issues"),
    ]


def package_stats(packages: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Total, suspicious and recently created packages (since midnight of ``as_of`` − 7 days), mean risk."""
    since = F.date_sub(date_lit(as_of), 7).cast("timestamp")
    return packages.agg(
        F.count(F.lit(1)).alias("total_packages"),
        F.count_if(_is_true("is_suspicious")).alias("suspicious_packages"),
        F.count_if(F.col("created_at") >= since).alias("new_packages_7d"),
        F.coalesce(F.avg("risk_score"), F.lit(0.0)).cast("double").alias("avg_risk_score"),
    )


def cve_stats(cves: DataFrame) -> DataFrame:
    """Total, critical, high and relevant CVEs and the highest score (0 when none)."""
    return cves.agg(
        F.count(F.lit(1)).alias("total_cves"),
        F.count_if(F.col("severity") == F.lit("CRITICAL")).alias("critical_cves"),
        F.count_if(F.col("severity") == F.lit("HIGH")).alias("high_cves"),
        F.count_if(_is_true("is_relevant")).alias("relevant_cves"),
        F.coalesce(F.max("cvss_score"), F.lit(0.0)).cast("double").alias("max_cvss_score"),
    )


def severity_summary(cves: DataFrame) -> DataFrame:
    """Per severity: count, mean score (half up to 1 decimal, in decimal), top score, relevant, first and last publication."""
    mean = F.avg(F.col("cvss_score").cast("decimal(20,10)"))
    return cves.groupBy("severity").agg(
        F.count(F.lit(1)).alias("cve_count"),
        F.round(mean, 1).cast("double").alias("avg_score"),
        F.max("cvss_score").alias("max_score"),
        F.count_if(_is_true("is_relevant")).alias("relevant_count"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
    )


def severity_distribution(cves: DataFrame) -> DataFrame:
    """CVEs per non-NULL severity. Readers order by count, largest first."""
    return cves.where(F.col("severity").isNotNull()).groupBy("severity").agg(F.count(F.lit(1)).alias("cve_count"))


def risk_distribution(scores: DataFrame) -> DataFrame:
    """Packages per risk score, labelled ``Risk Score N``."""
    return scores.groupBy("risk_score").agg(F.count(F.lit(1)).alias("package_count")).select(
        "risk_score",
        F.concat(F.lit("Risk Score "), F.col("risk_score").cast("string")).alias("risk_level"),
        "package_count",
    )


def issues_by_state(issues: DataFrame) -> DataFrame:
    """Issues and security issues per (state, pull-request flag)."""
    return issues.groupBy("state", "is_pull_request").agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.count_if(_is_true("is_security_related")).alias("security_count"),
    )


def issue_overview(issues: DataFrame) -> DataFrame:
    """One row of open, closed, pull-request, security and total issue counts."""
    return issues.agg(
        F.count_if(F.col("state") == F.lit("open")).alias("open_issues"),
        F.count_if(F.col("state") == F.lit("closed")).alias("closed_issues"),
        F.count_if(_is_true("is_pull_request")).alias("pull_requests"),
        F.count_if(_is_true("is_security_related")).alias("security_issues"),
        F.count(F.lit(1)).alias("total_issues"),
    )


def package_profile(packages: DataFrame) -> DataFrame:
    """Totals, suspicious and verified counts and shares, mean and top risk, total downloads."""
    agg = packages.agg(
        F.count(F.lit(1)).alias("total_packages"),
        F.count_if(_is_true("is_suspicious")).alias("suspicious_count"),
        F.count_if(_is_true("is_verified")).alias("verified_count"),
        F.avg("risk_score").cast("double").alias("avg_risk_score"),
        F.max("risk_score").cast("int").alias("max_risk_score"),
        F.sum("downloads").cast("bigint").alias("total_downloads"),
    )
    def share(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("total_packages").cast("double"))

    return agg.select(
        "total_packages",
        "suspicious_count",
        share("suspicious_count").alias("suspicious_share"),
        "verified_count",
        share("verified_count").alias("verified_share"),
        "avg_risk_score",
        "max_risk_score",
        "total_downloads",
    )


def issue_label_trends(issues: DataFrame) -> DataFrame:
    """Per repository and week of creation (Monday start): issues and security-labelled issues."""
    week = F.date_trunc("week", F.col("created_at")).cast("date")
    return (
        issues.where(F.col("created_at").isNotNull())
        .groupBy("repo_name", week.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.count_if(_is_true("is_security_related")).alias("security_issues"),
        )
    )


def fix_latency_by_severity(timeline: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per severity: CVEs, patched CVEs, mean and approximate median days to patch.

    The median is ``percentile_approx`` (a mergeable sketch per group), so a
    severity holding most CVEs never gathers its values in one place.
    """
    patched = F.col("status") == F.lit("PATCHED")
    return timeline.groupBy("severity").agg(
        F.count(F.lit(1)).alias("cves"),
        F.count_if(patched).alias("patched_cves"),
        F.avg("days_to_patch").alias("mean_days_to_patch"),
        F.percentile_approx("days_to_patch", 0.5, accuracy).alias("median_days_to_patch"),
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Rows per change type."""
    return changes.groupBy("change_type").agg(F.count(F.lit(1)).alias("count"))


def history_stats(history: DataFrame) -> DataFrame:
    """All, current and closed versions and distinct packages of a history table."""
    return history.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(_is_true("is_current")).alias("current_records"),
        F.count_if(F.col("is_current") == F.lit(False)).alias("closed_records"),
        F.count_distinct("package_id").alias("unique_packages"),
    )


def most_changed(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (package_id, name) groups with the most versions, more than one each."""
    return (
        history.groupBy("package_id", "name")
        .agg(F.count(F.lit(1)).alias("version_count"))
        .where(F.col("version_count") > 1)
        .orderBy(F.col("version_count").desc(), F.col("package_id").asc(), F.col("name").asc_nulls_first())
        .limit(k)
    )


def ingest_audit(raw: DataFrame) -> DataFrame:
    """Per source: landed responses and summed record counts (rows landed twice count twice)."""
    return raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("record_count").cast("bigint").alias("records")
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counted)


def _as_decimal(x: Column) -> Column:
    return F.coalesce(x, F.lit(0)).cast("decimal(38,1)")


# Health score formulas over (critical CVEs, high CVEs, suspicious packages, open security issues).
def capped_score(c: Column, h: Column, s: Column, i: Column) -> Column:
    """100 − min(20, 2c) − min(15, 0.5h) − min(10, s) − min(5, 0.5i), truncated; between 50 and 100."""
    d = _as_decimal
    score = (
        F.lit(Decimal("100"))
        - F.least(F.lit(Decimal("20")), F.lit(Decimal("2")) * d(c))
        - F.least(F.lit(Decimal("15")), F.lit(Decimal("0.5")) * d(h))
        - F.least(F.lit(Decimal("10")), d(s))
        - F.least(F.lit(Decimal("5")), F.lit(Decimal("0.5")) * d(i))
    )
    return F.floor(score).cast("int")


def linear_score(c: Column, h: Column, s: Column, i: Column) -> Column:
    """max(0, 100 − 3c − 1.5h − 0.3s − i), exact in decimal, truncated; between 0 and 100."""
    d = _as_decimal
    score = (
        F.lit(Decimal("100"))
        - F.lit(Decimal("3")) * d(c)
        - F.lit(Decimal("1.5")) * d(h)
        - F.lit(Decimal("0.3")) * d(s)
        - d(i)
    )
    return F.floor(F.greatest(F.lit(Decimal("0")), score)).cast("int")


FORMULAS = {"CAPPED": capped_score, "LINEAR": linear_score}


def health_scores(issues: DataFrame, cve_counts: DataFrame, suspicious: DataFrame, formula: str = "CAPPED") -> DataFrame:
    """Per repository: the global CVE and package counts with its own open security issues, scored.

    ``cve_counts`` and ``suspicious`` are one-row aggregates; their three
    numbers are read once and attached to every repository as literals, so
    the plan has no join at all.
    """
    score = FORMULAS[formula]
    cves = cve_counts.first()
    sus = suspicious.first()
    per_repo = (
        issues.where(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(F.count_if((F.col("state") == F.lit("open")) & _is_true("is_security_related")).alias("open_security_issues"))
    )
    out = per_repo.select(
        "repo_name",
        F.lit(cves["critical_cves"]).cast("bigint").alias("critical_cves"),
        F.lit(cves["high_cves"]).cast("bigint").alias("high_cves"),
        F.lit(sus["suspicious_packages"]).cast("bigint").alias("suspicious_packages"),
        "open_security_issues",
    )
    return out.withColumn(
        "security_score",
        score(F.col("critical_cves"), F.col("high_cves"), F.col("suspicious_packages"), F.col("open_security_issues")),
    )


SUMMARY_COLUMNS = [
    "summary_date", "repo_stars", "repo_forks", "repo_open_issues", "total_issues", "open_issues",
    "security_issues", "open_security_issues", "total_packages", "suspicious_packages", "new_packages_7d",
    "avg_risk_score", "total_cves", "critical_cves", "high_cves", "relevant_cves", "max_cvss_score",
    "security_score", "computed_at",
]


def newest_repo_row(repo_metrics: DataFrame, repo_name: str) -> DataFrame:
    """The monitored repository's newest snapshot (ties: most stars); at most one row."""
    return (
        repo_metrics.where(F.col("repo_name") == F.lit(repo_name))
        .orderBy(F.col("snapshot_at").desc_nulls_last(), F.col("stars").desc_nulls_last())
        .limit(1)
        .select(
            F.col("stars").cast("int").alias("repo_stars"),
            F.col("forks").cast("int").alias("repo_forks"),
            F.col("open_issues").cast("int").alias("repo_open_issues"),
        )
    )


def daily_summary(
    repo_metrics: DataFrame,
    issues: DataFrame,
    packages: DataFrame,
    cves: DataFrame,
    as_of: str | dt.datetime,
    repo_name: str,
    formula: str = "CAPPED",
) -> DataFrame:
    """The day's single summary row: repository, issue, package and CVE counts with the health score.

    Each part is a one-row aggregate (the repository part has at most one
    row). The parts are stacked with a union, each filling only its own
    columns, and collapsed by one more aggregate into the single row, so the
    plan joins nothing.
    """
    issue_part = issues.where(F.col("repo_name") == F.lit(repo_name)).agg(*_issue_counts())
    parts = [
        package_stats(packages, as_of),
        cve_stats(cves),
        issue_part,
        newest_repo_row(repo_metrics, repo_name),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    collapsed = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    score = FORMULAS[formula](F.col("critical_cves"), F.col("high_cves"), F.col("suspicious_packages"), F.col("open_security_issues"))
    return collapsed.select(
        date_lit(as_of).alias("summary_date"),
        "repo_stars", "repo_forks", "repo_open_issues",
        "total_issues", "open_issues", "security_issues", "open_security_issues",
        "total_packages", "suspicious_packages", "new_packages_7d", "avg_risk_score",
        "total_cves", "critical_cves", "high_cves", "relevant_cves", "max_cvss_score",
        score.alias("security_score"),
        ts_lit(as_of).alias("computed_at"),
    )
