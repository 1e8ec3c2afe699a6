"""Dashboard reports: the latest score, key numbers, trends and top-k lists.

Every list is an ``orderBy(...).limit(k)``, which Spark plans as a top-k
(``TakeOrderedAndProject``): each task keeps its own k best rows and only
those are merged, so no full sort is needed. The table key is the last sort
column so ties are broken the same way every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def score_status(summary: DataFrame) -> DataFrame:
    """The latest security score as ``N/100`` with its band: Good, Moderate, Elevated Risk or Critical."""
    latest = summary.orderBy(F.col("summary_date").desc()).limit(1)
    s = F.col("security_score")
    return latest.select(
        "summary_date",
        "security_score",
        F.concat(s.cast("string"), F.lit("/100")).alias("score_display"),
        F.when(s >= 80, F.lit("Good"))
        .when(s >= 60, F.lit("Moderate"))
        .when(s >= 40, F.lit("Elevated Risk"))
        .otherwise(F.lit("Critical"))
        .alias("status"),
    )


def key_metrics(summary: DataFrame) -> DataFrame:
    """The dashboard's key numbers from the latest summary row."""
    return summary.orderBy(F.col("summary_date").desc()).limit(1).select(
        "repo_stars", "repo_forks", "repo_open_issues", "total_packages", "suspicious_packages",
        "total_cves", "critical_cves", "open_security_issues",
    )


def score_trend(summary: DataFrame, last_n: int | None = None) -> DataFrame:
    """Score and its drivers by date; all dates unless ``last_n`` is given."""
    rows = summary.select("summary_date", "security_score", "suspicious_packages", "critical_cves", "open_security_issues")
    if last_n is not None:
        rows = rows.orderBy(F.col("summary_date").desc()).limit(last_n)
    return rows


def _by_risk(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("risk_score").desc(), F.col("downloads").desc_nulls_last(), F.col("package_id").asc(), F.col("name").asc()
    )


def top_suspicious(queue: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` riskiest queued packages with their flags joined by ``, ``."""
    return _by_risk(queue).limit(k).select(
        "package_id", "name", "risk_score", "downloads", F.array_join("risk_flags", ", ").alias("flags")
    )


def top_risk_packages(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-risk packages (score above 0) with download rate, verification and age."""
    return _by_risk(scores.where(F.col("risk_score") > 0)).limit(k).select(
        "package_id", "name", "risk_score", "risk_flags", "downloads", "downloads_per_day", "is_verified",
        "days_since_creation",
    )


def top_cves(cves: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored CVEs with the first 80 characters of the description."""
    return (
        cves.where(F.col("cvss_score").isNotNull() & F.col("cve_id").isNotNull())
        .orderBy(F.col("cvss_score").desc(), F.col("cve_id").asc())
        .limit(k)
        .select("cve_id", "cvss_score", "severity", "published_date", F.substring("description", 1, 80).alias("short_description"))
    )


def severe_cves(cves: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored HIGH or CRITICAL CVEs with their age and 100 characters of description."""
    return (
        cves.where(F.col("severity").isin("HIGH", "CRITICAL") & F.col("cve_id").isNotNull())
        .orderBy(F.col("cvss_score").desc_nulls_last(), F.col("cve_id").asc())
        .limit(k)
        .select(
            "cve_id", "severity", "cvss_score", "days_since_published",
            F.substring("description", 1, 100).alias("short_description"),
        )
    )


def relevant_cves(cves: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored relevant CVEs (NULL scores last) with 150 characters of description."""
    return (
        cves.where((F.col("is_relevant") == F.lit(True)) & F.col("cve_id").isNotNull())
        .orderBy(F.col("cvss_score").desc_nulls_last(), F.col("cve_id").asc())
        .limit(k)
        .select("cve_id", "cvss_score", "severity", F.substring("description", 1, 150).alias("short_description"))
    )


def repo_activity(repo_metrics: DataFrame) -> DataFrame:
    """Each repository's newest snapshot (ties: more stars, then more forks)."""
    w = Window.partitionBy("repo_name").orderBy(
        F.col("snapshot_at").desc_nulls_last(), F.col("stars").desc_nulls_last(), F.col("forks").desc_nulls_last()
    )
    return (
        repo_metrics.where(F.col("repo_name").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("repo_name", "stars", "forks", "open_issues", "watchers", "snapshot_at", "snapshot_date")
    )


def recent_security_issues(issues: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest security-related issues."""
    return (
        issues.where(F.col("is_security_related") == F.lit(True))
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("issue_id").desc())
        .limit(k)
        .select("issue_id", "repo_name", "issue_number", "title", "state", "created_at", "labels")
    )


def recent_ingests(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest landed fetches with their record counts."""
    return (
        raw.orderBy(F.col("fetched_at").desc(), F.col("record_count").desc_nulls_last(), F.col("raw_data").asc())
        .limit(k)
        .select("source", "fetched_at", "record_count")
    )


def top_contributors(contributors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest contributors of the newest contributor fetch.

    Rows of the newest fetch sort first (non-NULL logins before others), so the
    first ``k`` rows hold all that can count, and only they leave their tasks.
    """
    order = [F.col("contributions").desc_nulls_last(), F.col("login").asc(), F.col("contributions").asc()]
    first = contributors.orderBy(F.col("fetched_at").desc(), F.col("login").isNull().asc(), *order).limit(k)
    newest = first.withColumn("_newest", F.max("fetched_at").over(Window.partitionBy(F.lit(1))))
    return (
        newest.where((F.col("fetched_at") == F.col("_newest")) & F.col("login").isNotNull())
        .orderBy(*order)
        .select("login", "contributions")
    )


def latest_release(releases: DataFrame) -> DataFrame:
    """Release count and the newest tag (by creation time, then release id)."""
    order = F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("release_id"))
    return releases.agg(
        F.count(F.lit(1)).alias("release_count"),
        F.max_by(F.col("tag"), order).alias("latest_tag"),
    )
