"""Jobs over the package registry: risk flags, scores, the review queue and popularity checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplywatch.operators import copies, packages, quality, series
from supplywatch.plans.inputs import (
    DEFAULT_AS_OF,
    PACKAGE_TABLE_COLUMNS,
    newest_packages,
    package_history,
    packages_table,
    raw,
)
from supplywatch.session import new_run_dir
from supplywatch.sources.sinks import read_current, replace_table


def flag_packages_standard(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest snapshot flagged with the five standard rules."""
    flagged = packages.flag_packages(newest_packages(spark, folder), as_of, packages.STANDARD)
    return flagged.select(
        "package_id", "name", "description", "is_verified", "downloads", "created_at", "risk_flags", "risk_score",
        "is_suspicious",
    )


def refresh_packages(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest snapshot with every parsed column and the four refresh-profile flags."""
    return packages.flag_packages(newest_packages(spark, folder), as_of, packages.REFRESH)


def flag_packages_refresh(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest snapshot flagged with the four refresh-profile rules."""
    return refresh_packages(spark, folder, as_of).select(
        "package_id", "name", "description", "is_verified", "downloads", "risk_flags", "risk_score", "is_suspicious"
    )


def flag_packages_patterns(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest snapshot under the library's three suspicious-pattern rules."""
    flagged = packages.flag_packages(newest_packages(spark, folder), as_of, packages.PATTERNS)
    return flagged.select("package_id", "name", "description", "downloads", "created_at", "risk_flags", "risk_score")


def package_download_rate(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age in days and downloads per day of each package of the newest snapshot."""
    rated = packages.download_rate(newest_packages(spark, folder), as_of)
    return rated.select("package_id", "downloads", "created_at", "days_since_creation", "downloads_per_day")


def package_record_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The tracked-field fingerprint of each distinct record of the newest snapshot."""
    tracked = newest_packages(spark, folder).select("package_id", "description", "publisher_id", "is_verified", "version")
    return packages.record_hash(tracked.distinct())


def build_packages_table(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Build, check and replace the packages table.

    The raw table must not be empty; package id uniqueness is checked and
    recorded with the other results but does not fail the job.
    """
    log = raw(spark, folder, "package_raw")
    if log.limit(1).count() == 0:
        raise ValueError("the raw package table is empty")
    table_dir = table_dir or new_run_dir(spark, "packages")
    stored = replace_table(packages_table(spark, folder, as_of), f"{table_dir}/packages")
    results = quality.combine([quality.unique(stored, ["package_id"]), quality.row_count_range(stored, 1)])
    quality.run_checks(results, store_path=f"{table_dir}/quality_results", strict=False)
    return stored.select(*PACKAGE_TABLE_COLUMNS)


def unverified_popular(spark: SparkSession, folder: str) -> DataFrame:
    """Unverified packages in the top tenth by downloads (exact nearest-rank percentile)."""
    return packages.unverified_popular(packages_table(spark, folder))


def unverified_popular_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Unverified packages in the top tenth by downloads (one-pass approximate percentile)."""
    return packages.unverified_popular_approx(packages_table(spark, folder))


def typosquat_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Package names within two edits of one of the 50 most downloaded names."""
    return packages.typosquats(packages_table(spark, folder))


def copied_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Packages whose description copies an older package of another publisher."""
    return copies.copied_descriptions(packages_table(spark, folder))


def package_risk_scores(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every package of the newest snapshot scored, with whether its tracked fields ever changed."""
    return packages.package_risk_scores(packages_table(spark, folder, as_of), package_history(spark, folder), as_of)


def review_queue(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every suspicious package, pending manual review."""
    return packages.review_queue(package_risk_scores(spark, folder, as_of), as_of)


def publish_gold_tables(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Replace the package risk score table and the review queue; return the queue."""
    table_dir = table_dir or new_run_dir(spark, "gold")
    scores = replace_table(package_risk_scores(spark, folder, as_of), f"{table_dir}/package_risk_scores")
    return replace_table(packages.review_queue(scores, as_of), f"{table_dir}/suspicious_packages")


def refresh_reviewed_queue(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    reviewed: DataFrame | None = None,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the review queue under ``table_dir`` and keep what reviewers have entered in it.

    Reviewers edit ``<table_dir>/suspicious_packages``, or hand in their copy as ``reviewed``. Their entries
    are first saved to ``<table_dir>/review_decisions``, which also keeps those of packages that have left
    the queue; the new queue takes them over from there. A job stopped between the two steps can run again,
    and running it twice changes nothing.
    """
    queue_dir, decisions_dir = f"{table_dir}/suspicious_packages", f"{table_dir}/review_decisions"
    decisions = read_current(spark, decisions_dir)
    entered = reviewed if reviewed is not None else read_current(spark, queue_dir)
    if entered is not None:
        decisions = replace_table(packages.review_decisions(entered, decisions), decisions_dir)
    queue = review_queue(spark, folder, as_of)
    return replace_table(queue if decisions is None else packages.with_decisions(queue, decisions), queue_dir)


def download_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Download readings whose change is more than three deviations from the package's mean change."""
    return series.download_anomalies(raw(spark, folder, "download_series"))


def daily_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads per package and day, without gaps, from the cumulative counters."""
    return series.daily_downloads(raw(spark, folder, "download_series"))
