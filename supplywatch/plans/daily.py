"""The daily job, the lighter refresh, the backfill of daily summaries, and the dashboard queries.

The daily job runs under the standard profile: raw feeds → six entity tables
→ package history → risk scores and review queue → the day's summary row,
upserted by date. Every table is written as a new complete version (see
:mod:`supplywatch.sources.sinks`) and later steps read the stored versions, so
a run stopped at any step can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.search import count_up_to
from supplywatch.functions.timestamps import as_utc
from supplywatch.operators import activity, cves, feeds, metrics, packages, quality, reports
from supplywatch.operators.schemas import RAW_ENVELOPE
from supplywatch.plans import checks as check_jobs
from supplywatch.plans.changes import apply_pending_snapshots, pages_per_snapshot, record_applied
from supplywatch.plans.inputs import (
    DEFAULT_AS_OF,
    MONITORED_REPO,
    PACKAGE_TABLE_COLUMNS,
    cve_rows,
    cve_table,
    issues_table,
    package_history,
    packages_table,
    raw,
    releases_table,
    repo_metrics_table,
)
from supplywatch.plans.registry import package_risk_scores, refresh_packages
from supplywatch.session import materialize, new_run_dir
from supplywatch.sources.raw import fetch_micros, micros_lit, read_optional_table
from supplywatch.sources.sinks import read_current, replace_table, upsert

SUMMARY_KEY = ["summary_date"]


def daily_security_summary(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, repo_name: str = MONITORED_REPO
) -> DataFrame:
    """The day's single summary row with the CAPPED security score."""
    return metrics.daily_summary(
        repo_metrics_table(spark, folder),
        issues_table(spark, folder, as_of),
        packages_table(spark, folder, as_of),
        cve_table(spark, folder, as_of),
        as_of,
        repo_name,
        "CAPPED",
    )


def package_stats(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Packages, suspicious packages, packages new in the last seven days, mean risk."""
    return metrics.package_stats(packages_table(spark, folder, as_of), as_of)


def package_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the packages table."""
    return metrics.package_profile(packages_table(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Scored packages per risk score."""
    return metrics.risk_distribution(package_risk_scores(spark, folder))


def top_suspicious(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 15 riskiest queued packages."""
    return reports.top_suspicious(packages.review_queue(package_risk_scores(spark, folder, as_of), as_of), 15)


def top_risk_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-risk packages."""
    return reports.top_risk_packages(package_risk_scores(spark, folder), 10)


def score_status(spark: SparkSession, folder: str) -> DataFrame:
    """The latest security score and its band."""
    return reports.score_status(daily_security_summary(spark, folder))


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's key numbers from the latest summary."""
    return reports.key_metrics(daily_security_summary(spark, folder))


def health_score_capped(spark: SparkSession, folder: str) -> DataFrame:
    """The CAPPED health score for every repository with issues."""
    cve_counts = metrics.cve_stats(cve_table(spark, folder)).select("critical_cves", "high_cves")
    suspicious = packages_table(spark, folder).agg(
        F.count_if(F.col("is_suspicious") == F.lit(True)).alias("suspicious_packages")
    )
    return metrics.health_scores(issues_table(spark, folder), cve_counts, suspicious, "CAPPED")


def health_score_linear(spark: SparkSession, folder: str) -> DataFrame:
    """The LINEAR refresh-path health score for every repository with issues."""
    cve_counts = metrics.cve_stats(cves.distinct_cves_refresh(cve_rows(spark, folder))).select(
        "critical_cves", "high_cves"
    )
    suspicious = refresh_packages(spark, folder).agg(
        F.count_if(F.col("is_suspicious") == F.lit(True)).alias("suspicious_packages")
    )
    return metrics.health_scores(issues_table(spark, folder), cve_counts, suspicious, "LINEAR")


def _store_summary(spark: SparkSession, rows: DataFrame, table_dir: str) -> DataFrame:
    """Upsert summary rows by date into ``<table_dir>/daily_security_summary`` and return the stored table."""
    previous = read_current(spark, f"{table_dir}/daily_security_summary")
    merged = upsert(previous, rows.select(*metrics.SUMMARY_COLUMNS), SUMMARY_KEY)
    return replace_table(merged, f"{table_dir}/daily_security_summary")


def daily_refresh(
    spark: SparkSession,
    folder: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    repo_name: str = MONITORED_REPO,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the whole daily job and return the day's summary row.

    ``warehouse`` holds the written tables; reruns against the same folder
    replace the entity tables, leave the history unchanged when the snapshot
    was already applied, and upsert (not append) the summary row.
    """
    wh = warehouse or new_run_dir(spark, "daily")
    pk = replace_table(packages_table(spark, folder, as_of), f"{wh}/packages")
    suite = quality.combine(
        [
            quality.not_null(pk, ["package_id", "name", *check_jobs.NOT_NULL_COLUMNS]),
            quality.unique(pk, ["package_id"]),
            quality.row_count_range(pk, 1),
            quality.schema_matches(spark, pk, PACKAGE_TABLE_COLUMNS),
        ]
    )
    # one set of results per run time, so that a rerun replaces its own
    run_day = as_utc(as_of).strftime("%Y%m%dT%H%M%S")
    replace_table(suite, f"{wh}/quality_results/{run_day}")
    cv = replace_table(cve_table(spark, folder, as_of), f"{wh}/cve_details")
    rm = replace_table(repo_metrics_table(spark, folder), f"{wh}/repo_metrics")
    iss = replace_table(issues_table(spark, folder, as_of), f"{wh}/issues")
    replace_table(releases_table(spark, folder, as_of), f"{wh}/releases")
    contributors = read_optional_table(spark, folder, "contributor_raw", RAW_ENVELOPE)
    replace_table(feeds.parse_contributors(contributors), f"{wh}/contributors")

    previous = read_current(spark, f"{wh}/package_history")
    if previous is None:
        pages = pages_per_snapshot(raw(spark, folder, "package_raw"))
        previous = replace_table(package_history(spark, folder, before_newest=True), f"{wh}/package_history")
        record_applied(spark, wh, {t: pages[t] for t in sorted(pages)[:-1]})
    hist = apply_pending_snapshots(spark, folder, previous, wh)

    scores = replace_table(packages.package_risk_scores(pk, hist, as_of), f"{wh}/package_risk_scores")
    replace_table(packages.review_queue(scores, as_of), f"{wh}/suspicious_packages")

    day = metrics.daily_summary(rm, iss, pk, cv, as_of, repo_name, "CAPPED")
    stored = _store_summary(spark, day, wh)
    return stored.where(F.col("summary_date") == F.lit(as_utc(as_of).date().isoformat()).cast("date"))


def scheduled_refresh(
    spark: SparkSession,
    folder: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    repo_name: str = MONITORED_REPO,
    warehouse: str | None = None,
) -> DataFrame:
    """The lighter refresh: refresh-profile flags, per-fetch CVEs, path-extracted repository metrics,
    risk scores without history, the review queue and a LINEAR-scored summary. History is not touched.
    """
    wh = warehouse or new_run_dir(spark, "refresh")
    pk = replace_table(refresh_packages(spark, folder, as_of), f"{wh}/packages_refresh")
    cv = replace_table(cves.distinct_cves_refresh(cve_rows(spark, folder)), f"{wh}/cve_details_refresh")
    rm = replace_table(feeds.extract_repo_metrics(raw(spark, folder, "repo_raw")), f"{wh}/repo_metrics_refresh")
    scores = replace_table(packages.package_risk_scores(pk, None, as_of), f"{wh}/package_risk_scores")
    replace_table(packages.review_queue(scores, as_of), f"{wh}/suspicious_packages")
    day = metrics.daily_summary(rm, issues_table(spark, folder, as_of), pk, cv, as_of, repo_name, "LINEAR")
    stored = _store_summary(spark, day, wh)
    return stored.where(F.col("summary_date") == F.lit(as_utc(as_of).date().isoformat()).cast("date"))


def backfill_daily_summaries(
    spark: SparkSession, folder: str, repo_name: str = MONITORED_REPO, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the daily summary for every registry snapshot, each from the data known at that time.

    One pass for all snapshot times ``T`` at once instead of one job per
    ``T``. Every CVE appearance, issue state and repository snapshot is valid
    from its fetch until the same key's next fetch. Counts at ``T`` are
    running sums of +1 where a row becomes valid and -1 where it stops, so
    each row emits at most two events whatever the number of snapshots; the
    highest CVSS score is the highest score whose running count is positive.
    The per-snapshot tables have one row per snapshot time (per score for the
    maximum), so the running sums are tiny windows. The packages of ``T`` are
    the snapshot fetched at ``T``. Rows are upserted by date, so rerunning
    leaves the same table.
    """
    wh = warehouse or new_run_dir(spark, "backfill")
    package_log = raw(spark, folder, "package_raw")
    snapshot_times = fetch_micros(package_log)
    times = spark.createDataFrame([(t,) for t in snapshot_times], "m long").select(F.timestamp_micros("m").alias("T"))
    time_list = F.array(*[micros_lit(t) for t in snapshot_times]) if snapshot_times else F.array().cast("array<timestamp>")

    parsed = feeds.parse_packages(package_log)
    flagged = packages.flag_packages(parsed, F.col("fetched_at"), packages.STANDARD)
    since = F.date_sub(F.to_date("fetched_at"), 7).cast("timestamp")
    package_part = flagged.groupBy(F.col("fetched_at").alias("T")).agg(
        F.count(F.lit(1)).alias("total_packages"),
        F.count_if(F.col("is_suspicious") == F.lit(True)).alias("suspicious_packages"),
        F.count_if(F.col("created_at") >= since).alias("new_packages_7d"),
        F.avg("risk_score").alias("avg_risk_score"),
    )

    fetches = cve_rows(spark, folder)
    newest_in_fetch = Window.partitionBy("cve_id", "fetched_at").orderBy(F.col("entry_index").desc())
    per_fetch = fetches.withColumn("_r", F.row_number().over(newest_in_fetch)).where(F.col("_r") == 1)
    cve_valid = _valid_until_next_fetch(per_fetch, "cve_id", "fetched_at")
    rated = cves.tag_cves(cves.rate_cves(cve_valid), F.col("fetched_at"))
    cve_measures = {
        "total_cves": F.lit(1),
        "critical_cves": F.when(F.col("severity") == F.lit("CRITICAL"), 1).otherwise(0),
        "high_cves": F.when(F.col("severity") == F.lit("HIGH"), 1).otherwise(0),
        "relevant_cves": F.when(F.col("is_relevant") == F.lit(True), 1).otherwise(0),
    }
    # one row per snapshot time and score, stored because both the counts and the maximum read it
    cve_events = materialize(_events(rated, time_list, cve_measures, "cvss_score"), "cve-events")
    cve_part = _running_sums(cve_events, times, list(cve_measures)).join(
        _running_max(cve_events, time_list, "total_cves", "cvss_score", "max_cvss_score"), "T", "left"
    )

    appearances = feeds.issue_appearances(raw(spark, folder, "issue_raw")).where(F.col("issue_id").isNotNull())
    newest_state = Window.partitionBy("issue_id", "fetched_at").orderBy(F.col("updated_at").desc_nulls_last())
    states = appearances.withColumn("_r", F.row_number().over(newest_state)).where(F.col("_r") == 1)
    # intervals come from all of an issue's states; only then are the monitored repository's kept
    issue_valid = _valid_until_next_fetch(states, "issue_id", "fetched_at")
    monitored = activity.tag_security_issues(issue_valid.where(F.col("repo_name") == F.lit(repo_name)))
    open_ = F.col("state") == F.lit("open")
    sec = F.col("is_security_related") == F.lit(True)
    issue_measures = {
        "total_issues": F.lit(1),
        "open_issues": F.when(open_, 1).otherwise(0),
        "security_issues": F.when(sec, 1).otherwise(0),
        "open_security_issues": F.when(open_ & sec, 1).otherwise(0),
    }
    issue_part = _running_sums(_events(monitored, time_list, issue_measures), times, list(issue_measures))

    repo = feeds.parse_repo_snapshots(raw(spark, folder, "repo_raw")).where(F.col("repo_name") == F.lit(repo_name))
    # among snapshots taken at the same time the one with the most stars counts, so it is ordered last
    repo_valid = _valid_until_next_fetch(repo, "repo_name", "snapshot_at", tie="stars")
    repo_part = (
        _covered_times(repo_valid.withColumnRenamed("snapshot_at", "fetched_at"), time_list)
        .select(
            "T",
            F.col("stars").cast("int").alias("repo_stars"),
            F.col("forks").cast("int").alias("repo_forks"),
            F.col("open_issues").cast("int").alias("repo_open_issues"),
        )
    )

    joined = times.join(package_part, "T", "left").join(cve_part, "T", "left").join(issue_part, "T", "left").join(
        repo_part, "T", "left"
    )

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    counts = joined.select(
        "T", "repo_stars", "repo_forks", "repo_open_issues",
        *[count(c).alias(c) for c in (
            "total_issues", "open_issues", "security_issues", "open_security_issues", "total_packages",
            "suspicious_packages", "new_packages_7d",
        )],
        F.coalesce(F.col("avg_risk_score"), F.lit(0.0)).cast("double").alias("avg_risk_score"),
        *[count(c).alias(c) for c in ("total_cves", "critical_cves", "high_cves", "relevant_cves")],
        F.coalesce(F.col("max_cvss_score"), F.lit(0.0)).cast("double").alias("max_cvss_score"),
    )
    days = counts.select(
        F.to_date("T").alias("summary_date"),
        *[c for c in counts.columns if c != "T"],
        metrics.capped_score(
            F.col("critical_cves"), F.col("high_cves"), F.col("suspicious_packages"), F.col("open_security_issues")
        ).alias("security_score"),
        F.col("T").alias("computed_at"),
    )
    latest_per_day = days.withColumn("_r", F.row_number().over(_by_day())).where(F.col("_r") == 1).drop("_r")
    return _store_summary(spark, latest_per_day, wh)


def _valid_until_next_fetch(rows: DataFrame, key: str, time: str, tie: str | None = None) -> DataFrame:
    """Each row with ``_until``: the key's next row's time (NULL for its newest row)."""
    order = [F.col(time).asc()] + ([F.col(tie).asc_nulls_first()] if tie else [])
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_until", F.lead(time).over(w))


def _events(rows: DataFrame, time_list: Column, measures: dict[str, Column], *keys: str) -> DataFrame:
    """Per snapshot time ``T`` (and ``keys``): how much each measure has changed since the snapshot before.

    A row adds its measures at the first snapshot at or after ``fetched_at`` and takes them away at the
    first at or after ``_until``, so the result has one row per snapshot however many fetches there were.
    """
    earlier = count_up_to(time_list, F.col("T") - F.expr("INTERVAL 1 MICROSECOND"))
    steps = F.array(
        F.struct(F.col("fetched_at").alias("T"), F.lit(1).alias("sign")),
        F.struct(F.col("_until").alias("T"), F.lit(-1).alias("sign")),
    )
    changes = rows.where(F.col("fetched_at").isNotNull()).select(
        *keys, *[m.alias(n) for n, m in measures.items()], F.inline(steps)
    )
    return (
        changes.withColumn("T", F.get(time_list, earlier))
        .where(F.col("T").isNotNull())
        .groupBy("T", *keys)
        .agg(*[F.sum(F.col(n) * F.col("sign")).alias(n) for n in measures])
    )


def _running_sums(events: DataFrame, times: DataFrame, names: list[str]) -> DataFrame:
    """Per snapshot time ``T``: the sum of all changes up to and including ``T``."""
    per_time = events.groupBy("T").agg(*[F.sum(n).alias(n) for n in names])
    # one row per snapshot, so the running sum is over a small table
    filled = times.join(per_time, "T", "left")
    running = Window.orderBy("T").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).alias(n) for n in names]
    return filled.select("T", *sums)


def _running_max(events: DataFrame, time_list: Column, count: str, value: str, name: str) -> DataFrame:
    """Per snapshot time ``T``: the greatest non-NULL ``value`` among rows valid at ``T``.

    A value is present between its event times while its running ``count`` is
    positive, so the expansion to snapshot times is over distinct values, not rows.
    """
    per_value = Window.partitionBy(value).orderBy("T")
    so_far = per_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        events.where(F.col(value).isNotNull())
        .select(
            F.col("T").alias("fetched_at"),
            F.lead("T").over(per_value).alias("_until"),
            F.sum(count).over(so_far).alias("_n"),
            value,
        )
        .where(F.col("_n") > 0)
    )
    return _covered_times(spans, time_list).groupBy("T").agg(F.max(value).alias(name))


def _covered_times(rows: DataFrame, time_list: Column) -> DataFrame:
    """One row per snapshot time ``T`` with ``fetched_at <= T < _until`` (open-ended when NULL)."""
    covered = F.filter(
        time_list,
        lambda t: (t >= F.col("fetched_at")) & (F.col("_until").isNull() | (t < F.col("_until"))),
    )
    return rows.select("*", F.explode(covered).alias("T"))


def _by_day() -> Window:
    return Window.partitionBy("summary_date").orderBy(F.col("computed_at").desc())


def score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The security score and its drivers by date over the backfilled summaries."""
    return reports.score_trend(backfill_daily_summaries(spark, folder))


UPSERT_COLUMNS = ["summary_date", "total_issues", "total_packages", "total_cves", "critical_cves", "security_score"]
_COUNT_COLUMNS = [
    "repo_stars", "repo_forks", "repo_open_issues", "total_issues", "open_issues", "security_issues",
    "open_security_issues", "total_packages", "suspicious_packages", "new_packages_7d", "total_cves",
    "critical_cves", "high_cves", "relevant_cves",
]


def upsert_daily_summary(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Upsert today's summary row into a summary table that already holds yesterday and a stale today.

    The stand-in table is made from today's row itself: a copy dated the day
    before with score 0, and a copy for today with every count 0. Upserting
    the row twice leaves one row per date, today's holding the new values.
    """
    table_dir = table_dir or new_run_dir(spark, "summary")
    today = replace_table(daily_security_summary(spark, folder), f"{table_dir}/today")
    yesterday = today.withColumn("summary_date", F.date_sub("summary_date", 1)).withColumn(
        "security_score", F.lit(0).cast("int")
    )
    stale = today
    for c in _COUNT_COLUMNS:
        stale = stale.withColumn(c, F.lit(0).cast(today.schema[c].dataType))
    replace_table(yesterday.unionByName(stale), f"{table_dir}/daily_security_summary")
    _store_summary(spark, today, table_dir)
    return _store_summary(spark, today, table_dir).select(*UPSERT_COLUMNS)
