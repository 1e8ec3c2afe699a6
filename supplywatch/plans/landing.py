"""Jobs that land saved API responses and select from the raw log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.operators import feeds, landed, metrics, reports
from supplywatch.plans.inputs import (
    DEFAULT_AS_OF,
    cve_table,
    issues_table,
    packages_table,
    raw,
    releases_table,
    repo_metrics_table,
)
from supplywatch.session import materialize, new_run_dir
from supplywatch.sources import raw as rawlog
from supplywatch.sources import responses, sinks
from supplywatch.sources.compaction import compact_log

LANDED_COLUMNS = ["raw_data", "source", "fetched_at", "ingestion_date", "status_code", "record_count", "endpoint"]


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved code-host and CVE-feed responses as raw rows, HTTP errors dropped."""
    return responses.read_responses(raw(spark, folder, "api_responses"))


def wrap_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing envelope of each saved response."""
    return responses.wrap_responses(raw(spark, folder, "api_responses"))


def row_identity(rows: DataFrame) -> Column:
    """Equal for rows with the same values, to 96 bits; a column that is NULL or missing makes no difference."""
    columns = sorted(rows.columns)
    hashes = (hashed(*(F.when(F.col(c).isNotNull(), hashed(F.lit(c), F.col(c))) for c in columns)) for hashed in (F.xxhash64, F.hash))
    return F.concat_ws(":", *(h.cast("string") for h in hashes))


def _stored_ids(spark: SparkSession, table_path: str, days: list[str]) -> DataFrame:
    """``row_id`` of every row landed on ``days``; rows stored without one get it from their values."""
    in_days = F.col("ingestion_date").isin(days)
    stored = spark.read.schema("row_id string, ingestion_date string").parquet(table_path).where(in_days)
    ids = stored.where("row_id is not null").select("row_id")
    if stored.where("row_id is null").isEmpty():
        return ids
    rows = sinks.read_partitioned(spark, table_path).where(in_days)
    if "row_id" in rows.columns:
        rows = rows.where("row_id is null").drop("row_id")
    return ids.union(rows.select(row_identity(rows)))


def land(batch: DataFrame, table_path: str) -> None:
    """Append landed rows to a raw table partitioned by ingestion day, each once and only if it is not there.

    Every row is stored with its identity, ``row_id``. Whatever has to be compared is compared by it: of the
    rows stored for the days of the batch only that column is read, and the response bodies stay in place
    unless a row occurs twice in the batch. New columns in the batch are accepted.
    """
    spark = batch.sparkSession
    keyed = batch.withColumn("row_id", row_identity(batch))
    ids = materialize(keyed.groupBy("row_id", "ingestion_date").agg(F.count(F.lit(1)).alias("copies")), "landing-ids")
    special = ids.where("copies > 1").select("row_id", F.lit(False).alias("is_stored"))
    if sinks.is_written(spark, table_path):
        days = [r["ingestion_date"] for r in ids.select("ingestion_date").distinct().collect()]
        known = ids.select("row_id").join(_stored_ids(spark, table_path, days), "row_id", "left_semi")
        known = materialize(known, "landed-ids")
        special = special.join(known, "row_id", "left_anti").unionByName(known.withColumn("is_stored", F.lit(True)))
    # written first, so that Spark knows how few they are and can broadcast them
    marked = keyed.join(materialize(special, "repeated-ids"), "row_id", "left")
    once = marked.where("is_stored is null").unionByName(marked.where("not is_stored").distinct())
    sinks.append_partitioned(once.select(*keyed.columns), table_path)


def land_saved_responses(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Land successful saved responses into a raw table partitioned by ingestion day; rerunning adds nothing."""
    table_path = table_path or f"{new_run_dir(spark, 'landing')}/landed_raw"
    land(responses.landing_rows(raw(spark, folder, "api_responses"), distinct=False), table_path)
    return sinks.read_partitioned(spark, table_path).select(*LANDED_COLUMNS)


def append_raw_partitioned(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Append landed responses (with a new endpoint column) to a raw table holding the issue pages."""
    table_path = table_path or f"{new_run_dir(spark, 'append')}/issue_raw"
    sinks.append_partitioned(raw(spark, folder, "issue_raw"), table_path)
    sinks.append_partitioned(responses.landing_rows(raw(spark, folder, "api_responses")), table_path)
    return sinks.read_partitioned(spark, table_path).select(*LANDED_COLUMNS)


def complete_issue_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that form each issue-list fetch."""
    return responses.complete_pages(raw(spark, folder, "api_responses"))


def latest_package_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest registry fetch from the raw package log."""
    return rawlog.latest_snapshot(raw(spark, folder, "package_raw"))


def package_snapshot_as_of(
    spark: SparkSession, folder: str, timestamp: str | dt.datetime | None = "2025-05-28T12:00:00+00:00", version: int | None = None
) -> DataFrame:
    """The newest registry fetch at or before ``timestamp`` (or the n-th fetch)."""
    return rawlog.snapshot_as_of(raw(spark, folder, "package_raw"), timestamp=timestamp, version=version)


def raw_within_retention(spark: SparkSession, folder: str, as_of: str = "2025-06-01", days: int = 365) -> DataFrame:
    """Raw issue rows still inside the retention window."""
    return rawlog.within_retention(raw(spark, folder, "issue_raw"), as_of, days)


def replace_entity_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Replace a table holding older rows of another schema with the parsed issues."""
    table_path = table_path or f"{new_run_dir(spark, 'replace')}/entity"
    older = raw(spark, folder, "issue_raw").select("source", "fetched_at", "record_count")
    sinks.overwrite_path(older, table_path)
    return sinks.overwrite_path(feeds.parse_issues(raw(spark, folder, "issue_raw")), table_path)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and summed record counts per source over all six raw tables."""
    union = None
    for name in rawlog.RAW_TABLES:
        t = raw(spark, folder, name).select("source", "record_count")
        union = t if union is None else union.unionByName(t)
    return metrics.ingest_audit(union)


def reconcile_landing(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Reconcile every landed page of all six feeds with the records in its body, per source and landing day.

    Bad pages are added to the ``landing_quarantine`` table under ``table_dir`` with their fault; a page
    that is there already is not added again.
    """
    table_dir = table_dir or new_run_dir(spark, "reconciliation")
    pages = None
    for name in rawlog.RAW_TABLES:
        inspected = landed.inspect_pages(raw(spark, folder, name))
        pages = inspected if pages is None else pages.unionByName(inspected)
    sinks.append_new(landed.faulty_pages(pages), f"{table_dir}/landing_quarantine", ["page_id"])
    return landed.reconcile_pages(pages)


def maintain_raw_log(
    spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Compact the six raw logs into tables of the same names under ``table_dir``, and report the pages per landing day.

    The logs in ``folder`` stay as they are.
    """
    table_dir = table_dir or new_run_dir(spark, "compacted-logs")
    report = None
    for name in rawlog.RAW_TABLES:
        days = compact_log(raw(spark, folder, name), f"{table_dir}/{name}", as_of).select(F.lit(name).alias("log_name"), "*")
        report = days if report is None else report.unionByName(days)
    return report


def recent_ingests(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest landed fetches of the CVE feed."""
    return reports.recent_ingests(raw(spark, folder, "cve_raw"), 5)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six raw tables and the five entity tables built from them."""
    tables = {name: raw(spark, folder, name) for name in rawlog.RAW_TABLES}
    tables.update(
        {
            "packages": packages_table(spark, folder),
            "cve_details": cve_table(spark, folder),
            "repo_metrics": repo_metrics_table(spark, folder),
            "issues": issues_table(spark, folder),
            "releases": releases_table(spark, folder),
        }
    )
    return metrics.table_counts(tables)
