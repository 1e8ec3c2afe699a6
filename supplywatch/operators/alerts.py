"""Security alerts: what became critical, suspicious or changed hands from one registry snapshot to the next.

A snapshot sees all raw rows fetched up to then. The earliest snapshot is the baseline and raises
nothing. Every function compares all neighbouring snapshots in one pass over its feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.search import count_up_to
from supplywatch.operators import packages as rules
from supplywatch.operators.cves import rate_cves
from supplywatch.operators.exposure import publisher_changes

ALERT_COLUMNS = ["alert_time", "alert_type", "subject_id", "message"]


def _alerts(rows: DataFrame, kind: str, subject: str, message: Column) -> DataFrame:
    columns = (F.col("alert_time"), F.lit(kind), F.col(subject), message)
    return rows.select(*(c.alias(name) for name, c in zip(ALERT_COLUMNS, columns, strict=True)))


def _baseline(snapshot_micros: list[int]) -> Column:
    """The time of the earliest snapshot (NULL without any, so that nothing is later)."""
    return F.lit(min(snapshot_micros, default=None)).cast("bigint")


def critical_cves(fetches: DataFrame, snapshot_micros: list[int]) -> DataFrame:
    """CVEs rated CRITICAL at a snapshot that were not, or not known, at the one before.

    Each appearance in the feed counts from the first snapshot at or after its fetch; of those that
    share a snapshot the newest decides. ``snapshot_micros`` has one entry per snapshot, in order.
    """
    times = F.array(*map(F.lit, snapshot_micros)).cast("array<bigint>")
    # the first snapshot at or after a fetch follows all those before it
    earlier = count_up_to(times, F.unix_micros("fetched_at") - 1)
    seen = rate_cves(fetches.where("cve_id is not null")).withColumn("snapshot", F.get(times, earlier))
    newest = Window.partitionBy("cve_id", "snapshot").orderBy(F.desc("fetched_at"), F.desc("entry_index"))
    states = seen.where("snapshot is not null").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    before = F.lag("severity").over(Window.partitionBy("cve_id").orderBy("snapshot"))
    raised = states.withColumn("before", before).where(
        (F.col("severity") == "CRITICAL") & ~F.col("before").eqNullSafe("CRITICAL") & (F.col("snapshot") > _baseline(snapshot_micros))
    )
    message = F.concat_ws(" ", F.lit("score"), F.col("cvss_score").cast("string"), F.lit("after"), F.coalesce("before", F.lit("no entry")))
    return _alerts(raised.withColumn("alert_time", F.timestamp_micros("snapshot")), "CRITICAL_CVE", "cve_id", message)


def suspicious_packages(listed: DataFrame, snapshot_micros: list[int]) -> DataFrame:
    """Packages flagged at a snapshot but not in the last earlier snapshot that lists them.

    ``listed`` are the records of all snapshots. Ages are taken at each snapshot's own time.
    """
    flagged = rules.flag_packages(listed.where("package_id is not null"), F.col("fetched_at"), rules.STANDARD)
    flags = F.array_sort(F.array_distinct(F.flatten(F.collect_set("risk_flags"))))
    states = flagged.groupBy("package_id", "fetched_at").agg(F.bool_or("is_suspicious").alias("suspicious"), flags.alias("flags"))
    before = F.lag("suspicious").over(Window.partitionBy("package_id").orderBy("fetched_at"))
    raised = states.withColumn("before", before).where(
        F.col("suspicious") & ~F.coalesce("before", F.lit(False)) & (F.unix_micros("fetched_at") > _baseline(snapshot_micros))
    )
    return _alerts(raised.withColumnRenamed("fetched_at", "alert_time"), "SUSPICIOUS_PACKAGE", "package_id", F.array_join("flags", ", "))


def changed_publishers(history: DataFrame) -> DataFrame:
    """Packages whose publisher changed at a snapshot."""
    name = lambda column: F.coalesce(column, F.lit("nobody"))
    message = F.concat(F.lit("from "), name("old_publisher_id"), F.lit(" to "), name("new_publisher_id"))
    changes = publisher_changes(history).withColumnRenamed("changed_at", "alert_time")
    return _alerts(changes, "PUBLISHER_CHANGED", "package_id", message)
