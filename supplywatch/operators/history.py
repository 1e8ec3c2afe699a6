"""Package change history as a type 2 slowly changing dimension.

A version is a half-open interval ``[valid_from, valid_to)`` during which a
package's tracked fields (description, publisher, verified flag, version)
stayed the same. Snapshots are applied in fetch order: a package without a
current version opens one; a different fingerprint closes the current version
at the snapshot time and opens a new one; packages absent from a snapshot stay
current; untracked fields (name, downloads) keep the values they had when the
version opened.

Two equivalent ways to build it:

* :func:`replay_history` rebuilds the whole history from all snapshots in one
  pass — a "gaps and islands" window over each package's snapshot records, so
  the cost is one shuffle by ``package_id`` however many snapshots there are.
* :func:`apply_snapshot` applies one new snapshot to an existing history with
  a single full outer join of the current versions and the incoming records;
  closed versions pass through untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.timestamps import ts_lit
from supplywatch.operators.packages import record_hash

HISTORY_COLUMNS = [
    "package_id", "name", "description", "version", "publisher_id", "publisher_name", "is_verified",
    "downloads", "record_hash", "valid_from", "valid_to", "is_current",
]

# Every field of a parsed registry record; records equal in all of them are one record.
RECORD_FIELDS = [
    "package_id", "name", "description", "version", "publisher_id", "publisher_name", "is_verified",
    "downloads", "stars", "license", "repository_url", "keywords", "source_flagged_suspicious",
    "created_at", "updated_at",
]

_VERSION_FIELDS = ["name", "description", "version", "publisher_id", "publisher_name", "is_verified", "downloads", "record_hash"]


def snapshot_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed registry rows into usable records and conflicts.

    Records identical in every field count once (a hash aggregate on the
    fields, which also absorbs pages landed twice). A package listed with
    more than one distinct record in a snapshot is skipped for that snapshot
    and returned as a conflict. The count per (package, snapshot) is a window
    partitioned by package and ordered by fetch time, the same layout the
    replay uses, so the two share one shuffle.

    Returns ``(records, conflicts)``; records carry ``fetched_at`` and
    ``record_hash``; conflicts are ``package_id, fetched_at``.
    """
    fields = ["package_id", "fetched_at"] + [c for c in RECORD_FIELDS if c != "package_id"]
    distinct = parsed.where(F.col("package_id").isNotNull()).select(*fields).distinct()
    same_snapshot = (
        Window.partitionBy("package_id").orderBy("fetched_at").rangeBetween(Window.currentRow, Window.currentRow)
    )
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(same_snapshot))
    records = counted.where(F.col("_n") == 1).drop("_n")
    conflicts = counted.where(F.col("_n") > 1).select("package_id", "fetched_at").distinct()
    return record_hash(records), conflicts


def replay_history(records: DataFrame) -> DataFrame:
    """The full history from usable snapshot records (see :func:`snapshot_records`).

    A record opens a version when it is the package's first or its
    fingerprint differs from the previous record's (the current version always
    carries the latest fingerprint seen). Each version ends where the next one
    starts.
    """
    by_time = Window.partitionBy("package_id").orderBy("fetched_at")
    starts = records.withColumn("_prev", F.lag("record_hash").over(by_time)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("record_hash"))
    )
    versions = starts.withColumn("valid_to", F.lead("fetched_at").over(by_time))
    return versions.select(
        "package_id",
        *[c for c in _VERSION_FIELDS if c != "record_hash"],
        "record_hash",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    ).select(*HISTORY_COLUMNS)


def _version(prefix: str, valid_from: Column, valid_to: Column, is_current: Column) -> Column:
    return F.struct(
        F.col("package_id"),
        *[F.col(f"{prefix}{c}").alias(c) for c in _VERSION_FIELDS],
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        is_current.alias("is_current"),
    )


def apply_snapshot(history: DataFrame | None, records: DataFrame, snapshot_time: str | dt.datetime | Column) -> DataFrame:
    """Apply one snapshot's usable records (taken at ``snapshot_time``) to a history.

    One full outer join between the current versions and the incoming records
    decides, per package, to keep, open, or close-and-open; closed versions
    are unioned back unchanged. Applying the same snapshot twice changes
    nothing; a changed record at the time of the version it would close
    replaces that version, so (package_id, valid_from) stays a key.
    """
    t = snapshot_time if isinstance(snapshot_time, Column) else ts_lit(snapshot_time)
    incoming = records.select("package_id", *[F.col(c).alias(f"n_{c}") for c in _VERSION_FIELDS])
    if history is None:
        return incoming.select(
            F.inline(F.array(_version("n_", t, F.lit(None).cast("timestamp"), F.lit(True))))
        ).select(*HISTORY_COLUMNS)

    current = history.where(F.col("is_current")).select(
        "package_id", *[F.col(c).alias(f"o_{c}") for c in _VERSION_FIELDS], F.col("valid_from").alias("o_valid_from")
    )
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    joined = current.join(incoming, "package_id", "full_outer")

    none_ts = F.lit(None).cast("timestamp")
    keep_old = _version("o_", F.col("o_valid_from"), none_ts, F.lit(True))
    open_new = _version("n_", t, none_ts, F.lit(True))
    close_old = _version("o_", F.col("o_valid_from"), t, F.lit(False))

    has_old = F.col("o_record_hash").isNotNull()
    has_new = F.col("n_record_hash").isNotNull()
    out = (
        F.when(~has_new, F.array(keep_old))
        .when(~has_old, F.array(open_new))
        .when(F.col("o_record_hash") == F.col("n_record_hash"), F.array(keep_old))
        .when(F.col("o_valid_from") == t, F.array(open_new))
        .otherwise(F.array(close_old, open_new))
    )
    updated = joined.select(F.inline(out)).select(*HISTORY_COLUMNS)
    return closed.unionByName(updated)


def classify_changes(incoming: DataFrame, history: DataFrame | None) -> DataFrame:
    """Label incoming (package_id, record_hash) rows against the current versions.

    INSERT without a current version, UPDATE when the fingerprint differs,
    NO_CHANGE otherwise.
    """
    rows = incoming.select("package_id", "record_hash").distinct()
    if history is None:
        return rows.withColumn("change_type", F.lit("INSERT"))
    current = history.where(F.col("is_current")).select("package_id", F.col("record_hash").alias("_cur"))
    return rows.join(current, "package_id", "left").select(
        "package_id",
        "record_hash",
        F.when(F.col("_cur").isNull(), F.lit("INSERT"))
        .when(F.col("_cur") != F.col("record_hash"), F.lit("UPDATE"))
        .otherwise(F.lit("NO_CHANGE"))
        .alias("change_type"),
    )


def versions_of(history: DataFrame, package_id: str, current_only: bool = False) -> DataFrame:
    """All versions of one package in order, numbered from 1 (or only its current version)."""
    w = Window.partitionBy("package_id").orderBy("valid_from")
    rows = (
        history.where(F.col("package_id") == F.lit(package_id))
        .withColumn("version_number", F.row_number().over(w))
        .select(
            "package_id", "version_number", "version", "description", "publisher_id", "is_verified",
            "record_hash", "valid_from", "valid_to", "is_current",
        )
    )
    return rows.where(F.col("is_current")) if current_only else rows


def state_at(history: DataFrame, t: str | dt.datetime) -> DataFrame:
    """Each package as it was at instant ``t``: ``valid_from <= t < valid_to`` (open-ended when NULL)."""
    at = ts_lit(t)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *HISTORY_COLUMNS
    )


def attribute_changes(history: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """Per package: did the description or publisher ever change, and did the description change recently?

    Each version is compared with the one before it (NULL equals NULL). A
    description change in a version opened after ``as_of - days`` raises
    ``RECENT_DESCRIPTION_CHANGE``.
    """
    w = Window.partitionBy("package_id").orderBy("valid_from")
    since = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    desc_changed = has_prev & ~F.col("description").eqNullSafe(F.lag("description").over(w))
    pub_changed = has_prev & ~F.col("publisher_id").eqNullSafe(F.lag("publisher_id").over(w))
    steps = history.select(
        "package_id",
        "valid_from",
        desc_changed.alias("_d"),
        pub_changed.alias("_p"),
    )
    out = steps.groupBy("package_id").agg(
        F.bool_or("_d").alias("description_changed"),
        F.bool_or("_p").alias("publisher_changed"),
        F.bool_or(F.col("_d") & (F.col("valid_from") > since)).alias("recent_description_change"),
    )
    return out.withColumn(
        "risk_flags",
        F.when(F.col("recent_description_change"), F.array(F.lit("RECENT_DESCRIPTION_CHANGE"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
