"""Jobs over the package change history (type 2).

The stored history has two parts. ``package_history`` holds the current versions and is replaced by each
snapshot; ``package_history_closed`` takes the versions that a snapshot closed, in a folder of that
snapshot, and is never rewritten. :func:`read_history` puts them together. Two columns of the first
part say which folders belong to it: those after ``base_micros`` and up to ``applied_micros``. A job
stopped between the two writes leaves a folder that does not belong yet, and a rerun completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.operators import feeds, history, metrics
from supplywatch.operators.packages import record_hash
from supplywatch.plans.inputs import DEFAULT_AS_OF, newest_packages, package_history, raw, snapshot_records
from supplywatch.session import materialize, new_run_dir
from supplywatch.sources.raw import micros_lit, newest_fetch_micros
from supplywatch.sources.sinks import append_new, is_written, read_current, replace_table

# The most downloaded package, whose versions the example history query lists.
EXAMPLE_PACKAGE = "342ce22b4ed990ad"


def replay_package_history(spark: SparkSession, folder: str) -> DataFrame:
    """The package history built by applying every registry snapshot in fetch order."""
    return package_history(spark, folder)


def _marks(table: DataFrame | None) -> tuple[int | None, int | None]:
    """``base_micros`` and ``applied_micros`` of the first part; None for a whole history without them."""
    if table is None or "applied_micros" not in table.columns:
        return None, None
    return tuple(table.agg(F.max("base_micros"), F.max("applied_micros")).first())


def _store_versions(versions: DataFrame, table_dir: str, base: int, applied: int) -> DataFrame:
    marked = versions.select(*history.HISTORY_COLUMNS, F.lit(base).alias("base_micros"), F.lit(applied).alias("applied_micros"))
    return replace_table(marked, f"{table_dir}/package_history")


def read_history(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored package history under ``table_dir``, current and closed versions; None if there is none."""
    table, closed_dir = read_current(spark, f"{table_dir}/package_history"), f"{table_dir}/package_history_closed"
    if table is None:
        return None
    base, applied = _marks(table)
    versions = table.select(*history.HISTORY_COLUMNS)
    if applied is None or not is_written(spark, closed_dir):
        return versions
    closed = spark.read.schema(f"{versions._jdf.schema().toDDL()}, closed_micros bigint").parquet(closed_dir)
    in_force = (F.col("closed_micros") > base) & (F.col("closed_micros") <= applied)
    return versions.unionByName(closed.where(in_force).select(*history.HISTORY_COLUMNS))


class SnapshotRefused(ValueError):
    """A snapshot older than the history's newest version cannot be applied."""


def apply_newest_snapshot(spark: SparkSession, folder: str, previous: DataFrame | None, table_dir: str) -> DataFrame:
    """Apply the newest registry snapshot to ``previous``, store the changes and return the current versions."""
    log = raw(spark, folder, "package_raw")
    t = newest_fetch_micros(log)
    if t is None:
        return previous
    return _apply_snapshot_at(spark, log, previous, t, table_dir)


def pages_per_snapshot(log: DataFrame) -> dict[int, int]:
    """Stored pages of every registry snapshot, by fetch time in microseconds (one entry per snapshot)."""
    counts = log.where(F.col("fetched_at").isNotNull()).groupBy(F.unix_micros("fetched_at").alias("t")).count()
    return {r["t"]: r["count"] for r in counts.collect()}


def apply_pending_snapshots(spark: SparkSession, folder: str, previous: DataFrame | None, table_dir: str) -> DataFrame:
    """Bring the stored history up to date with every registry page landed so far, and return it whole.

    ``<table_dir>/package_history_applied`` holds, for each applied snapshot,
    how many pages it had. A snapshot that has other pages by now, or that was
    missing altogether when newer ones were applied, landed late: the packages
    it lists are replayed over all applied snapshots. Newer snapshots are then
    applied in fetch order, each written before the next one starts, so the
    plan never stacks one join per snapshot.
    """
    log = raw(spark, folder, "package_raw")
    pages = pages_per_snapshot(log)
    applied_path = f"{table_dir}/package_history_applied"
    applied: dict[int, int | None] = {}
    if is_written(spark, applied_path):
        stored = spark.read.parquet(applied_path)
        known = F.col("pages") if "pages" in stored.columns else F.lit(None).cast("long")
        applied = {r["t"]: r["pages"] for r in stored.select("t", known.alias("pages")).collect()}
    newest = max(applied, default=None)
    if previous is not None and newest is None:
        newest = previous.agg(F.unix_micros(F.max("valid_from")).alias("m")).first()["m"]
    late = [t for t in sorted(pages) if newest is not None and t <= newest and applied.get(t) != pages[t]]
    if late and previous is not None:
        whole = read_history(spark, table_dir)
        previous = _replay_late_packages(log, previous if whole is None else whole, late, newest, table_dir)
        record_applied(spark, table_dir, {t: pages[t] for t in late})
    for t in sorted(pages):
        if newest is None or t > newest:
            previous = _apply_snapshot_at(spark, log, previous, t, table_dir)
    whole = read_history(spark, table_dir)
    return previous if whole is None else whole


def _replay_late_packages(log: DataFrame, previous: DataFrame, late: list[int], newest: int, table_dir: str) -> DataFrame:
    """Replace the versions of all packages listed in the ``late`` snapshots by a replay up to ``newest``.

    Closed versions change as well, so the whole history is written anew; the next snapshot moves them
    to its folder.
    """
    in_late = F.unix_micros("fetched_at").isin(late)
    touched = feeds.parse_packages(log.where(in_late)).select("package_id").where("package_id is not null").distinct()
    touched = materialize(touched, "late-packages")
    records, _ = history.snapshot_records(feeds.parse_packages(log.where(F.unix_micros("fetched_at") <= newest)))
    replayed = history.replay_history(records.join(touched, "package_id", "left_semi"))
    untouched = previous.join(touched, "package_id", "left_anti")
    return _store_versions(untouched.select(*history.HISTORY_COLUMNS).unionByName(replayed), table_dir, newest, newest)


def _apply_snapshot_at(spark: SparkSession, log: DataFrame, previous: DataFrame | None, t: int, table_dir: str) -> DataFrame:
    """Apply the snapshot fetched at ``t`` (microseconds), store its changes and return the current versions.

    ``previous`` is the stored first part, or a whole history that is not stored yet. Only versions that
    the snapshot closes are added to the closed ones.

    Ids whose records conflict within the snapshot are left out and written
    to ``<table_dir>/package_history_quarantine`` with the snapshot time. A
    snapshot older than the newest version in ``previous`` is refused and
    nothing is written. Applying the same snapshot again changes nothing.
    """
    if previous is not None:
        newest_version = previous.agg(F.unix_micros(F.max("valid_from")).alias("m")).first()["m"]
        if newest_version is not None and t < newest_version:
            raise SnapshotRefused("the snapshot is older than the newest history version")
    # stored, since the records and the conflicts are written separately
    listed = materialize(feeds.parse_packages(log.where(F.col("fetched_at") == micros_lit(t))), "snapshot")
    records, conflicts = history.snapshot_records(listed)
    # One folder per snapshot, overwritten on a rerun, so quarantining is idempotent.
    conflicts.withColumnRenamed("fetched_at", "snapshot_at").write.mode("overwrite").parquet(
        f"{table_dir}/package_history_quarantine/snapshot_micros={t}"
    )
    base, _ = _marks(previous)
    base = t - 1 if base is None else base
    before = None if previous is None else previous.select(*history.HISTORY_COLUMNS)
    versions = history.apply_snapshot(before, records, micros_lit(t))
    if t > base:
        closed_now = f"{table_dir}/package_history_closed/closed_micros={t}"
        append_new(versions.where(~F.col("is_current")), closed_now, ["package_id", "valid_from"])
        versions = versions.where("is_current")
    stored = _store_versions(versions, table_dir, base, t)
    record_applied(spark, table_dir, {t: log.where(F.col("fetched_at") == micros_lit(t)).count()})
    return stored


def record_applied(spark: SparkSession, table_dir: str, pages: dict[int, int]) -> None:
    """Note snapshots (microseconds to number of pages) as applied to the history under ``table_dir``.

    One write; each snapshot is its own partition, overwritten if it is already
    there, so recording twice changes nothing.
    """
    if not pages:
        return
    rows = spark.createDataFrame([(t, n, t) for t, n in pages.items()], "t long, pages long, snapshot_micros long")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_micros").parquet(
        f"{table_dir}/package_history_applied"
    )


def update_package_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Apply the newest snapshot to the history built from all earlier snapshots.

    Without a stored history under ``table_dir`` the previous history is
    replayed from the earlier snapshots first.
    """
    table_dir = table_dir or new_run_dir(spark, "history")
    previous = read_current(spark, f"{table_dir}/package_history")
    if previous is None:
        previous = materialize(package_history(spark, folder, before_newest=True), "earlier-history")
    apply_newest_snapshot(spark, folder, previous, table_dir)
    whole = read_history(spark, table_dir)
    return (previous if whole is None else whole).select(*history.HISTORY_COLUMNS)


def classify_package_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record of the newest snapshot as INSERT, UPDATE or NO_CHANGE against earlier history."""
    incoming = record_hash(newest_packages(spark, folder))
    return history.classify_changes(incoming, package_history(spark, folder, before_newest=True))


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the newest snapshot per change type."""
    return metrics.change_counts(classify_package_changes(spark, folder))


def package_versions(spark: SparkSession, folder: str, package_id: str = EXAMPLE_PACKAGE) -> DataFrame:
    """Every version of one package, numbered in order."""
    return history.versions_of(package_history(spark, folder), package_id)


def packages_state_at(spark: SparkSession, folder: str, t: str | dt.datetime = "2025-05-28T06:00:00+00:00") -> DataFrame:
    """Each package as it was at instant ``t``."""
    return history.state_at(package_history(spark, folder), t)


def history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """All, current and closed versions and distinct packages of the history."""
    return metrics.history_stats(package_history(spark, folder))


def most_changed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten packages with the most history versions."""
    return metrics.most_changed(package_history(spark, folder), 10)


def attribute_changes(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Packages whose description or publisher ever changed, and recent description changes."""
    return history.attribute_changes(package_history(spark, folder), as_of, days=7)


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ids a snapshot listed with conflicting records, so the history skipped them for that snapshot."""
    _, conflicts = snapshot_records(spark, folder)
    return conflicts.select("package_id", F.col("fetched_at").alias("snapshot_at"))


def package_takeover_watch(spark: SparkSession, folder: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Packages whose publisher ever changed and whose current version is not verified.

    A publisher change followed by an unverified release is the pattern of an
    account or namespace takeover; the rows carry the current version's
    publisher and when that version opened.
    """
    hist = package_history(spark, folder)
    changed = history.attribute_changes(hist, as_of).where(F.col("publisher_changed"))
    current = hist.where(F.col("is_current") & ~F.coalesce(F.col("is_verified"), F.lit(False)))
    return current.join(changed.select("package_id"), "package_id", "left_semi").select(
        "package_id", "name", "version", "publisher_id", "publisher_name", "is_verified",
        F.col("valid_from").alias("current_since"),
    )
