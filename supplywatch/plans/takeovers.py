"""Jobs that watch publishers: who belongs together, whom a takeover reached, and the security alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplywatch.operators import alerts, exposure, feeds, history, networks
from supplywatch.plans.inputs import cve_rows, package_history, raw
from supplywatch.session import materialize, new_run_dir
from supplywatch.sources.raw import fetch_micros
from supplywatch.sources.sinks import append_new


def publisher_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Every publisher with the network it belongs to through shared packages and repositories."""
    return networks.publisher_networks(feeds.parse_packages(raw(spark, folder, "package_raw")))


def takeover_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Installs that followed each change of publisher, and the other packages of the new publisher."""
    stored = materialize(package_history(spark, folder), "package-history")
    return exposure.takeover_reach(stored, raw(spark, folder, "installs"))


def security_alerts(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Bring the alert log under ``table_dir`` up to date with every registry snapshot and return it."""
    log = raw(spark, folder, "package_raw")
    snapshots = fetch_micros(log)
    listed = materialize(feeds.parse_packages(log), "registry-records")
    changes = history.replay_history(history.snapshot_records(listed)[0])
    raised = (
        alerts.critical_cves(cve_rows(spark, folder), snapshots)
        .unionByName(alerts.suspicious_packages(listed, snapshots))
        .unionByName(alerts.changed_publishers(changes))
    )
    path = f"{table_dir or new_run_dir(spark, 'alerts')}/security_alerts"
    return append_new(raised, path, ["alert_time", "alert_type", "subject_id"])
