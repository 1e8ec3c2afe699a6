"""The daily job and the lighter refresh: results, reruns and stops part-way."""

from __future__ import annotations

from decimal import Decimal

from supplywatch.operators.history import HISTORY_COLUMNS
from supplywatch.plans import daily
from supplywatch.plans.changes import apply_pending_snapshots, read_history
from supplywatch.plans.inputs import cve_table, issues_table, package_history, packages_table
from supplywatch.sources.sinks import read_current, replace_table
from tests.compare import spark_rows

TABLES = (
    "packages", "cve_details", "repo_metrics", "issues", "releases", "contributors",
    "package_risk_scores", "suspicious_packages", "daily_security_summary",
)


def _snapshot(spark, warehouse):
    stored = {t: spark_rows(read_current(spark, f"{warehouse}/{t}"))[1] for t in TABLES}
    return stored | {"package_history": spark_rows(read_history(spark, warehouse))[1]}


def test_daily_job_returns_the_summary_and_reruns_change_nothing(spark, sf0001, tmp_path):
    wh = str(tmp_path / "wh")
    first = daily.daily_refresh(spark, sf0001, warehouse=wh).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in daily.daily_security_summary(spark, sf0001).collect()]
    before = _snapshot(spark, wh)
    daily.daily_refresh(spark, sf0001, warehouse=wh).collect()
    assert _snapshot(spark, wh) == before
    history = read_history(spark, wh).select(*HISTORY_COLUMNS)
    assert spark_rows(history)[1] == spark_rows(package_history(spark, sf0001))[1]


def test_a_run_stopped_after_the_history_bootstrap_finishes_the_same(spark, sf0001, tmp_path):
    clean, stopped = str(tmp_path / "clean"), str(tmp_path / "stopped")
    daily.daily_refresh(spark, sf0001, warehouse=clean).collect()
    # a stop right after the earlier snapshots were replayed: only that table exists
    replace_table(package_history(spark, sf0001, before_newest=True), f"{stopped}/package_history")
    daily.daily_refresh(spark, sf0001, warehouse=stopped).collect()
    assert _snapshot(spark, stopped) == _snapshot(spark, clean)


def test_refresh_summary_uses_the_linear_score(spark, sf0001, tmp_path):
    row = daily.scheduled_refresh(spark, sf0001, warehouse=str(tmp_path / "wh")).first()
    c, h, s, i = row.critical_cves, row.high_cves, row.suspicious_packages, row.open_security_issues
    expected = max(Decimal(0), Decimal(100) - 3 * c - Decimal("1.5") * h - Decimal("0.3") * s - i)
    assert row.security_score == int(expected)


def test_missed_days_are_applied_in_order(spark, sf0001, tmp_path):
    wh = str(tmp_path / "wh")
    # no history yet: every snapshot is pending and applied one after another
    applied = apply_pending_snapshots(spark, sf0001, None, wh).select(*HISTORY_COLUMNS)
    assert spark_rows(applied)[1] == spark_rows(package_history(spark, sf0001))[1]
    again = apply_pending_snapshots(spark, sf0001, read_current(spark, f"{wh}/package_history"), wh)
    assert spark_rows(again.select(*HISTORY_COLUMNS))[1] == spark_rows(applied)[1]


def test_a_snapshot_writes_only_current_and_newly_closed_versions(spark, odd, tmp_path):
    wh = str(tmp_path)
    whole = package_history(spark, odd).collect()
    apply_pending_snapshots(spark, odd, None, wh)
    current = read_current(spark, f"{wh}/package_history")
    assert current.count() == sum(r.is_current for r in whole)
    closed = spark.read.parquet(f"{wh}/package_history_closed")
    assert closed.count() == sum(not r.is_current for r in whole) > 0
    assert closed.where("closed_micros <> unix_micros(valid_to)").count() == 0
    # a stop after the closed versions of a later snapshot were written, before the current ones
    closed.drop("closed_micros").limit(1).write.parquet(f"{wh}/package_history_closed/closed_micros=9000000000000000")
    assert spark_rows(read_history(spark, wh))[1] == spark_rows(package_history(spark, odd))[1]


def test_health_scores_follow_the_formulas(spark, sf0001):
    cves = cve_table(spark, sf0001).collect()
    c = sum(1 for r in cves if r.severity == "CRITICAL")
    h = sum(1 for r in cves if r.severity == "HIGH")
    s = sum(1 for r in packages_table(spark, sf0001).collect() if r.is_suspicious)
    open_sec = {}
    for r in issues_table(spark, sf0001).collect():
        if r.repo_name is not None:
            open_sec.setdefault(r.repo_name, 0)
            open_sec[r.repo_name] += int(r.state == "open" and r.is_security_related is True)
    got = {r.repo_name: r for r in daily.health_score_capped(spark, sf0001).collect()}
    assert set(got) == set(open_sec)
    for repo, i in open_sec.items():
        penalty = min(Decimal(20), 2 * Decimal(c)) + min(Decimal(15), Decimal("0.5") * h) + min(Decimal(10), Decimal(s))
        penalty += min(Decimal(5), Decimal("0.5") * i)
        assert (got[repo].critical_cves, got[repo].high_cves, got[repo].suspicious_packages) == (c, h, s)
        assert got[repo].open_security_issues == i
        assert got[repo].security_score == int(Decimal(100) - penalty)
