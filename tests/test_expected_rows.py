"""Reports over the change history and the raw log against rows computed in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from supplywatch.operators import feeds
from supplywatch.plans import changes, daily, landing
from supplywatch.plans.inputs import cve_table, issues_table, packages_table, releases_table, repo_metrics_table
from supplywatch.sources.raw import read_table
from tests.test_history import _hash, brute_force_replay

RAW = ("package_raw", "cve_raw", "repo_raw", "issue_raw", "release_raw", "contributor_raw")


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def listed(spark, folder):
    return [r.asDict() for r in feeds.parse_packages(read_table(spark, folder, "package_raw")).collect()]


def _none_first(value):
    return (value is not None, value or "")


def test_changes_of_the_newest_snapshot(spark, folder, listed):
    newest = max(r["fetched_at"] for r in listed if r["fetched_at"])
    earlier = [r for r in listed if r["fetched_at"] and r["fetched_at"] < newest]
    current = {v[0]: v[8] for v in brute_force_replay(earlier) if v[-1]}
    expected = set()
    for r in listed:
        if r["fetched_at"] == newest:
            pid, fingerprint = r["package_id"], _hash(r)
            kind = "INSERT" if pid not in current else "NO_CHANGE" if current[pid] == fingerprint else "UPDATE"
            expected.add((pid, fingerprint, kind))
    got = [tuple(r) for r in changes.classify_package_changes(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected
    counts = {r["change_type"]: r["count"] for r in changes.change_counts(spark, folder).collect()}
    assert counts == Counter(kind for *_, kind in expected)


def test_versions_of_one_package_and_most_changed_packages(spark, folder, listed):
    versions = brute_force_replay(listed)
    per_package = Counter((v[0], v[1]) for v in versions)
    ranked = sorted(
        ((pid, name, n) for (pid, name), n in per_package.items() if n > 1),
        key=lambda x: (-x[2], _none_first(x[0]), _none_first(x[1])),
    )
    assert [tuple(r) for r in changes.most_changed_packages(spark, folder).collect()] == ranked[:10]

    package_id = ranked[0][0]
    own = sorted((v for v in versions if v[0] == package_id), key=lambda v: v[9])
    expected = [(i, v[3], v[2], v[4], v[6], v[8], v[9], v[10], v[11]) for i, v in enumerate(own, 1)]
    got = changes.package_versions(spark, folder, package_id).orderBy("version_number").collect()
    assert [tuple(r)[1:] for r in got] == expected


def test_table_counts(spark, folder):
    expected = {name: len(read_table(spark, folder, name).select("source").collect()) for name in RAW}
    tables = {
        "packages": packages_table, "cve_details": cve_table, "repo_metrics": repo_metrics_table,
        "issues": issues_table, "releases": releases_table,
    }
    expected |= {name: len(build(spark, folder).collect()) for name, build in tables.items()}
    assert {r.table_name: r.row_count for r in landing.table_counts(spark, folder).collect()} == expected


def test_recent_ingests(spark, folder):
    rows = read_table(spark, folder, "cve_raw").where(F.col("fetched_at").isNotNull()).collect()
    rows.sort(key=lambda r: _none_first(r.raw_data))
    rows.sort(key=lambda r: (r.fetched_at, -1 if r.record_count is None else r.record_count), reverse=True)
    expected = [(r.source, r.fetched_at, r.record_count) for r in rows[:5]]
    assert [tuple(r) for r in landing.recent_ingests(spark, folder).collect()] == expected


def test_score_trend_has_the_days_of_the_backfill(spark, folder):
    columns = ("summary_date", "security_score", "suspicious_packages", "critical_cves", "open_security_issues")
    days = daily.backfill_daily_summaries(spark, folder).collect()
    assert {tuple(r) for r in daily.score_trend(spark, folder).collect()} == {tuple(r[c] for c in columns) for r in days}
