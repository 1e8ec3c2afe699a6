"""Queries without SQL checked against plain-Python computations over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from supplywatch.operators import packages, series
from supplywatch.plans import codehost, daily, registry, vulns
from supplywatch.plans.inputs import cve_table, issues_table, packages_table
from supplywatch.sources.raw import read_table


def test_download_anomalies_match_a_direct_computation(spark, odd):
    raw = read_table(spark, odd, "download_series")
    rows = {(r.package_id, r.observed_at): r for r in raw.collect()}
    by_pkg = defaultdict(list)
    for r in rows.values():
        by_pkg[r.package_id].append(r)
    expected = {}
    for pid, rs in by_pkg.items():
        rs.sort(key=lambda r: (r.snapshot_date, r.observed_at))
        deltas = [None] + [
            (b.downloads - a.downloads) if a.downloads is not None and b.downloads is not None else None
            for a, b in zip(rs, rs[1:])
        ]
        vals = [d for d in deltas if d is not None]
        mean = statistics.fmean(vals) if vals else None
        std = statistics.stdev(vals) if len(vals) > 1 else None
        for r, d in zip(rs, deltas):
            if std is None or std == 0:
                z = 0.0
            else:
                z = None if d is None else (d - mean) / std
            expected[(pid, r.observed_at)] = (d, z, None if z is None else abs(z) > 3.0)
    got = series.download_anomalies(raw).collect()
    assert len(got) == len(expected)
    for r in got:
        d, z, flag = expected[(r.package_id, r.observed_at)]
        assert r.download_delta == d
        assert (r.download_zscore is None) == (z is None)
        if z is not None:
            assert math.isclose(r.download_zscore, z, rel_tol=1e-9, abs_tol=1e-9)
        assert r.is_download_anomaly == flag


def test_zscore_edges(spark):
    base = dt.datetime(2025, 1, 1)

    def series_of(pid, values):
        return [(pid, (base + dt.timedelta(days=i)).date(), v, base + dt.timedelta(days=i)) for i, v in enumerate(values)]

    ten_and_spike = [i * 10 for i in range(11)] + [100 + 1000]
    nine_and_spike = [i * 10 for i in range(10)] + [90 + 1000]
    flat = [i * 5 for i in range(6)]
    rows = series_of("a", ten_and_spike) + series_of("b", nine_and_spike) + series_of("c", flat)
    df = spark.createDataFrame(rows, "package_id string, snapshot_date date, downloads bigint, observed_at timestamp")
    got = series.download_anomalies(df).collect()
    last = {r.package_id: r for r in got if r.observed_at == max(x.observed_at for x in got if x.package_id == r.package_id)}
    assert abs(last["a"].download_zscore - 3.015) < 1e-3 and last["a"].is_download_anomaly
    assert abs(last["b"].download_zscore - 2.846) < 1e-3 and not last["b"].is_download_anomaly
    assert all(r.download_zscore == 0.0 for r in got if r.package_id == "c")


def test_nearest_rank_percentile_is_exact(spark, sf001):
    table = packages_table(spark, sf001)
    values = sorted(r.downloads for r in table.select("downloads").collect() if r.downloads is not None)
    k = math.ceil(0.9 * len(values))
    expected = values[k - 1]
    assert packages.nearest_rank_percentile(table, "downloads", 0.9) == expected
    got = registry.unverified_popular(spark, sf001).collect()
    rows = [r for r in table.collect() if r.is_verified is False and r.downloads is not None and r.downloads >= expected]
    assert sorted(r.package_id for r in got) == sorted(r.package_id for r in rows)


def test_approximate_percentile_within_one_percent(spark, sf001):
    table = packages_table(spark, sf001)
    values = sorted(r.downloads for r in table.select("downloads").collect() if r.downloads is not None)
    got = registry.unverified_popular_approx(spark, sf001).collect()
    n = len(values)
    if got:
        t = got[0].threshold
        rank_lo = sum(1 for v in values if v < t) + 1
        rank_hi = sum(1 for v in values if v <= t)
        assert rank_hi >= 0.89 * n and rank_lo <= 0.91 * n
        assert all(r.downloads >= t for r in got)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_typosquats_match_all_pairs(spark, sf001):
    table = packages_table(spark, sf001).where("name IS NOT NULL")
    best = {}
    for r in table.select("name", "downloads").collect():
        d = r.downloads
        if r.name not in best or (d is not None and (best[r.name] is None or d > best[r.name])):
            best[r.name] = d if r.name not in best or d is not None else best[r.name]
    ranked = sorted(best, key=lambda n: (best[n] is None, -(best[n] or 0), n))[:50]
    expected = {
        (p, c, _levenshtein(p, c)) for p in ranked for c in best if c != p and 1 <= _levenshtein(p, c) <= 2
    }
    got = {tuple(r) for r in registry.typosquat_candidates(spark, sf001).collect()}
    assert got == expected


def _semver(v):
    try:
        parts = v.split(".")
        if len(parts) != 3 or not all(p.isdigit() for p in parts):
            return None
        return tuple(int(p) for p in parts)
    except AttributeError:
        return None


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_vulnerability_timeline_matches_a_direct_computation(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    as_of = dt.datetime(2025, 6, 1, 6)
    cves = {r.cve_id: r for r in cve_table(spark, folder).where("cve_id IS NOT NULL").collect()}
    fixes = {tuple(r) for r in read_table(spark, folder, "cve_fixes").collect()}
    installs = read_table(spark, folder, "installs").collect()
    by_pkg = defaultdict(list)
    for i in installs:
        by_pkg[i.package_id].append(i)
    got = {r.cve_id: r for r in vulns.vulnerability_timeline(spark, folder).collect()}
    assert set(got) == set(cves)
    for cid, cve in cves.items():
        cands = sorted(
            (f[3], f[1], f[2]) for f in fixes if f[0] == cid and f[3] is not None and f[3] <= as_of
        )
        row = got[cid]
        if not cands:
            assert row.status == "OPEN" and row.patch_released_date is None and row.adoption_rate_7d is None
            continue
        released, pkg, fixed = cands[0]
        assert row.status == "PATCHED" and row.patch_released_date == released.date()
        for days, value in ((7, row.adoption_rate_7d), (30, row.adoption_rate_30d)):
            window = [i for i in by_pkg[pkg] if released <= i.installed_at < released + dt.timedelta(days=days)]
            if not window:
                assert value is None
                continue
            ok = sum(1 for i in window if _semver(i.version) is not None and _semver(i.version) >= _semver(fixed))
            pct = (ok * 20000 + len(window)) // (2 * len(window))
            assert float(value) == pct / 100


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_backfill_equals_each_day_computed_from_truncated_tables(spark, request, folder_fixture, tmp_path):
    data_dir = request.getfixturevalue(folder_fixture)
    backfill = {r.summary_date: tuple(r) for r in daily.backfill_daily_summaries(spark, data_dir).collect()}
    times = sorted(set(pq.read_table(f"{data_dir}/package_raw.parquet").column("fetched_at").to_pylist()))
    assert len(backfill) == len({t.date() for t in times})
    for t in times:
        truncated = tmp_path / t.strftime("%Y%m%d%H%M")
        truncated.mkdir()
        for name in ("package_raw", "cve_raw", "repo_raw", "issue_raw"):
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            pq.write_table(table.filter(pc.less_equal(table.column("fetched_at"), t)), truncated / f"{name}.parquet")
        direct = tuple(daily.daily_security_summary(spark, str(truncated), as_of=t).first())
        assert backfill[t.date()] == direct


@pytest.mark.parametrize("q", [0.01, 0.5, 0.9, 1.0])
def test_nearest_rank_percentile_on_skewed_values(spark, q):
    rng = random.Random(11)
    # one value repeated a third of the time, the rest spread out, plus NULLs
    values = [7] * 300 + [rng.randrange(0, 10_000) for _ in range(600)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "downloads bigint")
    present = sorted(v for v in values if v is not None)
    expected = present[max(1, math.ceil(q * len(present))) - 1]
    assert packages.nearest_rank_percentile(df, "downloads", q) == expected


def test_issue_label_trends_count_by_week(spark, sf0001):
    expected = defaultdict(lambda: [0, 0])
    for r in issues_table(spark, sf0001).collect():
        if r.created_at is None:
            continue
        day = r.created_at.date()
        week = day - dt.timedelta(days=day.weekday())
        expected[(r.repo_name, week)][0] += 1
        expected[(r.repo_name, week)][1] += int(r.is_security_related is True)
    got = {(r.repo_name, r.week_start): [r.issues, r.security_issues] for r in codehost.issue_label_trends(spark, sf0001).collect()}
    assert got == dict(expected)


def test_fix_latency_counts(spark, sf001):
    timeline = vulns.vulnerability_timeline(spark, sf001).collect()
    got = {r.severity: r for r in vulns.fix_latency_by_severity(spark, sf001).collect()}
    for sev in {r.severity for r in timeline}:
        rows = [r for r in timeline if r.severity == sev]
        days = [r.days_to_patch for r in rows if r.days_to_patch is not None]
        assert got[sev].cves == len(rows)
        assert got[sev].patched_cves == sum(1 for r in rows if r.status == "PATCHED")
        if days:
            assert math.isclose(got[sev].mean_days_to_patch, statistics.fmean(days))
            assert got[sev].median_days_to_patch in days
