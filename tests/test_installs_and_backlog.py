"""Vulnerable installs, the issue backlog, CVE revisions and landing checks against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from supplywatch.functions.search import count_up_to
from supplywatch.functions.versions import plain_version, version_order
from supplywatch.operators import activity, cves, exposure, landed
from supplywatch.plans import codehost, landing, vulns
from supplywatch.plans.inputs import cve_fetches, cve_table, issues_table, raw

AS_OF = dt.datetime(2025, 6, 1, 6)
T0 = dt.datetime(2025, 1, 1)
RAW = "raw_data string, source string, fetched_at timestamp, ingestion_date string, status_code int, record_count int"


def version(text):
    return tuple(map(int, text.split("."))) if text is not None and re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+", text) else None


def expected_exposure(installs, fixes, scores):
    """Every install compared with every CVE of its package."""
    lowest = {}
    for cve, package, fixed, released in fixes:
        v = version(fixed)
        if v is None or (released is not None and released > AS_OF):
            continue
        old = lowest.get((package, cve))
        if old is None or v < old[0]:
            lowest[package, cve] = (v, released)
        elif v == old[0] and released is not None:
            lowest[package, cve] = (v, min(released, old[1] or released))
    by_package = defaultdict(dict)
    for (package, cve), fix in lowest.items():
        by_package[package][cve] = fix
    rows = defaultdict(list)
    for _, package, installed, at in installs:
        rows[package].append((version(installed), at))
    out = set()
    for package, listed in rows.items():
        hits = [[(c, r) for c, (f, r) in by_package[package].items() if v is not None and v < f] for v, _ in listed]
        exposing = {c for h in hits for c, _ in h}
        known = [scores[c] for c in exposing if scores.get(c) is not None]
        avoidable = sum(any(r is not None and r <= at for _, r in h) for h, (_, at) in zip(hits, listed))
        safe = max((f for f, _ in by_package[package].values()), default=None)
        out.add((
            package, len(listed), sum(v is None for v, _ in listed), sum(map(bool, hits)), avoidable, len(exposing),
            max(known, default=None), safe and ".".join(map(str, safe)),
        ))
    return out


def test_exposure_on_small_tables(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    fixes = [
        ("c1", "a", "1.10.0", day(5)), ("c1", "a", "1.2.0", None), ("c1", "a", "1.02.0", day(9)), ("c2", "a", "2.0.0", day(3)),
        ("c3", "a", "0.0.9", day(1)), ("c4", "a", "9.9.9", day(300)), ("c5", "a", "v3", day(1)), ("c2", "b", "1.0.0", None),
        ("c9", "d", "100000000000000000000000000000000000000000.0.0", day(1)), ("c2", "a", "2.0.0", day(3)),
    ]
    versions = ["1.1.0", "1.2.0", "01.9.9", "2.0.0", "1.10", None, "0.1.0", "1.2.0\n"]
    installs = [(i, "a", v, day(d)) for i, (v, d) in enumerate((v, d) for v in versions for d in (2, 3, 9))]
    installs += [(100, "b", "0.9.0", day(3)), (101, "c", "1.0.0", day(3)), (102, "d", "99999999999999999999999.1.1", day(1))]
    scores = [("c1", 5.0), ("c2", 7.5), ("c3", 9.9), ("c9", None)]
    got = exposure.vulnerable_installs(
        spark.createDataFrame(installs, "install_id long, package_id string, version string, installed_at timestamp"),
        spark.createDataFrame(fixes, "cve_id string, package_id string, fixed_version string, released_at timestamp"),
        spark.createDataFrame(scores, "cve_id string, cvss_score double"),
        AS_OF,
    )
    assert {tuple(r) for r in got.collect()} == expected_exposure(installs, fixes, dict(scores))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_exposure_of_all_installs(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    installs = raw(spark, folder, "installs").select("install_id", "package_id", "version", "installed_at").collect()
    fixes = raw(spark, folder, "cve_fixes").select("cve_id", "package_id", "fixed_version", "released_at").collect()
    scores = dict(map(tuple, cve_table(spark, folder).select("cve_id", "cvss_score").collect()))
    got = [tuple(r) for r in vulns.vulnerable_installs(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_exposure(installs, fixes, scores)


def test_versions_sort_by_number_and_search_counts(spark):
    texts = ["1.10.0", "1.9.0", "0.0.0", "007.1.00", "10.0.0", "1.2", "1.2.3.4", "", None, "1.2.3\n", "1." + "9" * 50 + ".0"]
    plain = plain_version(F.col("v"))
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", plain.alias("p"), version_order(plain).alias("o"))
    rows = {r.v: r for r in rows.collect()}
    assert rows["007.1.00"].p == "7.1.0"
    valid = [t for t in texts if version(t)]
    assert [t for t in texts if t in rows and rows[t].p is not None] == valid
    assert sorted(valid, key=lambda t: rows[t].o) == sorted(valid, key=version)
    searches = [(list(range(0, 2 * n, 2)), x) for n in range(12) for x in range(-1, 2 * n + 1)]
    df = spark.createDataFrame(searches, "a array<int>, x int").withColumn("n", count_up_to(F.col("a"), F.col("x")))
    assert all(r.n == sum(y <= r.x for y in r.a) for r in df.collect())


def expected_backlog(issues, last_day):
    """Count the open issues of every day one by one."""
    rows = defaultdict(list)
    for r in issues:
        if r.repo_name is not None and r.created_at is not None and not (r.state == "closed" and r.closed_at is None):
            closed = None if r.closed_at is None else max(r.closed_at, r.created_at).date()
            rows[r.repo_name].append((r.created_at.date(), closed, r.is_security_related is True))
    out = set()
    for repo, listed in rows.items():
        day = min(created for created, _, _ in listed)
        while day <= last_day:
            still = [s for created, closed, s in listed if created <= day and (closed is None or closed > day)]
            opened, ended = sum(c == day for c, _, _ in listed), sum(c == day for _, c, _ in listed)
            out.add((repo, day, opened, ended, len(still), sum(still)))
            day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_backlog_counts_every_day(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = [tuple(r) for r in codehost.issue_backlog(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_backlog(issues_table(spark, folder).collect(), dt.date(2025, 6, 1))


def test_backlog_edges(spark):
    at = lambda d, h=0: dt.datetime(2025, 5, d, h)
    issues = [
        ("r", "open", at(1), None, True), ("r", "closed", at(1), at(1, 5), None), ("r", "closed", at(4), at(2), True),
        ("r", "closed", at(2), None, True), ("r", None, at(5), at(20), False), ("late", "open", at(20), None, True),
        (None, "open", at(1), None, True), ("r", "open", None, None, True), ("r", "open", at(11), at(12), True),
    ]
    frame = spark.createDataFrame(
        issues, "repo_name string, state string, created_at timestamp, closed_at timestamp, is_security_related boolean"
    )
    got = activity.issue_backlog(frame, dt.date(2025, 5, 10))
    assert {tuple(r) for r in got.collect()} == expected_backlog(frame.collect(), dt.date(2025, 5, 10))


def test_revisions_of_one_cve(spark):
    at = lambda n: T0 + dt.timedelta(days=n)
    rows = [
        ("c", at(0), 1, 5.0, None, None, "New"), ("c", at(1), 1, 7.5, None, None, "New"), ("c", at(2), 2, 5.0, None, None, "New"),
        ("c", at(2), 1, 1.0, None, None, "Old"), ("c", at(3), 1, None, None, 5.0, "New"), ("c", at(4), 1, 5.0, "HIGH", None, None),
        (None, at(0), 1, 5.0, None, None, "New"), (None, at(1), 1, 6.0, None, None, "New"), ("d", at(9), 1, 6.0, None, None, "New"),
    ]
    frame = spark.createDataFrame(
        rows + rows[:2],
        "cve_id string, fetched_at timestamp, entry_index int, v31_score double, v31_severity string, v2_score double, status string",
    )
    assert sorted(map(tuple, cves.cve_revisions(frame).collect())) == [
        ("c", at(1), 5.0, 7.5, "MEDIUM", "HIGH", "New", "New"),
        ("c", at(2), 7.5, 5.0, "HIGH", "MEDIUM", "New", "New"),
        ("c", at(4), 5.0, 5.0, "MEDIUM", "HIGH", "New", None),
    ]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_revisions_of_all_fetches(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    states = defaultdict(dict)
    rated = cves.rate_cves(cve_fetches(spark, folder)).where("cve_id is not null").collect()
    for r in sorted(rated, key=lambda r: (r.fetched_at, r.entry_index)):
        states[r.cve_id][r.fetched_at] = (r.cvss_score, r.severity, r.status)
    expected = Counter()
    for cve, by_time in states.items():
        times = list(by_time)
        for a, b in zip(times, times[1:]):
            old, new = by_time[a], by_time[b]
            if old != new:
                expected[(cve, b, *(v for pair in zip(old, new) for v in pair))] += 1
    assert Counter(map(tuple, vulns.cve_revisions(spark, folder).collect())) == expected


BODIES = ['[{"a":1},2]', '{"vulnerabilities":[1,2,3]}', '{"vulnerabilities":7}', "{}", "[]", "3", '[{"a":1', "", "x", '{"a":1}]', "[1]}", "[1],[2]"]


def reconciled(rows):
    out = {}
    for key in {(r[1], r[3]) for r in rows}:
        landed_rows = [r for r in rows if (r[1], r[3]) == key]
        counts = []
        for body, _, fetched, day, _, counted in set(landed_rows):
            try:
                value = json.loads(body)
            except ValueError:
                counts.append((None, False, str(fetched.date()) != day))
                continue
            inner = value.get("vulnerabilities") if isinstance(value, dict) else value
            n = len(inner) if isinstance(inner, list) else 1
            counts.append((n, counted is not None and counted != n, str(fetched.date()) != day))
        out[key] = (
            len(landed_rows), len(landed_rows) - len(counts), sum(late for _, _, late in counts), sum(n is None for n, _, _ in counts),
            sum(n or 0 for n, _, _ in counts), sum(bad for _, bad, _ in counts),
        )
    return out


def test_damaged_repeated_late_and_miscounted_pages(spark):
    rows = [(b, f"s{i % 2}", T0, "2025-01-01", 200, 2 if i % 3 else None) for i, b in enumerate(BODIES)]
    rows += [rows[0], rows[0], ("[1]", "s0", T0, "2025-01-02", None, 1), ("x", "s3", T0, "odd", None, 1)]
    inspected = landed.inspect_pages(spark.createDataFrame(rows, RAW))
    got = {(r[0], r[1]): tuple(r)[2:] for r in landed.reconcile_pages(inspected).collect()}
    assert got == reconciled(rows)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_all_feeds_reconcile_and_bad_pages_are_kept_once(spark, request, folder_fixture, tmp_path):
    folder = request.getfixturevalue(folder_fixture)
    rows = [tuple(r) for name in landing.rawlog.RAW_TABLES for r in raw(spark, folder, name).select(*landed.ENVELOPE).collect()]
    for _ in range(2):
        got = {(r[0], r[1]): tuple(r)[2:] for r in landing.reconcile_landing(spark, folder, str(tmp_path)).collect()}
        assert got == reconciled(rows)
        kept = spark.read.parquet(str(tmp_path / "landing_quarantine"))
        assert kept.count() == sum(v[3] + v[5] for v in got.values()) == kept.select("page_id").distinct().count()
        assert {tuple(r) for r in kept.select(*landed.ENVELOPE).collect()} <= set(rows)
