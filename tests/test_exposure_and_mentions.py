"""Exposure periods, CVE mentions and downloads per day against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

from supplywatch.operators import cves, exposure, series
from supplywatch.plans import registry, vulns
from supplywatch.plans.inputs import cve_table, issues_table, package_history, raw, releases_table

AS_OF = dt.datetime(2025, 6, 1, 6)
T0 = dt.datetime(2025, 1, 1)


def version(text):
    return tuple(map(int, text.split("."))) if text is not None and re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+", text) else None


def expected_periods(history, fixes, scores):
    """Exposure at every moment at which anything changes, then neighbouring moments joined."""
    known = defaultdict(list)
    for cve, package, fixed, released in fixes:
        if version(fixed) is not None and released is not None and released <= AS_OF:
            known[package].append((cve, version(fixed), released))
    versions = defaultdict(list)
    for package, offered, start, end in history:
        versions[package].append((version(offered), start, end))
    out = set()
    for package, rows in versions.items():
        moments = {t for _, start, end in rows for t in (start, end) if t} | {r for _, _, r in known[package]}
        current = None
        for t in sorted(moments):
            exposed = set()
            for v in (v for v, start, end in rows if v is not None and start <= t and (end is None or t < end)):
                for cve in {c for c, _, r in known[package] if r <= t}:
                    if all(v < f for c, f, r in known[package] if c == cve and r <= t):
                        exposed.add(cve)
            if exposed:
                current = current or [t, set()]
                current[1] |= exposed
            elif current:
                out.add((package, current[0], t, len(current[1]), worst(current[1], scores)))
                current = None
        if current:
            out.add((package, current[0], None, len(current[1]), worst(current[1], scores)))
    return out


def worst(found, scores):
    return max((scores[c] for c in found if scores.get(c) is not None), default=None)


def test_exposure_periods_on_random_histories(spark):
    rng = random.Random(3)
    day = lambda n: T0 + dt.timedelta(days=n)
    texts = ["1.0.0", "1.2.0", "1.10.0", "01.2.0", "2.0.0", "2.1", None]
    history, fixes = [], []
    for package in map(str, range(60)):
        days = sorted(rng.sample(range(40), 5))
        history += [(package, rng.choice(texts), day(a), b and day(b)) for a, b in zip(days, [*days[1:], None])]
        for _ in range(rng.randint(0, 6)):
            released = rng.choice([None, day(300), *map(day, range(0, 45, 3))])
            fixes.append((rng.choice("abc"), package, rng.choice(["1.1.0", "1.2.0", "2.0.0", "3.0.0", "v4"]), released))
    scores = {"a": 5.0, "b": None}
    got = exposure.exposure_periods(
        spark.createDataFrame(history, "package_id string, version string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame(fixes, "cve_id string, package_id string, fixed_version string, released_at timestamp"),
        spark.createDataFrame(list(scores.items()), "cve_id string, cvss_score double"),
        AS_OF,
    )
    rows = got.collect()
    assert len(rows) == len(set(rows)) > 20
    assert set(map(tuple, rows)) == expected_periods(history, fixes, scores)


def test_exposure_periods_of_the_feeds(spark, sf001, odd):
    for folder in (sf001, odd):
        history = package_history(spark, folder).select("package_id", "version", "valid_from", "valid_to").collect()
        fixes = raw(spark, folder, "cve_fixes").select("cve_id", "package_id", "fixed_version", "released_at").collect()
        scores = {r.cve_id: r.cvss_score for r in cve_table(spark, folder).select("cve_id", "cvss_score").collect()}
        got = vulns.exposure_periods(spark, folder).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected_periods(history, fixes, scores)))


def test_cve_ids_in_text(spark):
    items = [
        ("ISSUE", 1, T0, "CVE-2024-12345, cve-2024-12345 and xCVE-2024-1111 or (Cve-2023-0001)."),
        ("ISSUE", 2, None, "CVE-2024-123 CVE-20245-1234 CVE_2024-1234 ecve-2024-1234"),
        ("RELEASE", 1, T0 + dt.timedelta(hours=23), "éCVE-2024-12345678901234567890x"),
        ("RELEASE", 2, None, "fixes CVE-2023-0001"),
        ("RELEASE", 3, T0, None),
    ]
    feed = [("CVE-2023-0001", "HIGH", T0 + dt.timedelta(days=2, hours=1)), (None, "LOW", T0), ("cve-2024-12345", "LOW", T0)]
    got = cves.cve_mentions(
        spark.createDataFrame(items, "item_type string, item_id long, created_at timestamp, text string"),
        spark.createDataFrame(feed, "cve_id string, severity string, published_date timestamp"),
    )
    assert {(r.cve_id, r.item_type, r.item_id, r.in_feed, r.severity, r.lead_days) for r in got.collect()} == {
        ("CVE-2024-12345", "ISSUE", 1, False, None, None),
        ("CVE-2023-0001", "ISSUE", 1, True, "HIGH", 2),
        ("CVE-2024-12345678901234567890", "RELEASE", 1, False, None, None),
        ("CVE-2023-0001", "RELEASE", 2, True, "HIGH", None),
    }


def test_cve_mentions_of_the_feeds(spark, sf001):
    pattern = re.compile(r"(?<![a-z0-9])cve-[0-9]{4}-[0-9]{4,}", re.IGNORECASE | re.ASCII)
    expected = set()
    for r in issues_table(spark, sf001).collect():
        expected |= {(m.upper(), "ISSUE", r.issue_id) for text in (r.title, r.body) for m in pattern.findall(text or "")}
    for r in releases_table(spark, sf001).collect():
        expected |= {(m.upper(), "RELEASE", r.release_id) for text in (r.name, r.release_notes) for m in pattern.findall(text or "")}
    feed = {r.cve_id: r.severity for r in cve_table(spark, sf001).collect()}
    got = vulns.cve_mentions(spark, sf001).collect()
    assert len(got) == len(expected) > 0
    assert {(r.cve_id, r.item_type, r.item_id) for r in got} == expected
    assert all(r.in_feed == (r.cve_id in feed) and r.severity == feed.get(r.cve_id) for r in got)


def expected_downloads(readings):
    highest = defaultdict(dict)
    for package, day, downloads in readings:
        if downloads is not None:
            highest[package][day] = max(downloads, highest[package].get(day, downloads))
    out = {}
    for package, read in highest.items():
        first, per_day = min(read), {}
        for day in (first + dt.timedelta(days=i) for i in range((max(read) - first).days + 1)):
            before = max((d for d in read if d < day), default=None)
            if before is not None:
                after = min(d for d in read if d >= day)
                total = lambda limit: max(n for d, n in read.items() if d <= limit)
                per_day[day] = (total(after) - total(before)) / (after - before).days
            week = [per_day.get(day - dt.timedelta(days=i)) for i in range(7)]
            out[package, day] = (day in read, per_day.get(day), None if None in week else sum(week))
    return out


def test_daily_downloads(spark, odd):
    rng = random.Random(8)
    rows = [
        (p, T0.date() + dt.timedelta(days=rng.randrange(40)), rng.choice([None, rng.randrange(1000)]))
        for p in "aaaaabbbc" for _ in range(6)
    ]
    made = spark.createDataFrame(rows + rows[:5], "package_id string, snapshot_date date, downloads long")
    stored = raw(spark, odd, "download_series").select("package_id", "snapshot_date", "downloads")
    for got, readings in ((series.daily_downloads(made), rows), (registry.daily_downloads(spark, odd), stored.collect())):
        got, expected = got.collect(), expected_downloads(readings)
        assert len(got) == len(expected) > 40
        for r in got:
            has_reading, daily, week = expected[r.package_id, r.day]
            assert r.has_reading == has_reading
            for a, b in ((r.daily_downloads, daily), (r.downloads_7d, week)):
                assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-6)
