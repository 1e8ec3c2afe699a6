"""Publisher networks, takeovers and alerts against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from supplywatch.operators import exposure, feeds, networks
from supplywatch.operators import packages as rules
from supplywatch.operators.cves import cve_details
from supplywatch.plans import takeovers
from supplywatch.plans.inputs import package_history, raw
from supplywatch.sources.raw import fetch_micros

T0 = dt.datetime(2025, 1, 1)
LISTING = "publisher_id string, package_id string, repository_url string"
VERSION = "package_id string, publisher_id string, is_verified boolean, valid_from timestamp, is_current boolean"


def union_find(links):
    """Every node with the smallest node it is linked to."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def expected_networks(listings):
    publishers = {p for p, _, _ in listings if p is not None}
    by_value = defaultdict(list)
    for publisher, package, url in listings:
        if publisher is not None:
            by_value["package", package].append(publisher)
            by_value["url", url].append(publisher)
    links = [(ps[0], p) for (_, value), ps in by_value.items() if value for p in ps]
    network = {p: p for p in publishers} | union_find(links)
    members, packages = defaultdict(set), defaultdict(set)
    for publisher, package, _ in listings:
        if publisher is not None:
            members[network[publisher]].add(publisher)
            packages[network[publisher]] |= {package} - {None}
    return {(p, n, len(members[n]), len(packages[n])) for p, n in network.items()}


def test_networks_on_small_listings(spark):
    listings = [
        ("p3", "a", None), ("p1", "a", ""), ("p2", "b", "http://x"), ("p3", "c", "http://x"), ("p9", "", "http://X"),
        ("p8", "", None), ("p7", None, ""), (None, "b", "http://x"), ("é", "d", "y"), ("z", "e", "y"), ("p1", "a", ""),
    ]
    got = networks.publisher_networks(spark.createDataFrame(listings, LISTING)).collect()
    assert len(got) == 8
    assert {tuple(r) for r in got} == expected_networks(listings)


def test_networks_of_all_snapshots(spark, odd):
    listed = feeds.parse_packages(raw(spark, odd, "package_raw"))
    rows = [tuple(r) for r in listed.select("publisher_id", "package_id", "repository_url").collect()]
    assert {tuple(r) for r in takeovers.publisher_networks(spark, odd).collect()} == expected_networks(rows)


def test_components_of_a_chain_a_star_and_loose_ends(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(1000)]
    star = [("hub", f"s{i:05}") for i in range(10_000)]
    links = [*chain, *star, ("b", "a"), ("a", "b"), ("own", "own"), (None, "x"), ("y", None)]
    got = networks.connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    expected = union_find([(a, b) for a, b in links if a and b and a != b])
    assert len(got) == len(expected)
    assert {r.node: r.component for r in got} == expected
    assert networks.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_takeovers_on_small_histories(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    versions = [
        ("twice", "p1", True, day(0), False), ("twice", "p2", True, day(2), False), ("twice", "p2", False, day(3), False),
        ("twice", "p1", None, day(5), True), ("lost", "p1", True, day(0), False), ("lost", None, True, day(1), True),
        ("kept", "p1", True, day(0), True), ("never", None, True, day(0), False), ("never", None, False, day(1), True),
    ]
    installs = [("twice", day(n)) for n in (0, 1, 2, 2, 4, 5, 9)] + [("kept", day(3)), ("other", day(3))]
    got = exposure.takeover_reach(
        spark.createDataFrame(versions, VERSION), spark.createDataFrame(installs, "package_id string, installed_at timestamp")
    )
    assert {tuple(r) for r in got.collect()} == {
        ("twice", day(2), "p1", "p2", True, 3, 0),
        ("twice", day(5), "p2", "p1", None, 2, 1),
        ("lost", day(1), "p1", None, True, 0, 0),
    }


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_takeovers_of_all_snapshots(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    versions = defaultdict(list)
    for r in package_history(spark, folder).collect():
        versions[r.package_id].append(r)
    times = defaultdict(list)
    for r in raw(spark, folder, "installs").collect():
        times[r.package_id].append(r.installed_at)
    expected = set()
    for package, rows in versions.items():
        rows.sort(key=lambda r: r.valid_from)
        changes = [(a, b) for a, b in zip(rows, rows[1:]) if a.publisher_id != b.publisher_id]
        for i, (old, new) in enumerate(changes):
            end = changes[i + 1][1].valid_from if i + 1 < len(changes) else dt.datetime.max
            since = sum(new.valid_from <= t < end for t in times[package])
            others = {
                p for p, v in versions.items() if p != package and new.publisher_id and v[-1].publisher_id == new.publisher_id
            } if new.publisher_id else set()
            expected.add((package, new.valid_from, old.publisher_id, new.publisher_id, new.is_verified, since, len(others)))
    assert expected
    assert {tuple(r) for r in takeovers.takeover_reach(spark, folder).collect()} == expected


def expected_alerts(spark, folder):
    """Compare the full state at every snapshot with that at the one before."""
    log = raw(spark, folder, "package_raw")
    fetches = feeds.parse_cve_fetches(raw(spark, folder, "cve_raw"))
    listed = feeds.parse_packages(log)
    out, critical, flagged = set(), None, {}
    for micros in fetch_micros(log):
        t = T0.replace(1970) + dt.timedelta(microseconds=micros)
        state = cve_details(fetches.where(fetches.fetched_at <= t), t).where("severity = 'CRITICAL'")
        now = {r.cve_id for r in state.select("cve_id").collect()} - {None}
        if critical is not None:
            out |= {(t, "CRITICAL_CVE", c) for c in now - critical}
        rows = rules.flag_packages(listed.where(listed.fetched_at == t), t).select("package_id", "is_suspicious").collect()
        suspicious = {r.package_id for r in rows if r.is_suspicious} - {None}
        if critical is not None:
            out |= {(t, "SUSPICIOUS_PACKAGE", p) for p in suspicious if not flagged.get(p)}
        flagged |= {r.package_id: r.package_id in suspicious for r in rows}
        critical = now
    changes = exposure.publisher_changes(package_history(spark, folder)).collect()
    return out | {(r.changed_at, "PUBLISHER_CHANGED", r.package_id) for r in changes}


def test_alerts_compare_all_snapshots_and_are_logged_once(spark, odd, tmp_path):
    got = takeovers.security_alerts(spark, odd, str(tmp_path)).collect()
    keys = [(r.alert_time, r.alert_type, r.subject_id) for r in got]
    assert len(set(keys)) == len(keys)
    assert set(keys) == expected_alerts(spark, odd)
    assert {kind for _, kind, _ in keys} == {"CRITICAL_CVE", "SUSPICIOUS_PACKAGE", "PUBLISHER_CHANGED"}
    # a log that lost a part of its files to a stopped write is completed, and a rerun adds nothing
    partial = str(tmp_path / "partial")
    schema = "alert_time timestamp, alert_type string, subject_id string, message string"
    spark.createDataFrame(got[::2], schema).write.parquet(f"{partial}/security_alerts")
    for _ in range(2):
        assert sorted(map(tuple, takeovers.security_alerts(spark, odd, partial).collect())) == sorted(map(tuple, got))
