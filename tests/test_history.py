"""The package history: a brute-force replay, the incremental path, and the edge cases of the rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

from supplywatch.operators import feeds, history
from supplywatch.operators.packages import record_hash
from supplywatch.plans import changes
from supplywatch.plans.inputs import package_history
from supplywatch.sources.raw import read_table

FIELDS = history.RECORD_FIELDS


def _hash(rec: dict) -> str:
    parts = [rec["description"] or "", rec["publisher_id"] or ""]
    if rec["is_verified"] is not None:
        parts.append("true" if rec["is_verified"] else "false")
    parts.append(rec["version"] or "")
    return hashlib.md5("||".join(parts).encode("utf-8")).hexdigest()


def brute_force_replay(parsed_rows: list[dict]) -> set[tuple]:
    """Apply snapshots one by one, exactly as the rules state."""
    by_snapshot: dict = defaultdict(lambda: defaultdict(set))
    for r in parsed_rows:
        if r["package_id"] is None:
            continue
        key = tuple((f, tuple(r[f]) if isinstance(r[f], list) else r[f]) for f in FIELDS)
        by_snapshot[r["fetched_at"]][r["package_id"]].add(key)
    versions: dict[str, list[dict]] = defaultdict(list)
    for t in sorted(by_snapshot):
        for pid, recs in by_snapshot[t].items():
            if len(recs) != 1:
                continue  # conflicting records: skipped for this snapshot
            rec = dict(next(iter(recs)))
            h = _hash(rec)
            current = versions[pid][-1] if versions[pid] else None
            if current is not None and current["record_hash"] == h:
                continue
            if current is not None:
                current["valid_to"] = t
            versions[pid].append({**rec, "record_hash": h, "valid_from": t, "valid_to": None})
    out = set()
    for pid, vs in versions.items():
        for v in vs:
            out.add(
                (
                    pid, v["name"], v["description"], v["version"], v["publisher_id"], v["publisher_name"],
                    v["is_verified"], v["downloads"], v["record_hash"], v["valid_from"], v["valid_to"],
                    v["valid_to"] is None,
                )
            )
    return out


def _as_set(df) -> set[tuple]:
    return {tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect()}


def test_replay_matches_brute_force(spark, odd):
    parsed = feeds.parse_packages(read_table(spark, odd, "package_raw"))
    expected = brute_force_replay([r.asDict() for r in parsed.collect()])
    assert _as_set(package_history(spark, odd)) == expected


def test_incremental_apply_equals_replay(spark, sf001):
    assert _as_set(changes.update_package_history(spark, sf001)) == _as_set(package_history(spark, sf001))


def test_reapplying_the_newest_snapshot_changes_nothing(spark, sf0001, tmp_path):
    first = _as_set(changes.update_package_history(spark, sf0001, table_dir=str(tmp_path)))
    second = _as_set(changes.update_package_history(spark, sf0001, table_dir=str(tmp_path)))
    assert first == second


def test_one_current_version_per_package_and_intervals_abut(spark, sf001):
    h = package_history(spark, sf001)
    assert h.where("is_current").groupBy("package_id").count().where("count > 1").count() == 0
    rows = sorted(h.select("package_id", "valid_from", "valid_to").collect())
    for a, b in zip(rows, rows[1:]):
        if a.package_id == b.package_id:
            assert a.valid_to == b.valid_from


def _records(spark, rows):
    schema = (
        "package_id string, fetched_at timestamp, name string, description string, version string, "
        "publisher_id string, publisher_name string, is_verified boolean, downloads bigint"
    )
    return record_hash(spark.createDataFrame(rows, schema))


T0 = dt.datetime(2025, 5, 1, 6)
T1 = dt.datetime(2025, 5, 2, 6)
T2 = dt.datetime(2025, 5, 3, 6)


def test_downloads_change_makes_no_version_and_a_b_a_makes_three(spark):
    rows = [
        ("p1", T0, "n", "d", "1.0.0", "pub", "pub", True, 10),
        ("p1", T1, "n", "d", "1.0.0", "pub", "pub", True, 99),  # only downloads changed
        ("p2", T0, "m", "d", "1.0.0", "pub", "pub", True, 1),
        ("p2", T1, "m", "d", "1.1.0", "pub", "pub", True, 1),
        ("p2", T2, "m", "d", "1.0.0", "pub", "pub", True, 1),
    ]
    h = history.replay_history(_records(spark, rows))
    counts = {r.package_id: r["count"] for r in h.groupBy("package_id").count().collect()}
    assert counts == {"p1": 1, "p2": 3}
    p1 = h.where("package_id = 'p1'").first()
    assert p1.downloads == 10 and p1.is_current


def test_absent_key_stays_current(spark):
    prev = history.replay_history(_records(spark, [("p1", T0, "n", "d", "1.0.0", "a", "a", True, 1)]))
    new = history.apply_snapshot(prev, _records(spark, [("p2", T1, "m", "d", "1.0.0", "a", "a", True, 1)]), T1)
    current = {r.package_id for r in new.where("is_current").collect()}
    assert current == {"p1", "p2"}


def test_state_at_a_change_time_returns_the_new_version(spark):
    rows = [
        ("p1", T0, "n", "old", "1.0.0", "a", "a", True, 1),
        ("p1", T1, "n", "new", "1.0.0", "a", "a", True, 1),
    ]
    h = history.replay_history(_records(spark, rows))
    at = history.state_at(h, T1.replace(tzinfo=dt.timezone.utc)).collect()
    assert [r.description for r in at] == ["new"]


def test_conflicting_records_skip_the_snapshot(spark):
    # two different records for one id in one snapshot (made up for the test)
    parsed = spark.createDataFrame(
        [
            ("p1", T0, "n", "d", "1.0.0", "a", "a", True, 1, 0, None, None, None, None, None, None),
            ("p1", T0, "n", "d", "2.0.0", "a", "a", True, 1, 0, None, None, None, None, None, None),
            ("p1", T1, "n", "d", "3.0.0", "a", "a", True, 1, 0, None, None, None, None, None, None),
        ],
        "package_id string, fetched_at timestamp, name string, description string, version string, "
        "publisher_id string, publisher_name string, is_verified boolean, downloads bigint, stars int, "
        "license string, repository_url string, keywords array<string>, source_flagged_suspicious boolean, "
        "created_at timestamp, updated_at timestamp",
    )
    records, conflicts = history.snapshot_records(parsed)
    assert conflicts.count() == 1
    h = history.replay_history(records).collect()
    assert [(r.version, r.is_current) for r in h] == [("3.0.0", True)]


def test_null_verified_is_left_out_of_the_fingerprint(spark):
    df = _records(
        spark,
        [("p1", T0, "n", "d", "1.0.0", "pub", "x", None, 1), ("p2", T0, "n", None, None, None, "x", False, 1)],
    )
    got = {r.package_id: r.record_hash for r in df.collect()}
    assert got["p1"] == hashlib.md5(b"d||pub||1.0.0").hexdigest()
    assert got["p2"] == hashlib.md5(b"||||false||").hexdigest()


def test_attribute_changes_compare_consecutive_versions(spark):
    rows = [
        ("p1", T0, "n", "d1", "1.0.0", "a", "a", True, 1),
        ("p1", T1, "n", "d2", "1.0.0", "a", "a", True, 1),
        ("p2", T0, "n", "d", "1.0.0", "a", "a", True, 1),
        ("p2", T1, "n", "d", "1.0.0", "b", "b", True, 1),
    ]
    h = history.replay_history(_records(spark, rows))
    got = {r.package_id: r for r in history.attribute_changes(h, "2025-05-05T06:00:00+00:00").collect()}
    assert got["p1"].description_changed and not got["p1"].publisher_changed
    assert got["p1"].recent_description_change and got["p1"].risk_flags == ["RECENT_DESCRIPTION_CHANGE"]
    assert got["p2"].publisher_changed and not got["p2"].description_changed and got["p2"].risk_flags == []


def test_history_counts(spark, sf001):
    stats = changes.history_stats(spark, sf001).first()
    assert stats.total_records == stats.current_records + stats.closed_records
    assert stats.unique_packages == stats.current_records


def test_quarantined_records_are_ids_with_conflicting_records(spark, odd):
    parsed = feeds.parse_packages(read_table(spark, odd, "package_raw")).collect()
    seen = defaultdict(set)
    for r in parsed:
        if r.package_id is not None:
            seen[(r.package_id, r.fetched_at)].add(tuple(tuple(r[f]) if isinstance(r[f], list) else r[f] for f in FIELDS))
    expected = {key for key, recs in seen.items() if len(recs) > 1}
    got = {(r.package_id, r.snapshot_at) for r in changes.quarantined_records(spark, odd).collect()}
    assert got == expected


def test_takeover_watch_lists_unverified_current_versions_after_a_publisher_change(spark, odd):
    parsed = feeds.parse_packages(read_table(spark, odd, "package_raw"))
    versions = defaultdict(list)
    for v in brute_force_replay([r.asDict() for r in parsed.collect()]):
        versions[v[0]].append(v)
    expected = set()
    for pid, vs in versions.items():
        vs.sort(key=lambda v: v[9])
        publishers_changed = any(a[4] != b[4] for a, b in zip(vs, vs[1:]))
        current = vs[-1]
        if publishers_changed and not current[6]:
            expected.add(pid)
    got = {r.package_id for r in changes.package_takeover_watch(spark, odd).collect()}
    assert got == expected
