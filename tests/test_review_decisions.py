"""Reviewers' entries survive rebuilding the queue; all entries are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from supplywatch.operators import packages
from supplywatch.plans import registry

T0 = dt.datetime(2025, 5, 1)
ENTRY = "package_id string, review_status string, reviewer_notes string, flagged_at timestamp"


def entries(spark, rows):
    return spark.createDataFrame([(p, s, n, T0) for p, s, n in rows], ENTRY)


def as_dict(frame):
    return {r.package_id: (r.review_status, r.reviewer_notes) for r in frame.collect()}


def test_a_package_that_leaves_and_returns_has_its_old_decision(spark):
    first = packages.review_decisions(entries(spark, [("a", "CLEARED", "fine"), ("b", "PENDING", None), (None, "BLOCKED", "x")]))
    later = packages.review_decisions(entries(spark, [("b", "BLOCKED", "bad"), ("b", "PENDING", None), ("c", "PENDING", None)]), first)
    assert as_dict(later) == {"a": ("CLEARED", "fine"), "b": ("BLOCKED", "bad"), "c": ("PENDING", None)}
    rebuilt = entries(spark, [("a", "PENDING", None), ("a", "PENDING", None), ("new", "PENDING", None), (None, "PENDING", None)])
    got = sorted(map(tuple, packages.with_decisions(rebuilt, later).collect()), key=str)
    assert got == sorted([("a", "CLEARED", "fine", T0)] * 2 + [("new", "PENDING", None, T0), (None, "PENDING", None, T0)], key=str)


def test_refreshing_twice_changes_nothing_and_keeps_absent_packages(spark, odd, tmp_path):
    fresh = registry.review_queue(spark, odd).cache()
    someone = fresh.where("package_id is not null").agg(F.min("package_id")).first()[0]
    reviewed = entries(spark, [(someone, "BLOCKED", "steals keys"), ("gone", "CLEARED", "harmless")])
    rows = lambda frame: sorted(map(str, frame.collect()))
    first = rows(registry.refresh_reviewed_queue(spark, odd, str(tmp_path), reviewed))
    again = registry.refresh_reviewed_queue(spark, odd, str(tmp_path), as_of="2025-06-02T06:00:00+00:00")
    assert len(first) == fresh.count()
    assert again.where(F.col("package_id") == someone).select("review_status", "reviewer_notes", "flagged_at").distinct().collect() == [
        ("BLOCKED", "steals keys", T0)
    ]
    # new packages keep the time they were first flagged; another day only changes their ages
    assert again.where("package_id is not null").agg(F.max("flagged_at")).first()[0] == dt.datetime(2025, 6, 1, 6)
    assert rows(registry.refresh_reviewed_queue(spark, odd, str(tmp_path))) == first
    stored = packages.DECISION_COLUMNS
    kept = spark.read.parquet(*[str(p) for p in sorted((tmp_path / "review_decisions").iterdir())[-1:]])
    assert kept.where("package_id = 'gone'").select(*stored).collect() == [("CLEARED", "harmless", T0)]
