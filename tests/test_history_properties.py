"""Property test: window replay, snapshot-by-snapshot application and the literal rules agree."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplywatch.operators import history
from tests.test_history import brute_force_replay

FIELDS = [
    "package_id", "fetched_at", "name", "description", "version", "publisher_id", "publisher_name",
    "is_verified", "downloads", "stars", "license", "repository_url", "keywords", "source_flagged_suspicious",
    "created_at", "updated_at",
]
SCHEMA = (
    "package_id string, fetched_at timestamp, name string, description string, version string, "
    "publisher_id string, publisher_name string, is_verified boolean, downloads bigint, stars int, "
    "license string, repository_url string, keywords array<string>, source_flagged_suspicious boolean, "
    "created_at timestamp, updated_at timestamp"
)
TIMES = [dt.datetime(2025, 5, 25 + i, 6) for i in range(4)]

record = st.fixed_dictionaries(
    {
        "package_id": st.sampled_from(["a", "b", "c", None]),
        "snapshot": st.integers(0, 3),
        "description": st.sampled_from(["d1", "d2", None]),
        "version": st.sampled_from(["1.0.0", "1.1.0"]),
        "publisher_id": st.sampled_from(["p", "q", None]),
        "is_verified": st.sampled_from([True, False, None]),
        "downloads": st.sampled_from([1, 2]),
    }
)


def _rows(recs):
    out = []
    for r in recs:
        out.append(
            {
                "package_id": r["package_id"], "fetched_at": TIMES[r["snapshot"]], "name": "n",
                "description": r["description"], "version": r["version"], "publisher_id": r["publisher_id"],
                "publisher_name": "pn", "is_verified": r["is_verified"], "downloads": r["downloads"], "stars": 0,
                "license": None, "repository_url": None, "keywords": ["k"], "source_flagged_suspicious": False,
                "created_at": None, "updated_at": None,
            }
        )
    return out


def _as_set(df):
    return {tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=14))
def test_replay_and_incremental_match_the_rules(spark, recs):
    rows = _rows(recs)
    parsed = spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], SCHEMA)
    expected = brute_force_replay(rows)
    records, _ = history.snapshot_records(parsed)
    assert _as_set(history.replay_history(records)) == expected

    state = None
    for t in sorted({r["fetched_at"] for r in rows}):
        snap, _ = history.snapshot_records(parsed.where(parsed.fetched_at == t))
        state = history.apply_snapshot(state, snap, t.replace(tzinfo=dt.timezone.utc))
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _as_set(state) == expected
