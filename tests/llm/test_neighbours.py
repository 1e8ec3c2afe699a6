"""Approximate neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from supplywatch.llm import cross_polytope
from supplywatch.llm.cross_polytope import CrossPolytope, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score double, id long"


def vectors(spark, rows):
    values = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, 0.5, 7) for i, v in rows]
    return spark.createDataFrame(values, SCHEMA).repartition(4)


def expected(rows, k):
    """Exact neighbours of every tenth id among distinct usable rows."""
    usable = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = np.array(v, dtype=np.float32).astype(float)
    out = {}
    for q, v in usable.items():
        if q % 10 == 0:
            ranked = sorted((-float((v * w).sum()), i) for i, w in usable.items() if i != q)
            out[q] = [i for _, i in ranked[:k]]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert len(out[r.query_id]) == r.rank
    return out


def odd_rows(rng):
    """Copies, multiples, near copies and rows that take no part."""
    base = rng.integers(-4, 5, (30, 6)).tolist()
    rows = list(enumerate(base + base[:10] + [base[0]] * 40 + (np.array(base[:5]) * 3).tolist()))
    bad = [None, [], [0.0] * 6, [1, None, 0, 0, 0, 0], [float("nan"), 1, 0, 0, 0, 0], [float("inf"), 1, 0, 0, 0, 0]]
    return rows + [(1000 + 10 * i, v) for i, v in enumerate(bad)] + [(None, base[1])] + rows[:3]


def test_small_tables_are_exact(spark):
    rows = odd_rows(np.random.default_rng(1))
    table = vectors(spark, rows)
    result = nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=7)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert found(result) == expected(rows, 7)


def test_few_candidates_and_empty_tables(spark):
    rows = [(0, [1.0, 2.0]), (10, [3.0, 1.0]), (3, [1.0, 2.0])]
    table = vectors(spark, rows)
    queries = table.where("vec_id % 10 = 0")
    assert found(nearest_neighbours(table, queries, k=20)) == {0: [3, 10], 10: [0, 3]}  # 3 and 10 tie
    assert nearest_neighbours(table.limit(0), queries).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [16, 200])
def test_recall_with_many_buckets(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr("supplywatch.llm.cross_polytope.BLOCK_ROWS", 64)  # large buckets are cut into blocks
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    cloud = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24)) * 0.6
    rows = list(enumerate(cloud.tolist()))
    table = vectors(spark, rows)
    got = found(nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=20, bucket_rows=bucket_rows))
    true = expected(rows, 20)
    assert {len(v) for v in got.values()} == {20} and got.keys() == true.keys()
    assert sum(len(set(got[q]) & set(true[q])) for q in true) / 20 / len(true) >= 0.9


def test_rows_found_hardly_grow_with_the_buckets_of_a_query(spark, monkeypatch):
    passes, compare = [], cross_polytope._compare

    def counted(indexed, queries, index, seen, upto, k):
        rows = compare(indexed, queries, index, seen, upto, k)
        passes.append((upto, rows.count()))
        return rows

    monkeypatch.setattr(cross_polytope, "_compare", counted)
    rows = list(enumerate(np.random.default_rng(4).normal(size=(3000, 24)).tolist()))
    table = vectors(spark, rows)
    got = found(nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5, bucket_rows=16))
    assert {len(v) for v in got.values()} == {5} and len(got) == 300
    probes, made = passes[-1][0], sum(n for _, n in passes)
    assert probes >= 12  # nearly random vectors
    assert made < 0.5 * 300 * 5 * cross_polytope.TABLES * probes  # each bucket alone has five candidates


def test_rotation_keeps_lengths_and_probes_start_at_the_own_bucket():
    rows = np.random.default_rng(3).normal(size=(50, 10))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    index = CrossPolytope(dim=10, bits=9)
    assert index.parts == [5, 4]
    axes = index.closeness(rows, 1, 0)
    assert axes.shape == (50, 32)
    assert np.allclose((axes**2).sum(axis=1), 2)  # each axis counts with both signs
    probes = index.probes(rows, 512)
    assert (probes[:, :, 0] == index.codes(rows)).all()
    assert all(len(set(table)) == 512 for table in probes.reshape(-1, 512).tolist())
