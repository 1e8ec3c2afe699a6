"""Streams: pages arriving in any order and in several batches, with a restart from the checkpoint."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from supplywatch.operators import cves
from supplywatch.plans import landing
from supplywatch.streaming import state


def _split(src: str, dest: str, parts: int, order: str = "newest_first") -> list[str]:
    """Write a table as ``parts`` files in the given arrival order (newest first makes older pages late)."""
    table = pq.read_table(src)
    if order == "shuffled":
        table = table.take(random.Random(7).sample(range(table.num_rows), table.num_rows))
    elif "fetched_at" in table.column_names and table.schema.field("fetched_at").type != "string":
        table = table.sort_by([("fetched_at", "descending" if order == "newest_first" else "ascending")])
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage_then_restart(tmp_path, src: str, start, parts: int = 6, order: str = "newest_first"):
    """Run the stream over the first half of the files, stop, add the rest, run again."""
    staged = tmp_path / "all"
    paths = _split(src, str(staged), parts, order)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    half = parts // 2
    for p in paths[:half]:
        os.link(p, incoming / os.path.basename(p))
    start(str(incoming)).awaitTermination()
    for p in paths[half:]:
        os.link(p, incoming / os.path.basename(p))
    start(str(incoming)).awaitTermination()


def test_batches_are_appended_and_stopped_ones_replayed(spark, tmp_path):
    path = str(tmp_path / "table")

    def newest(rows):
        return rows.groupBy("k").agg(F.max_by("v", state.BATCH).alias("v"), F.max(state.BATCH).alias(state.BATCH))

    def append(batch_id, *rows):
        state.append_batch(spark.createDataFrame(rows, "k int, v string"), path, batch_id, newest, compact_every=3)

    def table():
        return {r.k: r.v for r in newest(state.read_batches(spark, path)).collect()}

    append(0, (1, "a"), (2, "a"))
    append(1, (2, "b"))
    append(1, (2, "b"))  # stored, but replayed after a restart
    assert pq.read_table(f"{path}/{1:012d}-batch").num_rows == 1
    append(2, (3, "c"))
    assert table() == {1: "a", 2: "b", 3: "c"} and state.read_batches(spark, path).count() == 3
    append(3, (1, "d"))
    os.remove(f"{path}/{3:012d}-batch/_SUCCESS")  # as if the write had been stopped
    assert table() == {1: "a", 2: "b", 3: "c"}
    append(3, (1, "d"))
    assert table() == {1: "d", 2: "b", 3: "c"}
    with pytest.raises(ValueError, match="another checkpoint"):
        state.check_checkpoint(spark, path, str(tmp_path / "new"))


def test_landing_twice_adds_nothing(spark, sf0001, tmp_path):
    path = str(tmp_path / "landed")
    first = landing.land_saved_responses(spark, sf0001, table_path=path).count()
    second = landing.land_saved_responses(spark, sf0001, table_path=path).count()
    assert first == second > 0
