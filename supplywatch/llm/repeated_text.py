"""Removal of long byte strings that already stand earlier in the corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts earlier, in a
document with a smaller id or further up in the same one. Comparing every shard's suffixes
with every other shard's does not scale, so suffixes are dealt to shards by content:

1. Every window of ``LENGTH`` bytes has an anchor, its ``GRAM``-byte string with the smallest
   hash. Equal windows have equal anchors. Neighbouring windows mostly share theirs and form
   one run, so a text has about one run for every 40 bytes.
2. Anchors that occur only once hold no repeated window. Among the others, runs with equal
   content are found by hash: all but the first are repeated from end to end.
3. What is left are runs with one anchor and different content, such as the edges of a
   passage that many documents share. They go to shards by anchor. A suffix array of each
   shard, refined by doubling as Larsson and Sadakane do until 100 bytes are sorted, puts
   equal windows next to each other with equal ranks.
4. An anchor with very many different runs would overfill a shard. Its windows are merged
   across shards by their own hashes instead, with partial aggregation.

Each document's repeated ranges then meet its text once, and the rest is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.texts import (
    ROWS_PER_BATCH,
    SpanHasher,
    Texts,
    document_table,
    map_slices,
    text_bytes,
)
from supplywatch.session import materialize

LENGTH, GRAM = 100, 24
SHARD_BYTES = 1 << 20
MOST_RUNS = 4000
_PLACE = np.uint64((1 << 28) - 1)


def anchor_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, windows, anchor hash, content hash."""
    data, n = texts.data, len(texts.data)
    sizes = np.diff(texts.offsets)
    hasher = SpanHasher(data)
    if n < LENGTH:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none, none
    at = np.arange(n - GRAM + 1)
    grams = hasher(at, at + GRAM)
    # smallest hash first, then leftmost: the hash's upper bits above the place
    least = (grams & ~_PLACE) | at.astype(np.uint64)
    span, count = 1, LENGTH - GRAM + 1
    while span * 2 <= count:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < count:
        least = np.minimum(least[: len(least) - (count - span)], least[count - span :])
    anchors = (least & _PLACE).astype(np.int64)
    windows = np.maximum(sizes - LENGTH + 1, 0)
    doc = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows) + texts.offsets[doc]
    begins = np.ones(len(doc), dtype=bool)
    begins[1:] = (anchors[start[1:]] != anchors[start[:-1]]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(begins)
    lengths = np.diff(np.append(first, len(doc)))
    doc, start = doc[first], start[first]
    keys, content = grams[anchors[start]], hasher(start, start + lengths + (LENGTH - 1))
    return doc, start - texts.offsets[doc], lengths, keys.view(np.int64), content.view(np.int64)


def _runs(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, start, windows, key, content = anchor_runs(text_bytes(batch.column("text")))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(key),
                pa.array(content),
                batch.column("doc_id").take(pa.array(doc)),
                pa.array(start.astype(np.int32)),
                pa.array(windows.astype(np.int32)),
            ],
            ["key", "content", "doc_id", "start", "windows"],
        )

    return map_slices(document_table(docs), work, "key long, content long, doc_id long, start int, windows int")


def equal_windows(data: np.ndarray, places: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rank of the ``length``-byte string at each place; equal strings have equal ranks.

    The suffixes are first ordered by eight bytes. Each step then orders those that are still
    tied by the rank of the suffix that follows, which doubles the ordered length; suffixes
    with a rank of their own are left alone.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    _, rank = np.unique(np.ascontiguousarray(packed).view(">u8").ravel().astype(np.uint64), return_inverse=True)
    sorted_bytes = 8
    while sorted_bytes < length:
        # a rank is the number of smaller suffixes, so that refined groups fit between their neighbours
        counts = np.bincount(rank)
        rank = (np.cumsum(counts) - counts)[rank]
        tied = np.flatnonzero(np.bincount(rank, minlength=len(data))[rank] > 1)
        step = min(sorted_bytes, length - sorted_bytes)
        after = np.minimum(tied + step, len(data) - 1)
        order = np.lexsort((rank[after], rank[tied]))
        group, following = rank[tied][order], rank[after][order]
        new = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        group_start = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(tied)), 0))
        own_start = np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))
        refined = rank.copy()
        refined[tied[order]] = group + own_start - group_start
        rank = refined
        sorted_bytes += step
    return rank[places]


def _later_windows(shard: pa.Table) -> pa.RecordBatch:
    """Ranges of windows of a shard that also stand earlier in it."""
    texts = text_bytes(shard.column("segment").combine_chunks())
    windows = np.diff(texts.offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(windows)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    rank = equal_windows(texts.data, texts.offsets[row] + inside)
    doc = shard.column("doc_id").to_numpy()[row]
    start = shard.column("start").to_numpy()[row] + inside
    order = np.lexsort((start, doc, rank))
    same = np.append(False, rank[order][1:] == rank[order][:-1])
    # the same place may be there twice if rows of the table repeat
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    moved = (doc[order] != doc[order][first]) | (start[order] != start[order][first])
    later = np.zeros(len(row), dtype=bool)
    later[order] = same & moved
    hit = np.flatnonzero(later)
    begins = np.append(True, (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])) if len(hit) else []
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(hit)) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[hit[first]]), pa.array(start[hit[first]].astype(np.int32)), pa.array((start[hit[last]] + LENGTH).astype(np.int32))],
        ["doc_id", "start", "end"],
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over about ``SHARD_BYTES`` of segments at a time; segments of one anchor stay together."""
    waiting, size = [], 0
    for batch in batches:
        key = batch.column("key").to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if start == stop:
                continue
            if size > SHARD_BYTES and waiting[-1].column("key")[-1].as_py() != key[start]:
                yield _later_windows(pa.Table.from_batches(waiting))
                waiting, size = [], 0
            waiting.append(batch.slice(start, stop - start))
            size += (stop - start) * 2 * LENGTH
    if waiting:
        yield _later_windows(pa.Table.from_batches(waiting))


def _segments(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The text of each run; ``runs`` has ``key``, ``crowded``, ``doc_id``, ``start`` and ``windows``."""
    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("key", "crowded", "start", "windows")).alias("runs"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        lists = batch.column("runs")
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        flat = lists.flatten()
        start = flat.field("start").to_numpy()
        sizes = flat.field("windows").to_numpy().astype(np.int64) + LENGTH - 1
        ends = np.cumsum(sizes)
        picked = np.arange(ends[-1] if len(ends) else 0) + np.repeat(texts.offsets[row] + start - (ends - sizes), sizes)
        content = pa.py_buffer(texts.data[np.minimum(picked, len(texts.data) - 1)])
        offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
        segment = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, content])
        columns = [flat.field("key"), flat.field("crowded"), batch.column("doc_id").take(pa.array(row)), flat.field("start"), segment]
        return pa.RecordBatch.from_arrays(columns, ["key", "crowded", "doc_id", "start", "segment"])

    schema = "key long, crowded boolean, doc_id long, start int, segment binary"
    return map_slices(document_table(docs).join(by_doc, "doc_id"), work, schema)


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given segments by itself: two hashes and its place."""
    for batch in batches:
        texts = text_bytes(batch.column("segment"))
        windows = np.diff(texts.offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(windows)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        at, hasher = texts.offsets[row] + inside, SpanHasher(texts.data)
        halves = [hasher(at, at + LENGTH), hasher(at, at + LENGTH // 2)]
        start = batch.column("start").to_numpy()[row] + inside
        columns = [pa.array(h.view(np.int64)) for h in halves]
        columns += [batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["whole", "half", "doc_id", "start"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``: byte ranges covered by strings that start earlier elsewhere.

    Ranges of a document may overlap. Rows without an id have no place in the order: they are
    left out, so what they repeat stays and copies of them are judged among the others.
    """
    docs = docs.where("doc_id is not null")
    runs = _runs(docs)
    shared = runs.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key")
    runs = materialize(runs.join(shared, "key"), "shared-runs")
    place = F.struct("doc_id", "start", "windows")
    contents = runs.groupBy("key", "content").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    contents = materialize(contents, "run-contents")
    copies = (
        runs.join(contents.where("times > 1").select("key", "content", "first"), ["key", "content"])
        .where("doc_id <> first.doc_id or start <> first.start")
        .select("doc_id", "start", (F.col("start") + F.col("windows") + (LENGTH - 1)).alias("end"))
    )
    variants = contents.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1")
    varied = contents.join(variants, "key").select("key", (F.col("contents") > MOST_RUNS).alias("crowded"), "first.*")
    segments = materialize(_segments(docs, varied), "run-segments")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH * 8))
    in_shards = (
        segments.where("not crowded").repartition("key").sortWithinPartitions("key").mapInArrow(_shards, "doc_id long, start int, end int")
    )
    windows = segments.where("crowded").mapInArrow(_window_hashes, "whole long, half long, doc_id long, start int")
    firsts = windows.groupBy("whole", "half").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times"))
    across = (
        windows.join(firsts.where("times > 1"), ["whole", "half"])
        .where("doc_id <> first.doc_id or start <> first.start")
        .select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    )
    return materialize(copies.unionByName(in_shards).unionByName(across), "repeated-ranges")


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, np.minimum(starts, size), 1)
    np.add.at(edges, np.minimum(ends, size), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated(docs: DataFrame) -> DataFrame:
    """What remains of every document (``kept``), with the numbers of removed bytes and runs.

    The rest is binary, since a cut may split a character. A null text reads as empty; texts
    under 100 bytes are never touched. Rows that repeat an id and its text count as one document
    and get equal results; an id is expected to name one text. A row without an id is left whole
    and counts for no other row. Other columns are ignored.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        removed, spans, rest = [], [], []
        for i, (starts, ends) in enumerate(zip(batch.column("starts"), batch.column("ends"), strict=True)):
            kept = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
            gone = np.zeros(len(kept), dtype=bool)
            if starts.is_valid:
                gone = _covered(len(kept), starts.values.to_numpy(), ends.values.to_numpy())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
            rest.append(kept[~gone].tobytes())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(rest, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"],
        )

    joined = document_table(docs).join(ranges, "doc_id", "left")
    return map_slices(joined, work, "doc_id long, kept binary, n_removed long, n_spans long")


def rest_digests(rest: DataFrame) -> DataFrame:
    """Sizes before and after removal and a SHA-256 of the kept bytes, from the result of ``remove_repeated``."""
    return rest.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents of ``folder`` without their repeated 100-byte strings."""
    return rest_digests(remove_repeated(spark.read.parquet(f"{folder}/documents.parquet")))
