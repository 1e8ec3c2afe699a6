"""Near-duplicate documents: a Jaccard self-join of word shingle sets, down to groups.

1. Every text becomes its set of hashed shingles. Texts with equal sets are one set from
   here on.
2. Sets that can be similar are brought together by common keys. Small sets have exact ones: if two
   sets reach the similarity, the two smallest hashes they share are among the first few of each,
   so every pair of those is a key. Larger sets have a number of keys, each made of two minimum
   hashes, and miss a similar partner with a chance of about one in a billion.
3. Among sets with a common key, signature trees (see ``signature_tree``) leave those pairs
   whose bitmaps allow the similarity. Their connected groups are small and hold everything
   that can be linked.
4. Within each such group the trees are joined again, now with exact set intersections.

Groups of any size are handled: one with more than ``BLOCK`` sets is cut into blocks, and
every pair of blocks is joined in a task of its own. Sets are only looked at until their
group is known, so alike documents do not cost one comparison per pair, and what leaves a
task is one row per document, never a list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.signature_tree import linked_classes
from supplywatch.llm.texts import (
    LOWER,
    ROWS_PER_BATCH,
    SpanHasher,
    Texts,
    document_table,
    map_slices,
    mix,
    ngram_hashes,
    split_words,
    text_bytes,
)
from supplywatch.operators.networks import connected_components
from supplywatch.session import materialize

BITS = 1024
BLOCK = 2048
MISSED = 1e-9
#: Sets up to this size have exact keys.
SMALL_SET = 32
_HASH_BITS = np.uint64(52)


def shingle_sets(texts: Texts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (52 bits, ascending) of all texts, and where each text's begin.

    A text with fewer than ``n_words`` words has its whole word sequence as its one shingle.
    """
    data = LOWER[texts.data]
    words = split_words(Texts(data, texts.offsets))
    hashes = SpanHasher(data)(words.starts, words.ends)
    doc, counts = words.doc, np.diff(words.first)
    grams = ngram_hashes(hashes, n_words)
    inside = doc[n_words - 1 :] == doc[: len(grams)]
    found = [(doc[: len(grams)][inside], grams[inside])]
    for k in range(1, n_words):  # whole short texts
        short = np.flatnonzero(counts == k)
        found.append((short, ngram_hashes(hashes, k)[words.first[short]] if len(short) else grams[:0]))
    owner = np.concatenate([d for d, _ in found]).astype(np.uint64)
    codes = (owner << _HASH_BITS) | (np.concatenate([h for _, h in found]) >> np.uint64(12))
    codes = np.sort(codes)
    codes = codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes
    first = np.searchsorted(codes, np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS)
    return codes & np.uint64((1 << 52) - 1), first


def _bitmaps(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """One row of packed bits per text."""
    bits = np.zeros(n * BITS, dtype=bool)
    bits[doc * BITS + (mix(hashes + np.uint64(1)) % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits.reshape(n, BITS), axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    """Equal-width rows of bytes as a binary column."""
    offsets = pa.py_buffer((np.arange(len(rows) + 1) * rows.shape[1]).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(np.ascontiguousarray(rows))])


def _small_set_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and key for every pair among the first hashes of each small set.

    Of ``m`` hashes at least ``percent`` of a hundred are shared with a similar set, so at most the
    others come before the two smallest shared ones. A set of one hash has that as its key.
    """
    sizes = np.diff(first)
    reach = np.where(sizes <= SMALL_SET, np.minimum(sizes, sizes - -(-percent * sizes // 100) + 2), 0)
    single = np.flatnonzero(sizes == 1)
    found = [(single, mix(hashes[first[single]] + np.uint64(5)))]
    for j in range(1, int(reach.max(initial=0))):
        sets = np.flatnonzero(reach > j)
        high = mix(hashes[first[sets] + j] + np.uint64(6))
        found += [(sets, mix(hashes[first[sets] + i] * np.uint64(3) + high)) for i in range(j)]
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def describe_sets(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Per document: set size, two set fingerprints, the bitmap, and the keys for finding partners."""
    n_keys = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** 2))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        hashes, first = shingle_sets(texts, n_words)
        n, sizes = len(texts), np.diff(first)
        doc = np.repeat(np.arange(n), sizes)
        sums = []
        for salt in (2, 3):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes * np.uint64(2) + np.uint64(salt)), dtype=np.uint64)])
            sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
        # minimum hash in each of 2 * n_keys parts of the hash space; two parts make a key
        spread = mix(hashes + np.uint64(4))
        part = (spread % np.uint64(2 * n_keys)).astype(np.int64)
        empty = np.uint64(0xFFFFFFFFFFFFFFFF)
        least = np.full(n * 2 * n_keys, empty)
        np.minimum.at(least, doc * 2 * n_keys + part, spread)
        least = least.reshape(n, n_keys, 2)
        keys = mix(least[..., 0] * np.uint64(3) + mix(least[..., 1]) + np.arange(n_keys, dtype=np.uint64))
        # a set that is similar to one without exact keys may be somewhat smaller than those
        used = (least != empty).any(axis=2) & (100 * sizes > percent * SMALL_SET)[:, None]
        small, exact = _small_set_keys(hashes, first, percent)
        owner = np.concatenate([np.nonzero(used)[0], small])
        keys = np.concatenate([keys[used], exact])[np.argsort(owner, kind="stable")]
        offsets = np.searchsorted(np.sort(owner), np.arange(n + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes.astype(np.int64)),
                pa.array(sums[0]),
                pa.array(sums[1]),
                _binary(_bitmaps(hashes, doc, n)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64))),
            ],
            ["doc_id", "n_shingles", "print_a", "print_b", "bits", "keys"],
        )

    schema = "doc_id long, n_shingles long, print_a long, print_b long, bits binary, keys array<long>"
    return map_slices(document_table(docs), work, schema)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys in a sorted stream of batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(max(batch.num_rows - 1, 0), dtype=bool)
        for column in columns:
            changes |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if start == stop:
                continue
            key = tuple(c[start] for c in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key another row has too, with the number of ``members`` of the key."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias("members")).where("members > 1"), key)


def _classes_by_group(rows: DataFrame, key: str, percent: int, exact: bool) -> DataFrame:
    """Links from every set to the smallest member of its class, group by group.

    ``rows`` has the group key, the group's number of ``members``, ``set_id``, ``n_shingles``,
    ``bits`` and, for an exact join, ``hashes``.
    """
    # a large group has blocks 0..n-1; a set of block b goes to the tasks of all pairs (b, other)
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
    rows = rows.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
    keys = [key, "one", "two"]
    columns = [*keys, "set_id", "n_shingles", "bits", *(["hashes"] if exact else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highs, lows = [], []
        for group in _groups(batches, keys):
            if group.num_rows > 1:
                ids = group.column("set_id").to_numpy()
                bits = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
                verify = None
                if exact:
                    sets = [np.frombuffer(h, np.int64) for h in group.column("hashes").to_pylist()]

                    def verify(i: int, j: int, sets: list = sets) -> bool:
                        a, b = sorted((sets[i], sets[j]), key=len)
                        shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                        return 100 * shared >= percent * (len(a) + len(b) - shared)

                classes = linked_classes(group.column("n_shingles").to_numpy(), bits, percent, verify)
                _, number = np.unique(classes, return_inverse=True)
                least = np.full(number.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, number, ids)
                linked = least[number] != ids
                highs.append(ids[linked])
                lows.append(least[number][linked])
            if len(highs) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (highs, lows)], ["a", "b"])
                highs, lows = [], []
        if highs:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (highs, lows)], ["a", "b"])

    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return rows.select(columns).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``n_words``-word shingles have a Jaccard similarity
    of ``percent`` or more; ``component_id`` is the smallest id that links lead to. A text
    without words (or a null text) has an empty set and is linked with nothing. Rows that
    repeat an id are one document: their links are joined. A null id has a null component.
    Other columns are ignored.
    """
    sets = materialize(describe_sets(docs, n_words, percent), "shingle-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    same_set = ["print_a", "print_b", "n_shingles"]
    owners = materialize(filled.groupBy(*same_set).agg(F.min("doc_id").alias("set_id")), "set-owners")
    copies = filled.join(owners, same_set).where("doc_id > set_id").select(F.col("doc_id").alias("a"), F.col("set_id").alias("b"))
    unique = filled.join(owners, same_set).where("doc_id = set_id").drop("set_id").withColumnRenamed("doc_id", "set_id")

    # only keys and ids are shuffled to find shared keys; the bitmaps follow for those sets
    keyed = _shared(unique.select("set_id", F.explode_outer("keys").alias("key")), "key")
    keyed = keyed.join(unique.select("set_id", "n_shingles", "bits"), "set_id")
    candidates = connected_components(_classes_by_group(keyed, "key", percent, exact=False))
    candidates = materialize(_shared(candidates.withColumnRenamed("node", "set_id"), "component"), "candidate-sets")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = shingle_sets(text_bytes(batch.column("text")), n_words)
        n = batch.num_rows
        bits = _bitmaps(hashes, np.repeat(np.arange(n), np.diff(first)), n)
        content = pa.Array.from_buffers(
            pa.large_binary(), n, [None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(hashes)]
        ).cast(pa.binary())
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in passed), pa.array(np.diff(first)), _binary(bits), content],
            [*passed, "n_shingles", "bits", "hashes"],
        )

    passed = ["component", "members", "set_id"]
    texts = document_table(docs).withColumnRenamed("doc_id", "set_id").join(candidates, "set_id")
    schema = "component long, members long, set_id long, n_shingles long, bits binary, hashes binary"
    described = map_slices(texts, work, schema)
    links = _classes_by_group(described.where("n_shingles > 0"), "component", percent, exact=True)
    groups = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns kept.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    groups = near_duplicates(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``folder``: four-word shingles, 85% similarity."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), n_words=4, percent=85)
