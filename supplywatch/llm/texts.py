"""Whole texts as flat byte arrays inside Arrow batches, with word boundaries and hashes.

The Python-side operators of this package work on many documents at once: the
UTF-8 bytes of a batch lie back to back in one numpy array, and words, word
hashes and word n-grams are computed for all of them together. Batches are cut
into slices of a quarter megabyte, which fit the processor cache, so memory depends
on the slice size (or the one longest document), never on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import supplywatch

# Functions of this library travel to the executors with the job, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(supplywatch)

SLICE_BYTES = 256 << 10
ROWS_PER_BATCH = 512

#: Space, tab, newline, vertical tab, form feed and carriage return separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


@dataclass
class Texts:
    """The bytes of all texts of a slice; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(column: pa.Array) -> Texts:
    """All texts of an Arrow string column; a null text reads as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``limit`` text bytes each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(
    docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply ``work`` to every slice of ``docs`` (which has a ``text`` column) on the executors.

    Arrow batches are kept to a few hundred rows, since one text may be very long.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    return docs.mapInArrow(run, schema)


@dataclass
class Words:
    """Byte spans of all words of a slice; words of text ``i`` are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: Texts, separators: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that are no separators, never across two texts."""
    inside = ~separators[texts.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = np.unique(texts.offsets)
    head, tail = cuts[cuts < len(inside)], cuts[cuts > 0] - 1
    begins[head] = inside[head]
    stops[tail] = inside[tail]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


_BYTE_CODES = np.random.default_rng(7).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class SpanHasher:
    """64-bit hashes of any byte spans of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes (``len(words) - n + 1`` of them)."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def sum_by(groups: np.ndarray, n: int, values: np.ndarray | None = None) -> np.ndarray:
    """Per group 0..n-1, the number of entries or the sum of whole ``values``."""
    return np.bincount(groups, weights=values, minlength=n)[:n].astype(np.int64)


def code_point_ends(texts: Texts) -> np.ndarray:
    """For each byte position 0..len(data), the number of code points that start before it."""
    out = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=out[1:])
    return out


def document_table(docs: DataFrame) -> DataFrame:
    """Only the id and the text of documents, whatever other columns the table has."""
    return docs.select("doc_id", "text")


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have a value that occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    twice = np.unique(twice)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def within(keys: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Keys made distinct per group, so that equal keys of two groups differ."""
    return mix(keys + groups.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
