"""Fill-in-the-middle training texts: a document is cut at two places and its parts change order.

A cut lies between units: words of ASCII letters, or single other characters. To find the end of
the n-th unit, eight bytes of UTF-8 are handled as one 64-bit number. A few additions and masks mark
every byte that ends a unit, the marks are counted per number, a search in the running counts finds
the number that holds the wanted mark, and a multiplication finds the mark within it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.texts import Texts, document_table, map_slices, text_bytes

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents that stay plain, and percent of the others whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _every_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


_ONES, _HIGH, _LOW = _every_byte(1), _every_byte(0x80), _every_byte(0x7F)


def unit_end_marks(words: np.ndarray) -> np.ndarray:
    """For little-endian 64-bit words of UTF-8, the high bit of every byte that ends a unit.

    A letter ends a unit unless a letter follows; any other byte does unless its character goes on.
    """
    folded = (words & _LOW) | _every_byte(0x20)
    letter = (folded + _every_byte(0x80 - ord("a"))) & ~(folded + _every_byte(0x7F - ord("z"))) & ~words & _HIGH
    inner = words & ~(words << np.uint64(1)) & _HIGH
    following = []
    for mark in (letter, inner):
        after = mark >> np.uint64(8)
        after[:-1] |= mark[1:] << np.uint64(56)
        following.append(after)
    return _HIGH & ~((letter & following[0]) | following[1])


def _mark_position(marks: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The byte (0 to 7) that holds the ``nth`` mark of a word, from 1."""
    upto = (marks >> np.uint64(7)) * _ONES  # each byte counts the marks up to it
    reached = ((upto | _HIGH) - nth.astype(np.uint64) * _ONES) & _HIGH
    return 8 - np.bitwise_count(reached).astype(np.int64)


class Units:
    """The units of all texts of a slice."""

    def __init__(self, texts: Texts):
        sizes = np.diff(texts.offsets)
        spans = sizes // 8 + 1  # at least one zero byte after each text
        self._first = np.concatenate([[0], np.cumsum(spans)])
        padded = np.zeros(self._first[-1] * 8, dtype=np.uint8)
        for start, end, word in zip(texts.offsets[:-1], texts.offsets[1:], self._first[:-1], strict=True):
            padded[word * 8 : word * 8 + end - start] = texts.data[start:end]
        self._marks = unit_end_marks(padded.view("<u8"))
        self._upto = np.concatenate([[0], np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)])
        # every zero byte after a text counts as a unit of its own
        self.counts = np.diff(self._upto[self._first]) - (spans * 8 - sizes)

    def ends(self, nth: np.ndarray) -> np.ndarray:
        """Per text, the bytes that its first ``nth`` units take."""
        wanted = self._upto[self._first[:-1]] + nth
        word = np.maximum(np.searchsorted(self._upto, wanted, side="left") - 1, self._first[:-1])
        position = _mark_position(self._marks[word], wanted - self._upto[word])
        return np.where(nth > 0, (word - self._first[:-1]) * 8 + position + 1, 0)


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``output``, the training text of every document, with its ``form`` and the sizes of its parts.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the
    text itself: a share of all documents, empty texts, and texts that hold one of the marks, which
    could not be told apart). ``n`` is the number of units; ``prefix_chars`` and ``middle_chars``
    count characters and are null for ``plain``.

    Cuts and forms depend on ``doc_id`` and ``seed`` alone, so reruns agree and equal texts with
    different ids are cut differently. A null text reads as empty, a null id as an empty one.
    Repeated rows give repeated results. Memory holds one slice of texts, or the one longest text.
    """

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        units = Units(texts)
        ids = batch.column("doc_id").to_pylist()
        draws = np.array([_draws(i, seed) for i in ids], dtype=np.int64).reshape(-1, 4)
        places = np.sort(draws[:, :2] % (units.counts + 1)[:, None], axis=1)
        first, second = units.ends(places[:, 0]), units.ends(places[:, 1])
        forms, outputs, before, between = [], [], [], []
        for i, (start, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
            text = texts.data[start:end].tobytes()
            marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
            if not text or marked or draws[i, 2] % 100 >= 100 - PLAIN_PERCENT:
                parts, form = [text], "plain"
                before.append(None)
                between.append(None)
            else:
                prefix, middle, suffix = text[: first[i]], text[first[i] : second[i]], text[second[i] :]
                before.append(len(prefix.decode(errors="replace")))
                between.append(len(middle.decode(errors="replace")))
                form = "spm" if draws[i, 3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
                parts = [PREFIX.encode(), prefix, SUFFIX.encode(), suffix]
                parts = [*(parts[2:] + parts[:2] if form == "spm" else parts), MIDDLE.encode(), middle]
            forms.append(form)
            outputs.append(b"".join(parts))
        columns = [ids, units.counts, forms, before, between, pa.array(outputs, pa.binary()).cast(pa.string())]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return map_slices(document_table(docs).withColumn("doc_id", F.col("doc_id").cast("long")), transform, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The document behind a training text."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def training_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document, with SHA-256 digests of its training text and of the text restored from it."""
    done = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
