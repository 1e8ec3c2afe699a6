"""Quality rules learned as gradient-boosted trees over document statistics.

Executors reduce each whole text to a few counts. A bounded sample of labelled
documents trains small regression trees on the driver, which are flattened into
numpy node arrays and applied to all documents of a slice at once. Features that
may only speak against a document (symbols, repeated lines, repeated phrases,
capitals) carry a monotonic constraint: more of them never raises the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.labelled import balanced_sample
from supplywatch.llm.texts import (
    SPACE,
    SpanHasher,
    Texts,
    code_point_ends,
    document_table,
    map_slices,
    ngram_hashes,
    repeated,
    split_words,
    sum_by,
    text_bytes,
    within,
)

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b"!?\"'()[]{}/\\=+_^~`@;:")] = True

#: Feature names and the direction each may push the score: -1 only down, 0 either way.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_lines_per_line": -1,
    "repeated_words_share": -1,
    "capitals_share": -1,
    "marks_per_word": -1,
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def document_counts(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of every text, and the feature matrix (texts x features) made from them."""
    n = len(texts)
    words = split_words(texts)
    doc = words.doc
    hasher = SpanHasher(texts.data)
    points = code_point_ends(texts)
    n_words = np.diff(words.first)
    word_chars = sum_by(doc, n, points[words.ends] - points[words.starts])

    def bytes_in(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[texts.data])])
        return np.diff(total[texts.offsets])

    # lines that hold a word, keyed by their whole content
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - ((ends > starts) & (texts.data[ends - 1] == 10)) if len(ends) else ends
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(texts.offsets, starts, side="right") - 1
    keys = within(hasher(starts, ends), line_doc)
    _, first = np.unique(keys, return_index=True)
    n_lines = sum_by(line_doc, n)
    n_dup_lines = n_lines - sum_by(line_doc[first], n)

    # words covered by a three-word phrase that occurs twice or more in the text
    phrases = ngram_hashes(hasher(words.starts, words.ends), 3)
    covered = np.zeros(len(doc), dtype=bool)
    if len(phrases):
        inside = doc[2:] == doc[:-2]
        hit = np.flatnonzero(inside)[repeated(within(phrases, doc[:-2])[inside])]
        for k in range(3):
            covered[hit + k] = True
    n_repeat = sum_by(doc[covered], n)

    n_symbols = bytes_in(SYMBOLS)
    counts = dict(zip(COUNTS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat), strict=True))
    some = np.maximum(n_words, 1)
    features = np.column_stack(
        [
            np.log1p(n_words),
            word_chars / some,
            n_symbols / some,
            n_dup_lines / np.maximum(n_lines, 1),
            n_repeat / some,
            bytes_in(UPPER) / np.maximum(word_chars, 1),
            bytes_in(MARKS) / some,
        ]
    )
    return counts, features


@dataclass
class Forest:
    """All trees in flat node arrays; a leaf is its own child, so every walk has ``depth`` steps."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        node = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        rows = np.arange(len(features))[:, None]
        for _ in range(self.depth):
            goes_low = features[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(goes_low, self.low[node], self.high[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def train_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone: list[int],
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
    bins: int = 64,
    shrink: float = 1.0,
) -> Forest:
    """Newton boosting of log-loss over quantile bins.

    A split on a constrained feature is used only if its two leaf values have the
    required order, and the values below either side are kept on their side of the
    midpoint, so the constraint holds for the whole tree and hence for the sum.
    With one class only (or no rows) the forest is a constant.
    """
    rate_one = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 1.0 - 1e-6
    base = float(np.log(rate_one / (1 - rate_one)))
    nodes: dict[str, list] = {k: [] for k in ("feature", "threshold", "low", "high", "value")}
    roots = []
    if len(np.unique(labels)) < 2:
        trees = 0
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T] if trees else []
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, features.T, strict=False)]
    margin = np.full(len(labels), base)

    def leaf(gradient: float, hessian: float, lower: float, upper: float) -> float:
        return float(np.clip(-gradient / (hessian + shrink), lower, upper))

    def add(value: float) -> int:
        own = len(nodes["value"])
        for key, x in (("feature", 0), ("threshold", 0.0), ("low", own), ("high", own), ("value", value * rate)):
            nodes[key].append(x)
        return own

    def grow(rows: np.ndarray, level: int, lower: float, upper: float) -> int:
        g, h = gradient[rows], hessian[rows]
        total_g, total_h = g.sum(), h.sum()
        own = add(leaf(total_g, total_h, lower, upper))
        best = (1e-6, None)
        if level < depth:
            for j, c in enumerate(cuts):
                left_g = np.cumsum(np.bincount(binned[j][rows], g, len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[j][rows], h, len(c) + 1))[:-1]
                right_g, right_h = total_g - left_g, total_h - left_h
                gain = left_g**2 / (left_h + shrink) + right_g**2 / (right_h + shrink)
                gain -= total_g**2 / (total_h + shrink)
                values = [np.clip(-a / (b + shrink), lower, upper) for a, b in ((left_g, left_h), (right_g, right_h))]
                gain[(left_h < 1e-3) | (right_h < 1e-3) | (monotone[j] * (values[1] - values[0]) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], (j, at, (values[0][at] + values[1][at]) / 2))
        if best[1]:
            j, at, middle = best[1]
            goes_low = binned[j][rows] <= at
            sides = [(lower, upper), (lower, upper)]
            if monotone[j]:
                sides = [(lower, middle), (middle, upper)][:: monotone[j]]
            nodes["feature"][own], nodes["threshold"][own] = j, cuts[j][at]
            nodes["low"][own] = grow(rows[goes_low], level + 1, *sides[0])
            nodes["high"][own] = grow(rows[~goes_low], level + 1, *sides[1])
        else:
            update[rows] = nodes["value"][own]
        return own

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian, update = p - labels, p * (1 - p), np.zeros(len(labels))
        roots.append(grow(np.arange(len(labels)), 0, -4.0, 4.0))
        margin += update
    if not roots:
        roots.append(add(0.0))
    arrays = {k: np.array(v) for k, v in nodes.items()}
    return Forest(base=base, depth=depth, roots=np.array(roots), **arrays)


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 10_000) -> Forest:
    """Train on the statistics of about ``per_label`` documents of each quality label."""
    sample = balanced_sample(labels.where("quality in (0, 1)"), "quality", "doc_id", per_label)
    sample = sample.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = document_table(docs).join(F.broadcast(sample), "doc_id")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, features = document_counts(text_bytes(batch.column("text")))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"), pa.array(list(features), pa.list_(pa.float64()))],
            ["doc_id", "quality", "features"],
        )

    rows = map_slices(chosen, work, "doc_id long, quality int, features array<double>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return train_forest(features, rows["quality"].to_numpy(dtype=float), list(FEATURES.values()))


def judge_documents(docs: DataFrame, forest: Forest, keep_from: float = 0.5) -> DataFrame:
    """Counts, the fixed rules' verdict, the trees' score and the final decision per document.

    A null or empty text has zero counts and fails the fixed rules (too few words).
    Repeated rows each get their own, equal, result. Other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, features = document_counts(text_bytes(batch.column("text")))
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        score = forest.score(features)
        columns = {"doc_id": batch.column("doc_id"), **counts, "base_failed": failed}
        columns |= {"kept": ~failed & (score >= keep_from), "score": score}
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double"
    return map_slices(document_table(docs), work, schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder`` with trees learned from its quality labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    forest = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_documents(docs, forest)
