"""Quality classifier: a small convolutional network over the bytes of whole texts.

Learned filters look at chunks of ``WIDTH`` bytes that start every ``STRIDE`` bytes and
so overlap; together they cover every byte. Each filter keeps its largest response
anywhere in the text, and a logistic layer combines these into one probability.
Because a filter's response is a sum over (place in the chunk, byte value), scoring
is a handful of table lookups per chunk in numpy, whatever the text's length. Besides
its value, a byte carries one bit: whether the last four bytes also stand shortly
before. Chunks are too short to see repetition, and this bit shows it to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.labelled import balanced_sample
from supplywatch.llm.texts import Texts, document_table, map_slices, text_bytes

WIDTH, STRIDE, FILTERS, CODES = 8, 4, 16, 8
REPEAT = 256
NEAR = range(3, 25)
HOLD_OUT_PARTS = 5


def mark_repeats(texts: Texts) -> np.ndarray:
    """Byte values, plus ``REPEAT`` where the last four bytes also end 3 to 24 bytes earlier in the text."""
    data, n = texts.data, len(texts.data)
    place = np.arange(n, dtype=np.int32) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets)).astype(np.int32)
    again = np.zeros(n, dtype=bool)
    for lag in NEAR:
        if n > lag + 3:
            same = data[lag:] == data[:-lag]
            again[lag + 3 :] |= same[3:] & same[2:-1] & same[1:-2] & same[:-3] & (place[lag + 3 :] >= lag + 3)
    return data + again * np.uint16(REPEAT)


def chunk_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Marked bytes of all chunks (chunks x WIDTH, zero beyond a text's end), and each non-empty text's first chunk."""
    sizes = np.diff(texts.offsets)
    per_text = np.maximum(-(-(sizes - WIDTH) // STRIDE) + 1, sizes > 0)
    first = np.concatenate([[0], np.cumsum(per_text)])
    doc = np.repeat(np.arange(len(texts)), per_text)
    starts = texts.offsets[doc] + (np.arange(first[-1]) - first[doc]) * STRIDE
    data = np.concatenate([mark_repeats(texts), np.zeros(WIDTH, np.uint16)])
    chunks = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[starts]
    last = first[1:][sizes > 0] - 1
    beyond = np.arange(WIDTH)[None, :] >= (texts.offsets[1:][sizes > 0] - starts[last])[:, None]
    chunks[last] = np.where(beyond, 0, chunks[last])
    return chunks, first[:-1][sizes > 0]


@dataclass
class ByteConvNet:
    codes: np.ndarray  # byte value x CODES, and last the mark of a repeat
    filters: np.ndarray  # place x CODES x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    #: Score of a text without any bytes.
    empty: float = 0.5

    def tables(self) -> np.ndarray:
        """Response of every filter to each byte value at each place."""
        single = np.einsum("bc,pcf->pbf", self.codes, self.filters)
        return np.concatenate([single[:, :-1], single[:, :-1] + single[:, -1:]], axis=1).astype(np.float32)

    def responses(self, chunks: np.ndarray, tables: np.ndarray) -> np.ndarray:
        total = tables[0][chunks[:, 0]]
        for place in range(1, WIDTH):
            total += tables[place][chunks[:, place]]
        return total

    def score(self, texts: Texts, tables: np.ndarray) -> np.ndarray:
        """Probability of good quality per text."""
        out = np.full(len(texts), self.empty)
        chunks, first = chunk_bytes(texts)
        if len(first):
            pooled = np.maximum.reduceat(self.responses(chunks, tables), first, axis=0)
            hidden = np.maximum(pooled + self.bias, 0)
            out[np.diff(texts.offsets) > 0] = 1 / (1 + np.exp(-(hidden @ self.weights + self.offset[0])))
        return out


def train_convnet(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01) -> ByteConvNet:
    """Fit by Adam on log-loss; a max-pool passes each filter's gradient to its winning chunk only.

    With labels of one kind only, the network answers with that kind for every text. A text without
    bytes has no chunks to learn from; it scores the share of good ones among the labelled empty
    texts, with all labelled texts together counting as one more of them.
    """
    random = np.random.default_rng(1)
    net = ByteConvNet(
        codes=random.normal(0, 0.5, (REPEAT + 1, CODES)),
        filters=random.normal(0, 0.3, (WIDTH, CODES, FILTERS)),
        bias=np.zeros(FILTERS),
        weights=random.normal(0, 0.3, FILTERS),
        offset=np.zeros(1),
    )
    known = [(t.encode(), y) for t, y in zip(texts, labels, strict=True) if t]
    blank = [y for t, y in zip(texts, labels, strict=True) if not t]
    if len(labels):
        net.empty = float((sum(blank) + np.mean(labels)) / (len(blank) + 1))
    if len({y for _, y in known}) < 2:
        net.weights[:] = 0
        net.offset[0] = 10.0 if not known or known[0][1] else -10.0
        return net
    names = ("codes", "filters", "bias", "weights", "offset")
    moments = {n: [np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))] for n in names}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(known))
        for at in range(0, len(order), batch):
            part = [known[i] for i in order[at : at + batch]]
            joined = np.frombuffer(b"".join(t for t, _ in part), np.uint8)
            sample = Texts(joined, np.concatenate([[0], np.cumsum([len(t) for t, _ in part])]))
            y = np.array([y for _, y in part], dtype=float)
            chunks, first = chunk_bytes(sample)
            responses = net.responses(chunks, net.tables())
            ends = np.append(first[1:], len(chunks))
            winner = np.array([s + responses[s:e].argmax(axis=0) for s, e in zip(first, ends, strict=True)])
            pooled = np.take_along_axis(responses, winner, axis=0) + net.bias
            hidden = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-(hidden @ net.weights + net.offset[0]))) - y) / len(y)
            back = error[:, None] * net.weights * (pooled > 0)
            seen = chunks[winner]  # text x filter x place
            marked = seen >= REPEAT
            codes = net.codes[seen % REPEAT] + marked[..., None] * net.codes[REPEAT]
            to_codes = np.zeros_like(net.codes)
            each = np.einsum("df,pcf->dfpc", back, net.filters)
            np.add.at(to_codes, seen % REPEAT, each)
            to_codes[REPEAT] = each[marked].sum(axis=0)
            gradients = {
                "codes": to_codes,
                "filters": np.einsum("df,dfpc->pcf", back, codes),
                "bias": back.sum(axis=0),
                "weights": hidden.T @ error,
                "offset": np.array([error.sum()]),
            }
            step += 1
            for n in names:
                mean, square = moments[n]
                mean += 0.1 * (gradients[n] - mean)
                square += 0.001 * (gradients[n] ** 2 - square)
                scale = np.sqrt(square / (1 - 0.999**step)) + 1e-8
                getattr(net, n)[...] -= rate * mean / (1 - 0.9**step) / scale
    return net


def held_out() -> Column:
    """Documents that training never sees: those whose id's CRC-32 is divisible by five."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_PARTS == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ByteConvNet:
    """Train on whole texts of about ``per_label`` documents of each quality label, without held-out ones."""
    usable = labels.where("quality in (0, 1)").where(~held_out())
    sample = balanced_sample(usable, "quality", "doc_id", per_label).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = document_table(docs).join(F.broadcast(sample), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"], kind="stable")
    return train_convnet(rows["text"].tolist(), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, net: ByteConvNet, accept_from: float = 0.3) -> DataFrame:
    """Score and predicted label of every document.

    A null or empty text scores as labelled empty texts do. Repeated rows each get their own, equal, result;
    other columns are ignored.
    """
    tables = net.tables()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = net.score(text_bytes(batch.column("text")), tables)
        predicted = (score >= accept_from).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array(predicted)],
            ["doc_id", "held_out", "score", "predicted"],
        )

    rows = document_table(docs).withColumn("held_out", held_out())
    return map_slices(rows, work, "doc_id long, held_out boolean, score double, predicted int")


def accepted(docs: DataFrame, net: ByteConvNet, accept_from: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text the network accepts."""
    tables = net.tables()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(net.score(text_bytes(batch.column("text")), tables) >= accept_from))

    return map_slices(docs, work, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` with a network trained on its quality labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
