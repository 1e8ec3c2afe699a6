"""Language identification word by word with a linear-chain conditional random field.

Each word's evidence comes from hashed features: the word itself (lexicon), its first
and last letters (affixes) and its byte trigrams. Learned transition weights tie
neighbouring words together, so a foreign word inside a passage follows its
neighbours while a real switch of language is followed. Forward-backward gives every
word a probability per language; a document's language is the one with the largest sum.

Chains are at most ``CHAIN`` words long and all chains of a slice advance together in
numpy, so one very long text costs no more per word than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.labelled import balanced_sample
from supplywatch.llm.texts import (
    LOWER,
    SpanHasher,
    Texts,
    Words,
    code_point_ends,
    document_table,
    map_slices,
    mix,
    split_words,
    sum_by,
    text_bytes,
)

CHAIN = 32
FEATURE_BITS = 16
HOLD_OUT_PARTS, HOLD_OUT = 3, 1
UNKNOWN = "und"
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string()), ("probability", pa.float64())])


def word_features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words: five per word (lexicon, affixes), and one per byte for trigrams.

    The trigram at a byte that is not the start of three bytes inside one word has
    number 0, which never carries weight.
    """
    hasher = SpanHasher(data)
    starts, ends = words.starts, words.ends
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + n, ends)) for n in (2, 3)]
    spans += [(np.maximum(ends - n, starts), ends) for n in (2, 3)]
    shift = np.uint64(64 - FEATURE_BITS)
    whole = np.column_stack([mix(hasher(s, e) + np.uint64(k)) >> shift for k, (s, e) in enumerate(spans)])
    letters = data.astype(np.uint64)
    grams = np.zeros(len(data), dtype=np.int64)
    if len(data) > 2:
        packed = (letters[:-2] << np.uint64(16)) | (letters[1:-1] << np.uint64(8)) | letters[2:]
        grams[:-2] = (packed * np.uint64(0x9E3779B97F4A7C15)) >> shift
    rest = np.ones(len(data) + 1, dtype=bool)  # bytes outside words and the last two of each
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, np.maximum(ends - 2, starts), -1)
    rest[np.cumsum(inside) > 0] = False
    grams[rest[:-1]] = 0
    return whole.astype(np.int64), grams


@dataclass
class LanguageCrf:
    languages: list[str]
    weights: np.ndarray  # feature x language
    start: np.ndarray
    transitions: np.ndarray

    def evidence(self, whole: np.ndarray, grams: np.ndarray, words: Words) -> np.ndarray:
        """Log-evidence of every word for every language."""
        total = np.zeros((len(words.starts), len(self.languages)), dtype=np.float32)
        for column in whole.T:
            total += self.weights[column]
        if len(words.starts):
            # words and gaps alternate; bytes of a gap have no weight
            total += np.add.reduceat(self.weights[grams], words.starts, axis=0)
        return total


def chains_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers laid out as chains x CHAIN, and which places are filled."""
    counts = np.diff(words.first)
    per_doc = -(-counts // CHAIN)
    doc = np.repeat(np.arange(len(counts)), per_doc)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    places = (words.first[doc] + number * CHAIN)[:, None] + np.arange(CHAIN)
    filled = places < words.first[doc + 1][:, None] if len(doc) else np.zeros((0, CHAIN), dtype=bool)
    return np.where(filled, places, 0), filled


def marginals(
    evidence: np.ndarray, filled: np.ndarray, start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chains x places x labels): label probabilities, expected transitions.

    An empty place after a chain's end has no evidence and does not change the rest.
    """
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True)) * filled[..., None] + ~filled[..., None]
    move = np.exp(transitions)
    n, length, labels = local.shape
    forward, backward = np.empty_like(local), np.ones_like(local)
    state = local[:, 0] * np.exp(start)
    for t in range(length):
        if t:
            state = (state @ move) * local[:, t]
        state = state / state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    expected = np.zeros((labels, labels))
    state = np.ones((n, labels), dtype=local.dtype)
    for t in range(length - 1, 0, -1):
        ahead = local[:, t] * state
        state = ahead @ move.T
        pair = forward[:, t - 1].T @ (ahead * (filled[:, t] / (forward[:, t - 1] * state).sum(axis=1))[:, None])
        expected += pair * move
        state = np.where(filled[:, t, None], state / state.sum(axis=1, keepdims=True), 1)
        backward[:, t - 1] = state
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


def train_crf(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 256, rate: float = 0.3) -> LanguageCrf:
    """Fit by AdaGrad on the chains' log-likelihood.

    Half of the chains are spliced from passages of different languages, so that the
    transition weights learn how switches look and not only that they are rare.
    """
    languages = sorted(set(labels))
    model = LanguageCrf(
        languages,
        np.zeros((1 << FEATURE_BITS, len(languages)), dtype=np.float32),
        np.zeros(len(languages)),
        np.zeros((len(languages), len(languages))),
    )
    encoded = [t.encode() for t in texts]
    data = LOWER[np.frombuffer(b"".join(encoded), np.uint8)]
    words = split_words(Texts(data, np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64)))
    if len(languages) < 2 or not len(words.starts):
        return model
    whole, grams = word_features(data, words)
    label = np.repeat([languages.index(x) for x in labels], np.diff(words.first))
    places, filled = chains_of(words)
    random = np.random.default_rng(3)
    mixed, cut = random.permutation(len(places)), random.integers(4, CHAIN - 4, len(places))
    tail = np.arange(CHAIN) >= np.where(random.random(len(places)) < 0.5, cut, CHAIN)[:, None]
    places, filled = np.where(tail, places[mixed], places), np.where(tail, filled[mixed], filled)
    filled = np.logical_and.accumulate(filled, axis=1)
    squares = [np.full(x.shape, 1e-6) for x in (model.weights, model.start, model.transitions)]
    onehot = np.eye(len(languages))
    lengths = np.maximum(words.ends - words.starts - 2, 0)
    for _ in range(epochs):
        order = random.permutation(len(places))
        for at in range(0, len(order), batch):
            rows, mask = places[order[at : at + batch]], filled[order[at : at + batch]]
            flat = rows[mask]
            gram_words = np.repeat(np.arange(len(flat)), lengths[flat])
            gram_at = np.arange(len(gram_words)) - np.repeat(np.cumsum(lengths[flat]) - lengths[flat], lengths[flat])
            gram = grams[words.starts[flat][gram_words] + gram_at]
            evidence = np.zeros((*rows.shape, len(languages)))
            local = model.weights[whole[flat]].sum(axis=1).astype(float)
            for k in range(len(languages)):
                local[:, k] += np.bincount(gram_words, model.weights[gram, k], len(flat))
            evidence[mask] = local
            likely, moves = marginals(evidence, mask, model.start, model.transitions)
            truth = onehot[label[rows]]
            error = (truth - likely)[mask]
            pairs = mask[:, 1:]
            seen = np.einsum("ntl,ntm,nt->lm", truth[:, :-1], truth[:, 1:], pairs)
            features = np.concatenate([whole[flat].ravel(), gram])
            sources = np.concatenate([np.repeat(np.arange(len(flat)), whole.shape[1]), gram_words])
            to_weights = np.column_stack(
                [np.bincount(features, error[sources, k], 1 << FEATURE_BITS) for k in range(len(languages))]
            )
            to_weights[0] = 0
            gradients = (to_weights, (truth - likely)[:, 0].sum(axis=0), seen - moves)
            for value, gradient, square in zip(
                (model.weights, model.start, model.transitions), gradients, squares, strict=True
            ):
                gradient = gradient / len(rows)
                square += gradient**2
                value += (rate * gradient / np.sqrt(square)).astype(value.dtype)
    model.weights[0] = 0
    return model


def label_words(model: LanguageCrf, texts: Texts) -> tuple[Words, np.ndarray]:
    """All words of the texts, and the probability of every language for each of them."""
    data = LOWER[texts.data]
    words = split_words(Texts(data, texts.offsets))
    likely = np.empty((len(words.starts), len(model.languages)))
    if len(words.starts):
        evidence = model.evidence(*word_features(data, words), words)
        places, filled = chains_of(words)
        likely[places[filled]] = marginals(evidence[places], filled, model.start, model.transitions)[0][filled]
    return words, likely


def label_texts(words: Words, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the number of its language and that language's mean probability over all words."""
    count, doc = len(words.first) - 1, words.doc
    total = np.column_stack([np.bincount(doc, column, count) for column in likely.T])
    best = total.argmax(axis=1)
    share = total[np.arange(count), best] / np.maximum(np.diff(words.first), 1)
    return best, np.clip(share, 0, 1)


def language_spans(model: LanguageCrf, texts: Texts, words: Words, likely: np.ndarray, lettered: np.ndarray) -> pa.Array:
    """Per text, its runs of words with one most likely language, from first to last; none for a text without letters."""
    doc = words.doc
    use = np.flatnonzero(lettered[doc])
    doc, best = doc[use], likely[use].argmax(axis=1)
    begins = np.ones(len(use), dtype=bool)
    begins[1:] = (doc[1:] != doc[:-1]) | (best[1:] != best[:-1])
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(use))[: len(first)] - 1
    sums = np.concatenate([[0], np.cumsum(likely[use, best])])
    points = code_point_ends(texts)
    before = points[texts.offsets[doc[first]]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(points[words.starts[use[first]]] - before),
            pa.array(points[words.ends[use[last]]] - before),
            pa.array(np.array(model.languages, dtype=object)[best[first]], pa.string()),
            pa.array(np.clip((sums[last + 1] - sums[first]) / (last + 1 - first), 0, 1)),
        ],
        ["start", "end", "language", "probability"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[first], np.arange(len(texts) + 1)), pa.int32()), spans)


def held_out() -> Column:
    """Documents that training never sees: those whose id's CRC-32 leaves 1 when divided by three."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_PARTS == HOLD_OUT


def train_on_documents(docs: DataFrame, per_language: int = 300) -> LanguageCrf:
    """Train on about ``per_language`` whole documents of each language, without held-out ones."""
    usable = docs.select("doc_id", "text", "lang").where(~held_out()).where("text is not null")
    rows = balanced_sample(usable, "lang", "doc_id", per_language).toPandas().sort_values(["doc_id", "text"], kind="stable")
    return train_crf(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Language and score of every document, and in ``spans`` the language of each of its parts.

    A span is a run of words in one language: start and exclusive end in code points, the
    language, and its mean probability over these words. A document's language is the one
    with the largest sum of word probabilities. A null text or one without any letter is ``und`` with score 0 and no spans, as is every text if no
    language could be learned. Repeated rows each get their own, equal, result; other
    columns are ignored.
    """
    letters = np.zeros(256, dtype=bool)
    letters[[*range(65, 91), *range(97, 123)]] = True

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        hits = np.concatenate([[0], np.cumsum(letters[texts.data])])
        lettered = np.diff(hits[texts.offsets]) > 0
        for i in np.flatnonzero(~lettered & (np.diff(texts.offsets) > 0)):
            lettered[i] = any(map(str.isalpha, batch.column("text")[int(i)].as_py() or ""))
        if model.languages:
            words, likely = label_words(model, texts)
            best, share = label_texts(words, likely)
            spans = language_spans(model, texts, words, likely, lettered)
            names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
        else:
            names, share = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            spans = pa.array([[]] * len(texts), pa.list_(SPAN))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(share * lettered), spans],
            ["doc_id", "held_out", "lang_pred", "score", "spans"],
        )

    rows = document_table(docs).withColumn("held_out", held_out())
    span = "struct<start: long, end: long, language: string, probability: double>"
    return map_slices(rows, work, f"doc_id long, held_out boolean, lang_pred string, score double, spans array<{span}>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``, learned from the documents that name theirs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, train_on_documents(docs)).drop("spans")
