"""Held-out quality of the trained operators, and their answers to odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from supplywatch.llm import boosted_rules, byte_convnet, language_crf
from tests.llm.rows import frame, texts


@pytest.fixture(scope="module")
def quality(spark, sf001) -> dict[int, int]:
    return {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}


def test_network_on_held_out_documents(spark, sf001, quality):
    rows = byte_convnet.quality_scores(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in quality]
    assert len(held) > 30
    assert np.mean([r.predicted == quality[r.doc_id] for r in held]) > 0.9


def test_language_on_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language_crf.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.97


def test_switch_of_language_inside_a_text():
    english, german = "the cat and the dog sat in the house with them ", "der hund und die katze sind nicht in dem haus "
    model = language_crf.train_crf([english * 20, german * 20] * 20, ["en", "de"] * 20)
    from supplywatch.llm.texts import LOWER, Texts, split_words

    data = LOWER[np.frombuffer((english + german).encode(), np.uint8)]
    words = split_words(Texts(data, np.array([0, len(data)])))
    places, filled = language_crf.chains_of(words)
    evidence = model.evidence(*language_crf.word_features(data, words), words)
    likely, _ = language_crf.marginals(evidence[places], filled, model.start, model.transitions)
    assert [model.languages[k] for k in likely[filled].argmax(axis=1)] == ["en"] * 11 + ["de"] * 10


def test_language_spans_of_mixed_text(spark):
    english, german = "the cat and the dog sat in the house with them", "der hund und die katze sind nicht in dem haus"
    model = language_crf.train_crf([f"{english} " * 20, f"{german} " * 20] * 20, ["en", "de"] * 20)
    rows = [f"“{english}” {german}", german, "12 34", None, "", f"{german}\n{english} {german}"]
    found = {r.doc_id: r for r in language_crf.identify_languages(frame(spark, rows), model).collect()}
    parts = [[(s.language, rows[i][s.start : s.end]) for s in found[i].spans] for i in range(len(rows))]
    assert parts == [
        [("en", f"“{english}”"), ("de", german)], [("de", german)], [], [], [], [("de", german), ("en", english), ("de", german)],
    ]
    assert all(0.5 < s.probability <= 1 for r in found.values() for s in r.spans)
    assert [found[i].lang_pred for i in (1, 2, 5)] == ["de", "und", "de"]


def test_rules_reject_labelled_junk_and_keep_good_texts(spark, sf001, quality):
    rows = {r.doc_id: r for r in boosted_rules.quality_rules(spark, sf001).collect()}
    judged = [(rows[i].kept or rows[i].base_failed, rows[i].kept, q) for i, q in quality.items()]
    assert np.mean([kept for kept, _, q in judged if q == 1]) > 0.98
    assert np.mean([kept for _, kept, q in judged if q == 0]) < 0.05


def test_trees_respect_monotonic_constraints():
    rng = np.random.default_rng(2)
    features = rng.random((2000, 2))
    labels = ((features[:, 0] + 0.3 * np.sin(20 * features[:, 0]) + 0.2 * rng.random(2000)) < 0.6).astype(float)
    forest = boosted_rules.train_forest(features, labels, [-1, 0])
    grid = np.column_stack([np.linspace(0, 1, 500), np.full(500, 0.5)])
    assert (np.diff(forest.score(grid)) <= 1e-12).all()
    assert np.mean((forest.score(features) > 0.5) == labels) > 0.8


@pytest.mark.parametrize("label", [0, 1])
def test_texts_without_content_score_as_their_labels_say(spark, label):
    rows = [("good words " * 5 if i % 2 else "#### 0000 " * 5, i % 2) for i in range(40)] + [("", label), (None, label)] * 10
    net = byte_convnet.train_convnet([t for t, _ in rows], np.array([y for _, y in rows]))
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r.predicted for r in byte_convnet.score_quality(docs, net).collect()} == {label}


def test_odd_rows_and_missing_labels(spark):
    rows = texts(seed=8, families=1)
    docs = frame(spark, rows)
    none = spark.createDataFrame([], "doc_id long, quality int")
    for table in (docs, docs.limit(0)):
        count = table.count()
        assert byte_convnet.score_quality(table, byte_convnet.train_on_labels(table, none)).count() == count
        assert boosted_rules.judge_documents(table, boosted_rules.train_on_labels(table, none)).count() == count
        found = language_crf.identify_languages(table, language_crf.train_on_documents(table)).collect()
        assert len(found) == count
        assert all(r.lang_pred == "und" for r in found if not any(map(str.isalpha, rows[r.doc_id] or "")))
