"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from supplywatch.llm import jaccard_join
from supplywatch.llm.texts import Texts
from tests.llm.rows import edited, frame, passage, texts, word


def shingles(text: str | None, n: int) -> frozenset:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def expected_groups(rows: list[str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = [shingles(t, n) for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize(("n", "percent", "block"), [(4, 85, 2048), (5, 80, 3)])
def test_groups_equal_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # also with groups cut into blocks
    rows = texts(seed=n)
    found = jaccard_join.near_duplicates(frame(spark, rows), n, percent).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, n, percent)


def test_no_link_between_short_texts_is_missed():
    """Every similar pair of small sets has a common key, whatever the hashes are."""
    rng = random.Random(3)
    n, percent = 4, 85
    texts = []
    for _ in range(3000):
        base = passage(rng, rng.randint(1, 45))
        texts += [base, f"{base} {word(rng)}", edited(rng, base, 1) + f" {word(rng)}"]
    keys_of = [set() for _ in texts]
    for start in range(0, len(texts), 500):
        data = [t.encode() for t in texts[start : start + 500]]
        batch = Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        owner, keys = jaccard_join._small_set_keys(*jaccard_join.shingle_sets(batch, n), percent)
        for o, k in zip(owner.tolist(), keys.tolist(), strict=True):
            keys_of[start + o].add(k)
    sets = [shingles(t, n) for t in texts]
    similar = 0
    for i in range(0, len(texts), 3):
        for a, b in ((i, i + 1), (i, i + 2), (i + 1, i + 2)):
            if max(len(sets[a]), len(sets[b])) <= jaccard_join.SMALL_SET and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                similar += 1
                assert keys_of[a] & keys_of[b]
    assert similar > 1000


def test_one_document_of_each_group_stays(spark):
    rows = texts(seed=2, families=3)
    docs = frame(spark, rows)
    kept = jaccard_join.one_per_group(docs)
    assert kept.schema.names == docs.schema.names
    groups = {g for _, g in expected_groups(rows, 5, 80).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(frame(spark, [None]).limit(0)).count() == 0
