"""Removal of repeated byte strings against a search of every window."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from supplywatch.llm import repeated_text
from tests.llm.rows import frame, texts


def expected_rest(rows: list[str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text in enumerate(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                gone[p : p + 100] = b"\x01" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("most_runs", [4000, 1])
def test_rest_equals_search_of_all_windows(spark, monkeypatch, most_runs):
    monkeypatch.setattr(repeated_text, "MOST_RUNS", most_runs)  # 1: anchors merge across shards
    rows = texts(seed=5)
    found = repeated_text.rest_digests(repeated_text.remove_repeated(frame(spark, rows))).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected_rest(rows)


def test_remaining_bytes_are_returned(spark):
    passage = "".join(chr(0x4E00 + k) for k in range(40))
    rows = [f"one {passage}", f"two {passage} end", None]
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated(frame(spark, rows)).collect()}
    assert found == {0: rows[0].encode(), 1: b"two end", 2: b""}


def test_a_row_without_an_id_hides_no_copies(spark):
    text = "".join(chr(0x4E00 + k) for k in range(50))
    rows = [(None, text), (3, text), (5, text), (None, text)]
    found = repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in found) == [(0, 0), (0, 0), (3, 0), (5, 150)]


def test_suffix_ranks_tell_windows_apart():
    rng = np.random.default_rng(0)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1500:2500] = data[:1000]
    places = np.arange(len(data) - 100)
    ranks = repeated_text.equal_windows(data, places)
    windows = [data[p : p + 100].tobytes() for p in places]
    assert [windows[p] for p in np.argsort(ranks, kind="stable")] == sorted(windows)
    assert len(set(ranks.tolist())) == len(set(windows))


def test_empty_table(spark):
    assert repeated_text.remove_repeated(frame(spark, [None]).limit(0)).count() == 0
