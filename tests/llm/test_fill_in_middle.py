"""Training texts against a plain tokenizer, and back to the documents."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplywatch.llm import fill_in_middle as fim
from supplywatch.llm.texts import Texts
from tests.llm.rows import frame, texts

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_a_plain_tokenizer_and_come_back(spark):
    rows = [*texts(5), "a <P> mark", "cut <", "<", "P>", "S><M", "é", "\x00\x00", "a\x00b", "😀" * 9, "abcdefgh", "abcdefg"]
    rows += ["<S" * 5, "x<", "ab<M ", "word " * 60_000]
    done = fim.fill_in_middle(frame(spark, rows))
    got = done.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, rows[r.doc_id])
        assert r.restored == (rows[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rows_without_an_id_and_empty_tables(spark):
    docs = frame(spark, ["some words here"])
    assert fim.fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long"))).first().n == 5
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@given(st.lists(st.text(alphabet=st.sampled_from("azAZ@[`{ 0\x7f\x80é東😀")), min_size=1, max_size=4))
def test_every_unit_end_is_found(sample):
    data = [t.encode() for t in sample]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    units = fim.Units(Texts(np.frombuffer(b"".join(data), np.uint8), offsets))
    split = [UNIT.findall(t) for t in sample]
    assert units.counts.tolist() == [len(s) for s in split]
    for nth in range(max(map(len, split)) + 1):
        upto = [min(nth, len(s)) for s in split]
        ends = [len("".join(s[:u]).encode()) for s, u in zip(split, upto, strict=True)]
        assert units.ends(np.array(upto)).tolist() == ends
