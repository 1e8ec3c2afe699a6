"""Span search against all pairs, and texts with very many spans."""

from __future__ import annotations

import time

from hypothesis import given
from hypothesis import strategies as st

from supplywatch.llm.personal_data import find_identifiers
from supplywatch.llm.spans import SpanIndex

SPANS = st.lists(st.tuples(st.integers(0, 20), st.integers(1, 8)).map(lambda x: (x[0], x[0] + x[1])), max_size=8)


@given(SPANS, SPANS)
def test_index_equals_comparing_all_pairs(known, asked):
    index = SpanIndex(known)
    for s, e in asked:
        assert index.covers(s, e) == any(b <= s and e <= c for b, c in known)
        assert index.overlaps(s, e) == any(b < e and s < c for b, c in known)


def test_time_grows_with_the_length_of_a_text():
    """Made-up addresses and numbers; comparing all pairs of them would take many minutes."""
    began = time.perf_counter()
    base, hidden = find_identifiers("а " + "ab@example.org " * 100_000)
    assert (len(base), len(hidden)) == (100_000, 0)
    find_identifiers("five 7 " * 50_000)
    assert time.perf_counter() - began < 60
