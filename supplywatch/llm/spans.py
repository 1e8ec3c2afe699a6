"""Which spans of a text lie within or overlap others, without comparing all pairs."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate


class SpanIndex:
    """Spans with exclusive ends, for questions that take logarithmic time each."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self._starts = [s for s, _ in ordered]
        self._reach = [0, *accumulate((e for _, e in ordered), max)]

    def _reach_before(self, place: int) -> int:
        """The greatest end of all spans that start before ``place``."""
        return self._reach[bisect_left(self._starts, place)]

    def covers(self, start: int, end: int) -> bool:
        """Whether one of the spans holds all of ``start`` to ``end``."""
        return self._reach_before(start + 1) >= end

    def overlaps(self, start: int, end: int) -> bool:
        """Whether one of the spans shares a place with ``start`` to ``end``."""
        return self._reach_before(end) > start
