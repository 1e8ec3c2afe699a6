"""Text matching used by the risk rules and watch lists."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(c: Column, terms: Sequence[str]) -> Column:
    """Lower-cased text contains any term as a substring; NULL text gives NULL."""
    lowered = F.lower(c)
    out = None
    for term in terms:
        hit = lowered.contains(term.lower())
        out = hit if out is None else (out | hit)
    return out if out is not None else F.lit(False)


def matches(c: Column, pattern: str) -> Column:
    """Unanchored regular expression on lower-cased text; NULL gives NULL."""
    return F.lower(c).rlike(pattern)


def alternation(terms: Sequence[str]) -> str:
    """A regular expression matching any of the literal terms."""
    return "|".join(re.escape(t) for t in terms)


def lower_ascii(c: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
