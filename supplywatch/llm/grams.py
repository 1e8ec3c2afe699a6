"""Words and hashed word n-grams as native column expressions.

Explode the arrays made here with ``explode_outer``. For a plain ``explode`` Spark infers
a filter on the array's size and evaluates it below the projection that makes the words,
which then splits the text again for every word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, newline, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
#: Every ASCII character that is no lower-case letter or digit.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column, separators: str = BLANKS) -> Column:
    """The words of a text between runs of separators; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def gram_hashes(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words in order; none if there are fewer words."""
    each = F.transform(
        F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n)))
    )
    return F.when(F.size(words) >= n, each).otherwise(F.array().cast("array<bigint>"))
