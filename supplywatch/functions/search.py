"""Binary search in sorted arrays, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_up_to(ordered: Column, value: Column) -> Column:
    """How many elements of an ascending array are at most ``value``, in as many steps as the array's size has bits.

    NULL for a NULL value.
    """
    bits = F.length(F.bin(F.size(ordered)))
    reach = lambda found, bit: found + F.call_function("shiftleft", F.lit(1), bits - bit)
    found = F.aggregate(
        F.sequence(F.lit(1), bits),
        F.lit(0),
        lambda found, bit: F.when(F.get(ordered, reach(found, bit) - 1) <= value, reach(found, bit)).otherwise(found),
    )
    return F.when(value.isNotNull(), found)
