"""Numeric ordering of ``major.minor.patch`` version texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEMVER = r"^([0-9]+)\.([0-9]+)\.([0-9]+)$"


def semver_key(c: Column) -> Column:
    """A comparable struct (major, minor, patch); NULL for NULL or malformed text."""
    ok = c.rlike(_SEMVER)
    parts = [F.regexp_extract(c, _SEMVER, i).try_cast("decimal(38,0)") for i in (1, 2, 3)]
    return F.when(ok, F.struct(parts[0].alias("major"), parts[1].alias("minor"), parts[2].alias("patch")))


def version_at_least(version: Column, floor: Column) -> Column:
    """``version >= floor`` numerically; NULL or malformed versions count as older (false)."""
    v, f = semver_key(version), semver_key(floor)
    return F.coalesce(v >= f, F.lit(False))


def plain_version(c: Column) -> Column:
    """The version without leading zeros in its numbers; NULL unless it is three numbers joined by dots."""
    return F.when(c.rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\z"), F.regexp_replace(c, r"(?<![0-9])0+(?=[0-9])", ""))


def version_order(plain: Column) -> Column:
    """Text that sorts like the numbers of a :func:`plain_version`, whatever their size: each has its length before it."""
    numbers = F.transform(F.split(plain, r"\."), lambda n: F.concat(F.lpad(F.length(n).cast("string"), 8, "0"), n))
    return F.array_join(numbers, ".")
