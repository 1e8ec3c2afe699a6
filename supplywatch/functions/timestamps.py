"""Timestamp parsing for the mixed time texts found in API payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp.

    Offsets (``Z``, ``+02:00``, ``-0500``) are converted to UTC; text without an
    offset is read as UTC (the session zone is UTC); a bare date is midnight.
    Anything unparsable, including empty text, gives NULL instead of an error,
    and so does a time of day alone, which a cast would put on the current day.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}"), c.try_cast("timestamp"))


def time_text(c: Column | str) -> Column:
    """Fetch-time text: ISO-8601 as in :func:`iso_timestamp`, or epoch seconds when all digits.

    More than 12 digits are no time in seconds and give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return F.when(
        trimmed.rlike(r"^[0-9]{1,12}$"), F.timestamp_seconds(trimmed.try_cast("bigint"))
    ).otherwise(iso_timestamp(trimmed))


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """A Python datetime in UTC for literals such as ``as_of``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal for a UTC instant (a timestamp column is passed through)."""
    if isinstance(value, Column):
        return value
    return F.lit(as_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def as_date(value: str | dt.datetime | dt.date) -> dt.date:
    """The UTC date of an instant; a date or ``YYYY-MM-DD`` text is taken as is."""
    if isinstance(value, str) and len(value) == 10:
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    return as_utc(value).date()


def date_lit(value: str | dt.datetime | dt.date | Column) -> Column:
    """The UTC date of an instant (or a date) as a date literal; a timestamp column gives its UTC date."""
    if isinstance(value, Column):
        return F.to_date(value)
    return F.lit(as_date(value).isoformat()).cast("date")


def days_between(start_ts: Column, end_date: Column) -> Column:
    """Calendar days from the UTC date of ``start_ts`` to ``end_date`` (NULL stays NULL)."""
    return F.datediff(end_date, F.to_date(start_ts))
