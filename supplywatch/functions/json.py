"""Helpers for JSON payload text kept as a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(c: Column | str) -> Column:
    """True when the text is one whole JSON document (object, array or scalar).

    Readers of JSON stop after the first value; as the only element of an
    array and as the only value of an object, the text has to be a value from
    end to end (text after it could close one of them early, but not both).
    """
    c = F.col(c) if isinstance(c, str) else c
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"value":'), c, F.lit("}"))).isNotNull()
    return F.coalesce(alone, F.lit(False)) & whole & F.get_json_object(c, "$").isNotNull()


def is_json_array(c: Column | str) -> Column:
    """True when the text is a valid JSON array."""
    c = F.col(c) if isinstance(c, str) else c
    return F.json_array_length(c).isNotNull()


def is_json_object(c: Column | str) -> Column:
    """True when the text is a valid JSON object."""
    c = F.col(c) if isinstance(c, str) else c
    return F.json_object_keys(c).isNotNull()


def record_count(c: Column | str) -> Column:
    """Records in a response body.

    The length of ``vulnerabilities`` when the body is an object holding that
    array, else the body's length when it is an array, else 1.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.json_array_length(F.get_json_object(c, "$.vulnerabilities")),
        F.json_array_length(c),
        F.lit(1),
    ).cast("int")
