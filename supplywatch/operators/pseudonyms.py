"""Issues without personal data: people become pseudonyms and e-mail addresses are masked."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywatch.functions.text import lower_ascii
from supplywatch.session import materialize

MASK = "[email]"
#: An address starts at the first character that can belong to it, or where the address before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
WORD = "[A-Za-z0-9_-]+"


def pseudonymizer(secret: bytes):
    """A column function from a login to its pseudonym, a keyed hash (HMAC-SHA256) of the login in lower case.

    The key travels inside the function, since a literal would be readable in plans and event logs.
    """

    @F.pandas_udf("string")
    def pseudonym(logins: pd.Series) -> pd.Series:
        digest = lambda login: "user-" + hmac.new(secret, login.encode(), hashlib.sha256).hexdigest()[:32]
        return logins.map(digest, na_action="ignore")

    return lambda login: pseudonym(lower_ascii(login))


def deidentify_issues(issues: DataFrame, logins: DataFrame, secret: bytes) -> DataFrame:
    """``issues`` with ``author_key`` for ``author``, and without people's names and addresses in title and body.

    ``logins`` has one column ``login``, repeats allowed. A word of a text that is a known login, in any case,
    becomes that person's pseudonym, which is the same everywhere and in every run with the same ``secret``.
    E-mail addresses are masked first. ``issue_id`` must be unique; other columns stay as they are.

    The logins are looked up by a join with the distinct words of each issue, so they may be many; if they
    are few, Spark broadcasts them, as their stored size is known. Only issue ids and words are shuffled for
    it; the texts stay where they are if ``issues`` is partitioned by ``issue_id``.
    """
    pseudonym = pseudonymizer(secret)
    known = logins.select(lower_ascii(F.col("login")).alias("word")).where(F.col("word").rlike(rf"\A{WORD}\z")).distinct()
    known = materialize(known, "logins")
    rest = F.concat_ws(" ", *(F.array_join(_between_addresses(F.col(c)), " ") for c in ("title", "body")))
    words = F.array_distinct(F.regexp_extract_all(lower_ascii(rest), F.lit(WORD), F.lit(0)))
    named = issues.select("issue_id", F.explode_outer(words).alias("word")).join(known, "word")
    people = (
        named.withColumn("name", pseudonym(F.col("word")))
        .groupBy(F.col("issue_id").alias("named_in"))
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "name"))).alias("people"))
    )
    author = F.when(F.col("author") != "", F.col("author"))
    texts = {c: _without_people(F.col(c), F.col("people")) for c in ("title", "body")}
    joined = issues.join(people, F.col("issue_id") == F.col("named_in"), "left").withColumns(texts)
    return joined.withColumn("author_key", pseudonym(author)).drop("author", "people", "named_in")


def _between_addresses(text: Column) -> Column:
    return F.split(text, EMAIL, -1)


def _without_people(text: Column, people: Column) -> Column:
    def replaced(part: Column) -> Column:
        pieces = F.regexp_extract_all(part, F.lit(rf"{WORD}|[^A-Za-z0-9_-]+"), F.lit(0))
        return F.array_join(F.transform(pieces, lambda piece: F.coalesce(people[lower_ascii(piece)], piece)), "")

    parts = _between_addresses(text)
    return F.array_join(F.when(people.isNull(), parts).otherwise(F.transform(parts, replaced)), MASK)
