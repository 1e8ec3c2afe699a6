"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "ver", "do", "pel", "qui"]
#: Columns beyond id and text have names that operators use internally.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, component long, size long, score double, start int"


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def passage(rng: random.Random, n: int) -> str:
    return " ".join(word(rng) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def texts(seed: int, families: int = 12) -> list[str | None]:
    """Unrelated texts, families of near copies with more and more edits, exact copies, and odd rows."""
    rng = random.Random(seed)
    shared = passage(rng, 40)
    out: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "a b c", "ñandú Über 東京 " * 30]
    for _ in range(families):
        base = passage(rng, rng.randint(20, 120))
        out += [base, base, base.upper(), *(edited(rng, base, k) for k in range(1, 6))]
        out.append(f"{passage(rng, 15)}\n{shared} {passage(rng, 15)}")
    out += [passage(rng, 6000), "x" * 3000, "ab " * 700]
    rng.shuffle(out)
    return out


def frame(spark: SparkSession, rows: list[str | None]) -> DataFrame:
    """One document per text, with the first row repeated, in several partitions."""
    values = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), 1, 2, 3, 0.5, 4) for i, t in enumerate(rows)]
    return spark.createDataFrame(values + values[:1], SCHEMA).repartition(5)
