"""Copied package descriptions against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from supplywatch.operators import copies
from supplywatch.plans import registry
from supplywatch.plans.inputs import packages_table

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "package_id string, publisher_id string, description string, created_at timestamp"


def expected_copies(rows):
    by_id = defaultdict(set)
    for row in map(tuple, rows):
        if None not in row:
            by_id[row[0]].add(row)
    usable = [(*next(iter(v)), None) for v in by_id.values() if len(v) == 1]
    usable = [(p, who, frozenset(re.findall(r"[^\W_]+", text.lower())), at) for p, who, text, at, _ in usable]
    usable = [r for r in usable if len(r[2]) >= 5]
    out = set()
    for package, publisher, words, at in usable:
        found = [
            (t, p, len(words & w) / len(words | w))
            for p, who, w, t in usable
            if who != publisher and t < at and 10 * len(words & w) >= 8 * len(words | w)
        ]
        if found:
            _, original, similarity = min(found)
            out.add((package, original, round(similarity, 9), len(found)))
    return out


def found_copies(df):
    rows = df.collect()
    assert len({r.package_id for r in rows}) == len(rows)
    return {(r.package_id, r.original_package_id, round(r.similarity, 9), r.copied_packages) for r in rows}


def test_copies_equal_all_pairs(spark):
    rng = random.Random(5)
    common, rare = [f"w{i}" for i in range(30)], [f"r{i}" for i in range(3000)]
    texts = ["", "too few words here", "Über 東京 ñandú — one_two three"]
    for size in [*range(5, 14), 20, 40, 47, 48, 49, 58, 60, 61, 62, 75, 150]:
        base = rng.sample(common, min(size // 2, 30)) + rng.sample(rare, size - min(size // 2, 30))
        texts += [" ".join(base), ", ".join(base[::-1]).upper() + "!"]
        for changes in {1, size // 10, size // 9, size // 5, size // 4}:
            texts += [" ".join(base[changes:]), " ".join(base + rng.sample(rare, changes)), " ".join(base[changes:] + rng.sample(rare, changes))]
    moment = lambda: T0 + dt.timedelta(hours=rng.randrange(60))
    rows = [(f"p{i}", f"u{rng.randrange(4)}", t, moment()) for i, t in enumerate(texts * 2)]
    rows += [(f"same{i}", f"u{rng.randrange(4)}", texts[5], moment()) for i in range(300)]
    rows += rows[:3] + [("p9", "u9", texts[9], T0), ("n1", None, texts[5], T0), (None, "u1", texts[5], T0), ("n2", "u1", None, T0), ("n3", "u1", texts[5], None)]
    expected = expected_copies(rows)
    assert len(expected) > 300
    assert found_copies(copies.copied_descriptions(spark.createDataFrame(rows, SCHEMA).repartition(6))) == expected
    assert copies.copied_descriptions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_in_the_registry(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = packages_table(spark, folder).select("package_id", "publisher_id", "description", "created_at").collect()
        assert found_copies(registry.copied_descriptions(spark, folder)) == expected_copies(rows)


def keys_of(spark, sets, similarity):
    frame = spark.createDataFrame([(i, sorted(words)) for i, words in enumerate(sets)], "i int, hashes array<bigint>")
    return frame.select("i", F.explode(F.array_distinct(copies._link_keys(F.col("hashes"), similarity))).alias("key"))


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.93])
def test_similar_sets_share_a_key(spark, similarity):
    rng = random.Random(7)
    words = [rng.getrandbits(62) for _ in range(400)]
    sets = []
    for size in [*range(5, 66), 80, 120]:
        for _ in range(3):
            most = int(size * (1 / similarity - 1) + 1e-9)  # words in one of the two sets only
            added = rng.randint(0, most)
            chosen = rng.sample(words, size + added)
            removed = max(0, min(size - 5, int((1 - similarity) * (size + added) + 1e-9) - added))
            sets += [set(chosen[:size]), set(chosen[removed:])]
    similar = {i for i in range(0, len(sets), 2) if len(sets[i] & sets[i + 1]) >= similarity * len(sets[i] | sets[i + 1])}
    assert len(similar) > 150
    keys = keys_of(spark, sets, similarity)
    pairs = keys.where("i % 2 = 0").join(keys.select((F.col("i") - 1).alias("i"), "key"), ["i", "key"])
    assert similar <= {r.i for r in pairs.select("i").distinct().collect()}


def test_sets_of_the_same_few_words_rarely_meet(spark):
    rng = random.Random(8)
    words = [rng.getrandbits(62) for _ in range(100)]
    keys = keys_of(spark, [rng.sample(words, rng.randint(6, 14)) for _ in range(4000)], 0.8)
    met = keys.join(keys.withColumnRenamed("i", "j"), "key").where("i < j").select("i", "j").distinct()
    assert met.count() < 4000
