"""Filter interactions against applying the filters in every order."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from supplywatch.llm import filter_audit
from tests.llm.rows import frame, texts

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows: list[str | None]) -> dict[int, set[str]]:
    seen, out = set(), {}
    for i, text in enumerate(t or "" for t in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        out[i] = {name for name, failed in checks.items() if failed}
    return out


def expected(failing, parts, good, toxic):
    """By (part, order, step): the counts, from applying each order step by step."""
    out, totals = {}, {}
    for part in set(parts.values()):
        docs = [i for i in failing if parts[i] == part]
        for order in permutations("ABCDE"):
            alive = docs
            for step, f in enumerate(order, 1):
                gone = [i for i in alive if f in failing[i]]
                alive = [i for i in alive if f not in failing[i]]
                earlier = sum(f in failing[i] for i in docs) - len(gone)
                only = sum(failing[i] == {f} for i in docs)
                totals[part, f] = totals.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(alive), len(gone), earlier, only, sum(i in good for i in gone), sum(i in toxic for i in gone)
                ]
    return {key: [*counts, totals[key[0], key[1][key[2] - 1]]] for key, counts in out.items()}


def test_counts_equal_applying_every_order(spark):
    rows = [*texts(8, families=4), "Mixed # signs", *["same text " * 150] * 3, "UPPER " * 250]
    docs = frame(spark, rows).distinct()
    good, toxic = set(range(0, len(rows), 2)), set(range(0, len(rows), 5))
    values = [(i, int(i in good) if i % 3 else None, int(i in toxic)) for i in range(len(rows) - 2)]
    labels = spark.createDataFrame(values, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(
        filter_audit.documents_with_labels(docs, labels), filter_audit.failing_ids(docs)
    ).withColumn("filter_order", F.array_join("filter_order", ""))
    got = found.collect()
    parts = {i: f"s{i % 3}" if i % 7 else "" for i in range(len(rows))}
    good = {i for i, quality, _ in values if quality}
    toxic = {i for i, _, flag in values if flag}
    assert len(got) == 4 * 120 * 5
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in got} == expected(
        failures(rows), parts, good, toxic
    )


def test_rows_without_an_id_stay_and_empty_tables_give_nothing(spark):
    docs = frame(spark, ["short"]).limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    run = lambda d: filter_audit.filter_interactions(
        filter_audit.documents_with_labels(d, labels), filter_audit.failing_ids(d)
    )
    assert {(r.kept, r.removed) for r in run(docs).collect()} == {(1, 0)}
    assert run(docs.limit(0)).count() == 0
