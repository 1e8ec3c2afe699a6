"""What each filter of a corpus removes, what others would have removed anyway, and what that costs.

Every filter stores the ids that fail it, and nothing else. Which documents survive a sequence of
filters does not depend on their order, so five filters have only 32 sets of survivors behind all
of their 120 orders. Each set is the table of documents without the ids of its filters, found by
left-anti joins; what fails a filter at all is found by a left-semi join. The joins share the same
few tables of ids, which Spark deals (or broadcasts, if they are small) once each.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.llm.grams import words
from supplywatch.session import materialize

LOSSES = ("good", "toxic")


def _key(names: Column) -> Column:
    """One text for a set of filter names."""
    return F.array_join(F.array_sort(names), ",")


def filter_interactions(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Counts for every step of every order in which the filters can be applied, per ``part``.

    ``docs`` has ``doc_id``, ``part`` and two booleans ``good`` and ``toxic``; ``failing`` has, for
    each filter, the ``doc_id`` of every document that fails it. Returns ``part``, ``filter_order``
    (filter names), ``step`` (from 1), and for the filter of that step: ``kept`` after it, ``removed``
    by it, ``redundant`` (failing it, but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (labelled so among the removed), and ``shapley`` (removed by the
    filter, summed over all orders). With n filters there are n! orders and 2^n sets, so this is meant
    for up to six.

    Rows with one id stand or fall together, each counted. Rows without an id are in no filter's
    table and always kept. A null label is none. An empty table gives an empty result.
    """
    names = sorted(failing)
    docs = docs.select("doc_id", "part", *LOSSES)
    survivors: dict[tuple[str, ...], DataFrame] = {(): docs}
    for size in range(1, len(names) + 1):
        for chosen in combinations(names, size):
            survivors[chosen] = survivors[chosen[:-1]].join(failing[chosen[-1]], "doc_id", "left_anti")
    counted = [rows.withColumn("group", F.lit(",".join(chosen))) for chosen, rows in survivors.items()]
    counted += [docs.join(failing[f], "doc_id", "left_semi").withColumn("group", F.lit(f"failing {f}")) for f in names]
    everything = counted[0]
    for rows in counted[1:]:
        everything = everything.unionByName(rows)
    counts = everything.groupBy("part", "group").agg(F.count("*").alias("n"), *(F.count_if(c).alias(c) for c in LOSSES))
    entries = F.map_from_entries(F.collect_list(F.struct("group", F.struct("n", *LOSSES))))
    per_part = counts.groupBy("part").agg(entries.alias("counts"))

    def count(group: Column, what: str = "n") -> Column:
        return F.coalesce(F.try_element_at("counts", group)[what], F.lit(0).cast("long"))

    def over_all_orders(name: str) -> Column:
        others = [n for n in names if n != name]
        total = F.lit(0).cast("long")
        for size in range(len(names)):
            orders = factorial(size) * factorial(len(names) - 1 - size)
            for earlier in combinations(others, size):
                removed = count(F.lit(",".join(earlier))) - count(F.lit(",".join(sorted((*earlier, name)))))
                total = total + removed * orders
        return total

    orders = F.array(*(F.array(*map(F.lit, order)) for order in permutations(names)))
    steps = (
        per_part.withColumn("shapley_of", F.create_map(*(c for n in names for c in (F.lit(n), over_all_orders(n)))))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("name", F.element_at("filter_order", F.col("step")))
        .withColumn("before", _key(F.slice("filter_order", F.lit(1), F.col("step") - 1)))
        .withColumn("after", _key(F.slice("filter_order", F.lit(1), F.col("step"))))
    )
    before, after, name = F.col("before"), F.col("after"), F.col("name")
    removed = count(before) - count(after)
    others = _key(F.array_remove(F.array(*map(F.lit, names)), name))
    return steps.select(
        "part", "filter_order", "step",
        count(after).alias("kept"),
        removed.alias("removed"),
        (count(F.concat(F.lit("failing "), name)) - removed).alias("redundant"),
        (count(others) - count(F.lit(",".join(names)))).alias("unique_fails"),
        *((count(before, loss) - count(after, loss)).alias(f"{loss}_lost") for loss in LOSSES),
        F.element_at("shapley_of", name).alias("shapley"),
    )


def failing_ids(docs: DataFrame) -> dict[str, DataFrame]:
    """The stored id table of each of five filters over whole texts (a null text reads as empty).

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2 % capitals A-Z.
    D: has one of ``#$%&*|``. E: the same text as a document with a smaller id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens, n_words = words(text), F.size(words(text))
    conditions = {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(tokens)) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    measured = docs.where("doc_id is not null").select(
        "doc_id", F.sha2(text.cast("binary"), 256).alias("digest"), *(c.alias(name) for name, c in conditions.items())
    )
    measured = materialize(measured, "measured-documents")
    tables = {name: measured.where(name).select("doc_id") for name in conditions}
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    tables["E"] = measured.select("doc_id").join(first, "doc_id", "left_anti")
    return {name: materialize(ids.distinct(), f"failing-{name}") for name, ids in tables.items()}


def documents_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source; empty if null) and whether a document is labelled good or toxic."""
    flags = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part")).join(flags, "doc_id", "left")


def source_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters of ``documents`` interact, for each source and every order of the filters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labelled = materialize(documents_with_labels(docs, labels), "labelled-documents")
    found = filter_interactions(labelled, failing_ids(docs))
    return found.withColumn("filter_order", F.array_join("filter_order", ""))
