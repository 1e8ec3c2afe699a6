"""Who belongs together: connected components of links, and networks of package publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplywatch.operators.joins import join_per_key
from supplywatch.session import materialize


def _with_smallest(pairs: DataFrame, key: list[str], value: str, total: int | None = None) -> DataFrame:
    """``pairs`` with ``smallest``, the smallest ``value`` of the key; hot keys are not gathered in one task."""
    least = pairs.groupBy(*key).agg(F.min(value).alias("smallest"), F.count(F.lit(1)).alias("n"))
    return join_per_key(pairs, least, key, total=total).drop("n")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link to another.

    Each round points the larger neighbours of every node at the smallest node of its neighbourhood,
    and then every node with its smaller neighbours at the smallest of those. All links end up as stars
    around the smallest node of their component, after a number of rounds that grows with the logarithm
    of the longest chain. A node with very many links is split like any other hot key.

    Links with a null end and links from a node to itself count for nothing. Every round is written to
    the checkpoint folder, which cuts the lineage; only a count and two sums come to the driver, to see
    whether the round changed anything.
    """

    def from_larger_to_smaller(rows: DataFrame) -> DataFrame:
        return rows.where("high > low").distinct()

    links = from_larger_to_smaller(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    links, before = materialize(links, "links"), None
    while True:
        checks = (F.sum(F.hash("high", "low")), F.sum(F.xxhash64("high", "low") % 1_000_003))
        state = links.agg(F.count(F.lit(1)).alias("n"), *checks).first()
        if state == before or not state["n"]:
            break
        before, total = state, 2 * state["n"]
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        larger = _with_smallest(both, ["node"], "other", total).where("other > node")
        larger = larger.select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
        larger = materialize(from_larger_to_smaller(larger), "larger-links")
        smaller = _with_smallest(larger, ["high"], "low", total).select(
            F.explode(F.array("high", "low")).alias("high"), F.col("smallest").alias("low")
        )
        links = materialize(from_larger_to_smaller(smaller), "links")
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)


def publisher_networks(packages: DataFrame) -> DataFrame:
    """Publishers connected through packages that both have listed or repositories that both claim.

    ``packages`` are registry records of any number of snapshots. Two publishers are linked if one
    ``package_id`` or one ``repository_url`` appears with both; null and empty values link nobody, and
    text compares exactly. Returns for every publisher its ``network_id`` (the smallest publisher id it
    is linked to over any number of steps, itself included), how many publishers the network has, and how
    many distinct packages appeared with any of them.

    Instead of linking all pairs of publishers that share a value, each is linked to the smallest of them.
    """
    listed = packages.where("publisher_id is not null").select("publisher_id", "package_id", "repository_url").distinct()
    listed = materialize(listed, "publisher-listings")
    shared = [
        listed.where(F.col(column) != "").select(F.lit(column).alias("kind"), F.col(column).alias("value"), "publisher_id")
        for column in ("package_id", "repository_url")
    ]
    claims = materialize(shared[0].unionByName(shared[1]).distinct(), "publisher-claims")
    linked = _with_smallest(claims, ["kind", "value"], "publisher_id")
    members = materialize(connected_components(linked, "publisher_id", "smallest"), "publisher-networks")

    publishers = listed.select("publisher_id").distinct().join(members, F.col("publisher_id") == F.col("node"), "left")
    publishers = publishers.select("publisher_id", F.coalesce("component", "publisher_id").alias("network_id"))
    publishers = materialize(publishers, "publishers")
    # all publishers of a package are in one network, so one of them stands for it; an empty id links
    # nobody and may appear in several networks, but counts once in each
    holders = (
        listed.where("package_id is not null")
        .groupBy("package_id", F.when(F.col("package_id") == "", F.col("publisher_id")).alias("_empty_of"))
        .agg(F.min("publisher_id").alias("publisher_id"))
        .join(publishers, "publisher_id")
    )
    held = holders.groupBy("network_id").agg(
        (F.count_if(F.col("package_id") != "") + F.max((F.col("package_id") == "").cast("long"))).alias("network_packages")
    )
    sizes = publishers.groupBy("network_id").agg(F.count(F.lit(1)).alias("network_publishers"))
    networks = materialize(sizes.join(held, "network_id", "left"), "networks")
    return join_per_key(publishers, networks, ["network_id"], count="network_publishers").select(
        "publisher_id", "network_id", "network_publishers", F.coalesce("network_packages", F.lit(0).cast("long")).alias("network_packages")
    )
