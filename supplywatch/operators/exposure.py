"""Vulnerable versions that were installed or kept on offer, and installs that followed a change of publisher."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.search import count_up_to
from supplywatch.functions.timestamps import ts_lit
from supplywatch.functions.versions import plain_version, version_order
from supplywatch.operators.joins import join_per_key
from supplywatch.session import materialize


def lowest_fixes(fixes: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per package and CVE the lowest fixed version known at ``as_of``, with its earliest release time.

    Fixes released later or with a malformed version do not count; a fix without a release time does.
    """
    known = fixes.where(F.col("released_at").isNull() | (F.col("released_at") <= ts_lit(as_of)))
    known = known.withColumn("version", plain_version(F.col("fixed_version"))).where("version is not null")
    known = known.groupBy("package_id", "cve_id", "version").agg(F.min("released_at").alias("released_at"))
    lowest = Window.partitionBy("package_id", "cve_id").orderBy("order")
    ranked = known.withColumn("order", version_order(F.col("version"))).withColumn("_rank", F.row_number().over(lowest))
    return ranked.where("_rank = 1").drop("_rank")


def vulnerable_installs(installs: DataFrame, fixes: DataFrame, cves: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per installed package: exposed and avoidable installs, the CVEs behind them, and the safe version.

    An install is exposed to a CVE if its version is lower than the lowest fixed version, and avoidable
    if such a fix had been released by then. Installs are first counted per version. Going through a
    package's installed and fixed versions from the highest down, the fixes passed so far are those a
    version lacks, and the earliest of their release times is the moment from which installing it was
    avoidable. Only installs of versions with such a moment are read again and compared with it, so no
    row is made per install and CVE. A version without a valid form is never exposed.
    """
    per_version = installs.groupBy("package_id", "version").agg(F.count(F.lit(1)).alias("n"))
    plain = plain_version(F.col("version"))
    scored = lowest_fixes(fixes, as_of).join(cves.select("cve_id", "cvss_score"), "cve_id", "left")
    steps = per_version.withColumn("order", version_order(plain)).unionByName(
        scored.withColumnRenamed("version", "fixed_version"), allowMissingColumns=True
    )
    is_fix = F.col("cve_id").isNotNull()
    package = Window.partitionBy("package_id")
    # a fix counts for lower versions only, so it comes after installs of its own version
    higher = package.orderBy(F.desc("order"), is_fix).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exposes = is_fix & (F.col("order") > F.col("lowest_installed"))
    steps = steps.withColumns(
        {
            "lowest_installed": F.min(F.when(~is_fix, F.col("order"))).over(package),
            "is_exposed": ~is_fix & F.col("order").isNotNull() & (F.count_if(is_fix).over(higher) > 0),
            "avoidable_from": F.min("released_at").over(higher),
        }
    )
    steps = materialize(steps, "version-steps")
    totals = steps.groupBy("package_id").agg(
        F.sum("n").alias("installs"),
        F.coalesce(F.sum(F.when(F.col("order").isNull(), F.col("n"))), F.lit(0)).alias("unknown_installs"),
        F.coalesce(F.sum(F.when(F.col("is_exposed"), F.col("n"))), F.lit(0)).alias("exposed_installs"),
        F.count_if(exposes).alias("exposing_cves"),
        F.max(F.when(exposes, F.col("cvss_score"))).alias("worst_score"),
        F.max_by("fixed_version", F.when(is_fix, F.col("order"))).alias("safe_version"),
    )
    moments = steps.where("is_exposed and avoidable_from is not null").select("package_id", "version", "avoidable_from", "n")
    late = join_per_key(installs.select("package_id", "version", "installed_at"), moments, ["package_id", "version"])
    late = late.where("installed_at >= avoidable_from").groupBy("package_id").agg(F.count(F.lit(1)).alias("avoidable_installs"))
    return totals.where("installs is not null").join(late, "package_id", "left").select(
        "package_id", "installs", "unknown_installs", "exposed_installs",
        F.coalesce("avoidable_installs", F.lit(0).cast("long")).alias("avoidable_installs"),
        "exposing_cves", "worst_score", "safe_version",
    )


def exposure_periods(history: DataFrame, fixes: DataFrame, cves: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per package the unbroken periods in which it offered a vulnerable version although a fix was out.

    A version is exposed to a CVE from the CVE's first fix until a fix appears that is not above it (fixes
    are also released for older lines), so each history version and CVE give at most one period. Periods that
    overlap or touch are then joined. ``exposed_to`` is NULL while the exposure lasts. Fixes with a malformed
    version, without a release time or released after ``as_of`` do not count, and a malformed version is
    never exposed. Only the versions and CVEs of one package ever meet.
    """
    known = fixes.where(F.col("released_at") <= ts_lit(as_of))
    known = known.withColumn("order", version_order(plain_version(F.col("fixed_version")))).where("order is not null")
    per_cve = (
        known.groupBy("package_id", "cve_id")
        .agg(F.min("released_at").alias("first_fix"), F.collect_set(F.struct("released_at", "order")).alias("fixes"))
        .join(cves.select("cve_id", "cvss_score"), "cve_id", "left")
    )
    offered = history.select(
        "package_id", "valid_from", "valid_to", version_order(plain_version(F.col("version"))).alias("offered")
    ).where("offered is not null")
    reached = F.filter("fixes", lambda fix: fix["order"] <= F.col("offered"))
    periods = offered.join(per_cve, "package_id").select(
        "package_id", "cve_id", "cvss_score",
        F.greatest("valid_from", "first_fix").alias("begins"),
        F.least("valid_to", F.array_min(F.transform(reached, lambda fix: fix["released_at"]))).alias("ends"),
    ).where("ends is null or begins < ends")
    earlier = Window.partitionBy("package_id").orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = Window.partitionBy("package_id").orderBy("begins").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_apart = (F.count_if(F.col("ends").isNull()).over(earlier) == 0) & (F.col("begins") > F.max("ends").over(earlier))
    joined = periods.withColumn("is_apart", is_apart).withColumn("number", F.count_if("is_apart").over(up_to_here))
    return joined.groupBy("package_id", "number").agg(
        F.min("begins").alias("exposed_from"),
        F.when(F.count_if(F.col("ends").isNull()) == 0, F.max("ends")).alias("exposed_to"),
        F.count_distinct("cve_id").alias("cves"),
        F.max("cvss_score").alias("worst_score"),
    ).drop("number")


def publisher_changes(history: DataFrame) -> DataFrame:
    """Every version of the package history whose publisher differs from that of the version before.

    NULL equals NULL, and a first version is no change. ``changed_at`` is when the version opened.
    """
    by_time = Window.partitionBy("package_id").orderBy("valid_from")
    before = history.where("package_id is not null").select(
        "package_id", "publisher_id", "is_verified", F.col("valid_from").alias("changed_at"),
        F.lag("publisher_id").over(by_time).alias("old_publisher_id"),
        F.row_number().over(by_time).alias("_number"),
    )
    changed = (F.col("_number") > 1) & ~F.col("publisher_id").eqNullSafe(F.col("old_publisher_id"))
    return before.where(changed).select(
        "package_id", "changed_at", "old_publisher_id", F.col("publisher_id").alias("new_publisher_id"), "is_verified"
    )


def takeover_reach(history: DataFrame, installs: DataFrame) -> DataFrame:
    """Per change of publisher: installs until the package's next change, and the new publisher's other packages.

    Each package has one sorted array of the times it changed hands. An install finds the last of them
    not after itself by binary search, so it counts for one takeover at most, however often the package
    changed hands. Packages with a large share of all installs are joined without gathering them.
    """
    takeovers = materialize(publisher_changes(history), "takeovers")
    times = takeovers.groupBy("package_id").agg(F.array_sort(F.collect_list("changed_at")).alias("times"))
    counts = installs.join(times.select("package_id"), "package_id", "left_semi").groupBy("package_id").agg(F.count(F.lit(1)).alias("n"))
    times = materialize(times.join(counts, "package_id"), "takeover-times")
    followed = join_per_key(installs.select("package_id", "installed_at"), times, ["package_id"])
    followed = followed.withColumn("changed_at", F.get("times", count_up_to(F.col("times"), F.col("installed_at")) - 1))
    followed = followed.where("changed_at is not null").groupBy("package_id", "changed_at").agg(F.count(F.lit(1)).alias("since"))

    current = history.where("is_current and package_id is not null and publisher_id is not null")
    current = current.select("package_id", "publisher_id").distinct()
    held = current.groupBy(F.col("publisher_id").alias("new_publisher_id")).agg(F.count(F.lit(1)).alias("held"))
    still = current.select("package_id", F.col("publisher_id").alias("new_publisher_id"), F.lit(1).alias("itself"))
    return (
        takeovers.join(followed, ["package_id", "changed_at"], "left")
        .join(held, "new_publisher_id", "left")
        .join(still, ["package_id", "new_publisher_id"], "left")
        .select(
            "package_id", "changed_at", "old_publisher_id", "new_publisher_id", "is_verified",
            F.coalesce("since", F.lit(0).cast("long")).alias("installs_since"),
            (F.coalesce("held", F.lit(0).cast("long")) - F.coalesce("itself", F.lit(0))).alias("other_packages"),
        )
    )
