"""CVE scoring, relevance tagging, search and the disclosure-to-fix timeline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.text import contains_any
from supplywatch.functions.timestamps import date_lit, days_between, ts_lit
from supplywatch.functions.versions import version_at_least
from supplywatch.session import materialize

# Watched terms in CVE descriptions under the standard profile and the refresh profile.
STANDARD_TERMS = ("agent", "llm", "ai", "code")
REFRESH_TERMS = ("agent", "llm")

CVE_FETCH_COLUMNS = [
    "cve_id", "fetched_at", "entry_index", "description", "status", "published_date", "last_modified",
    "v31_score", "v31_severity", "cvss_v3_vector", "v2_score", "reference_urls",
]

CVE_DETAIL_COLUMNS = [
    "cve_id", "description", "status", "published_date", "last_modified", "cvss_score", "severity",
    "cvss_v3_vector", "reference_urls", "is_relevant", "days_since_published", "_ingested_at",
]


def latest_per_cve(fetches: DataFrame) -> DataFrame:
    """One row per CVE id from its newest fetch (then the greatest entry index).

    All NULL ids form one group. The choice ignores ``last_modified``. Spark
    plans the top-1-per-key window with a partial limit before the shuffle.
    """
    w = Window.partitionBy("cve_id").orderBy(F.col("fetched_at").desc(), F.col("entry_index").desc())
    return (
        fetches.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*CVE_FETCH_COLUMNS)
    )


def severity_from_score(score: Column) -> Column:
    """Severity band of a score; edges belong to the higher band; 0 and NULL are UNKNOWN."""
    return (
        F.when(score >= 9.0, F.lit("CRITICAL"))
        .when(score >= 7.0, F.lit("HIGH"))
        .when(score >= 4.0, F.lit("MEDIUM"))
        .when(score > 0, F.lit("LOW"))
        .otherwise(F.lit("UNKNOWN"))
    )


def rate_cves(df: DataFrame) -> DataFrame:
    """Standard profile: ``cvss_score`` = v3.1 else v2; ``severity`` = the v3.1 label, else banded."""
    score = F.coalesce(F.col("v31_score"), F.col("v2_score"))
    return df.withColumn("cvss_score", score).withColumn(
        "severity", F.coalesce(F.col("v31_severity"), severity_from_score(F.col("cvss_score")))
    )


def tag_cves(df: DataFrame, as_of: str | dt.datetime, terms: Sequence[str] = STANDARD_TERMS) -> DataFrame:
    """``is_relevant`` (description mentions a watched term) and ``days_since_published``."""
    return df.withColumn("is_relevant", contains_any(F.col("description"), terms)).withColumn(
        "days_since_published", days_between(F.col("published_date"), date_lit(as_of)).cast("int")
    )


def cve_details(fetches: DataFrame, as_of: str | dt.datetime, terms: Sequence[str] = STANDARD_TERMS) -> DataFrame:
    """The CVE details table: newest appearance per CVE, scored, rated and tagged."""
    latest = latest_per_cve(fetches)
    return tag_cves(rate_cves(latest), as_of, terms).withColumn("_ingested_at", ts_lit(as_of)).select(*CVE_DETAIL_COLUMNS)


REFRESH_CVE_COLUMNS = [
    "cve_id", "description", "status", "published_date", "last_modified", "cvss_score", "severity",
    "cvss_v3_vector", "is_relevant", "_ingested_at",
]


def distinct_cves_refresh(fetches: DataFrame, terms: Sequence[str] = REFRESH_TERMS) -> DataFrame:
    """Refresh profile: v3.1 only, non-NULL ids, one row per distinct appearance including its fetch time."""
    return (
        fetches.where(F.col("cve_id").isNotNull())
        .select(
            "cve_id", "description", "status", "published_date", "last_modified",
            F.col("v31_score").alias("cvss_score"),
            F.col("v31_severity").alias("severity"),
            "cvss_v3_vector",
            contains_any(F.col("description"), terms).alias("is_relevant"),
            F.col("fetched_at").alias("_ingested_at"),
        )
        .distinct()
    )


MAX_SEARCH_LIMIT = 2000


def search_cves(
    cves: DataFrame,
    keywords: Sequence[str] = (),
    cve_id: str | None = None,
    severity: str | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """The feed's search as a table query, ordered by publication then id, one page at a time.

    Any keyword matches case-insensitively as a substring; dates are inclusive
    UTC days of publication; the limit is capped at 2000.
    """
    rows = cves.where(F.col("cve_id").isNotNull())
    if keywords:
        rows = rows.where(contains_any(F.col("description"), keywords))
    if cve_id is not None:
        rows = rows.where(F.col("cve_id") == F.lit(cve_id))
    if severity is not None:
        rows = rows.where(F.col("severity") == F.lit(severity))
    day = F.to_date("published_date")
    if start is not None:
        rows = rows.where(day >= date_lit(start))
    if end is not None:
        rows = rows.where(day <= date_lit(end))
    limit = max(0, min(int(limit), MAX_SEARCH_LIMIT))
    return (
        rows.orderBy(F.col("published_date").asc_nulls_last(), F.col("cve_id").asc())
        .offset(int(offset))
        .limit(limit)
        .select("cve_id", "published_date", "severity", "cvss_score", "description")
    )


TIMELINE_COLUMNS = [
    "cve_id", "disclosed_date", "severity", "patch_released_date", "days_to_patch",
    "adoption_rate_7d", "adoption_rate_30d", "status",
]


def vulnerability_timeline(
    cves: DataFrame, fixes: DataFrame, installs: DataFrame, as_of: str | dt.datetime, salt_buckets: int | None = None
) -> DataFrame:
    """Each CVE from disclosure to its first fix release, and how fast installs moved to the fix.

    The patch is the earliest released fix not after ``as_of`` (ties: smallest
    package, then version). Adoption is the share of the fixed package's
    installs in the 7 and 30 days from the release whose version is at least
    the fixed version, as a percentage rounded half up to 2 decimals.

    CVEs fixed by the same release share one count, so an install is joined
    once per release of its package, not once per CVE. One package can hold a
    large share of the installs: those with more than one shuffle partition's
    share of all installs of fixed packages are hot, at most one per
    partition. Only their installs are spread over ``salt_buckets`` buckets
    (default: the shuffle partition count) by install id, and only their
    releases are repeated per bucket; every other package keeps bucket 0. The
    sums per release then combine map-side.
    """
    cutoff = ts_lit(as_of)
    fix_rows = fixes.where(F.col("released_at").isNotNull() & (F.col("released_at") <= cutoff)).select(
        "cve_id", "package_id", "fixed_version", "released_at"
    )
    w = Window.partitionBy("cve_id").orderBy(
        F.col("released_at").asc(), F.col("package_id").asc(), F.col("fixed_version").asc()
    )
    patches = fix_rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")

    release = ["package_id", "fixed_version", "released_at"]
    releases = patches.select(*release).distinct()

    spark = installs.sparkSession
    buckets = salt_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = installs.groupBy("package_id").agg(F.count(F.lit(1)).alias("_n"))
    per_package = materialize(counts.join(releases, "package_id", "left_semi"), "installs-per-package")
    total = per_package.agg(F.sum("_n").alias("_total")).first()["_total"] or 0
    hot = per_package.where(F.col("_n") > F.lit(total / max(buckets, 1))).select("package_id", F.lit(True).alias("_hot"))
    # at most `buckets` packages can each exceed 1/buckets of these installs: a bounded broadcast
    hot = F.broadcast(hot)
    salted_releases = releases.join(hot, "package_id", "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    salted_installs = installs.join(hot, "package_id", "left").select(
        "package_id", "version", "installed_at",
        F.when(F.col("_hot"), F.pmod(F.xxhash64("install_id"), F.lit(buckets))).otherwise(F.lit(0)).cast("int").alias("_salt"),
    )
    p_rel = F.col("p.released_at")
    in7 = F.col("i.installed_at") < p_rel + F.expr("INTERVAL 7 DAYS")
    in30 = F.col("i.installed_at") < p_rel + F.expr("INTERVAL 30 DAYS")
    upgraded = version_at_least(F.col("i.version"), F.col("p.fixed_version"))
    adoption = (
        salted_releases.alias("p")
        .join(
            salted_installs.alias("i"),
            (F.col("i.package_id") == F.col("p.package_id"))
            & (F.col("i._salt") == F.col("p._salt"))
            & (F.col("i.installed_at") >= p_rel)
            & in30,
        )
        .groupBy(*[F.col(f"p.{c}").alias(f"_{c}") for c in release])
        .agg(
            F.count_if(in7).alias("n7"),
            F.count_if(in7 & upgraded).alias("u7"),
            F.count(F.lit(1)).alias("n30"),
            F.count_if(upgraded).alias("u30"),
        )
    )

    def rate(u: str, n: str) -> Column:
        # round half up of 100*u/n to 2 decimals, in exact integer arithmetic
        hundredths = F.expr(f"({u} * 20000 + {n}) div (2 * {n})")
        return F.when(F.col(n) > 0, (hundredths.cast("decimal(12,0)") / F.lit(100)).cast("decimal(5,2)"))

    base = cves.where(F.col("cve_id").isNotNull()).select("cve_id", "published_date", "severity")
    same_release = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in release]
    out = base.join(patches, "cve_id", "left").join(adoption, same_release, "left")
    disclosed = F.to_date("published_date")
    patched = F.to_date("released_at")
    return out.select(
        "cve_id",
        disclosed.alias("disclosed_date"),
        "severity",
        patched.alias("patch_released_date"),
        F.datediff(patched, disclosed).cast("int").alias("days_to_patch"),
        rate("u7", "n7").alias("adoption_rate_7d"),
        rate("u30", "n30").alias("adoption_rate_30d"),
        F.when(F.col("released_at").isNotNull(), F.lit("PATCHED")).otherwise(F.lit("OPEN")).alias("status"),
    )


def cve_revisions(fetches: DataFrame) -> DataFrame:
    """Every change of a CVE's score, severity or status from one feed fetch to the next that lists it.

    Of several appearances in one fetch the one with the greatest entry index counts. NULL equals NULL.
    A value that changes and changes back gives two rows; the first appearance gives none. Both steps
    use one ordering per CVE, so the fetches are shuffled once.
    """
    in_order = Window.partitionBy("cve_id").orderBy("fetched_at", "entry_index")
    rated = rate_cves(fetches.where(F.col("cve_id").isNotNull()))
    values = F.struct(F.col("cvss_score").alias("score"), "severity", "status")
    last = rated.select("cve_id", "fetched_at", "entry_index", values.alias("new"), F.lead("fetched_at").over(in_order).alias("_next"))
    last = last.where(~F.col("fetched_at").eqNullSafe(F.col("_next")))
    compared = last.withColumn("old", F.lag("new").over(in_order)).where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
    pairs = [F.col(f"{side}.{field}").alias(f"{side}_{field}") for field in ("score", "severity", "status") for side in ("old", "new")]
    return compared.select("cve_id", F.col("fetched_at").alias("revised_at"), *pairs)


#: A CVE id in free text: any case, the longest run of digits at its end, no letter or digit right before it.
CVE_MENTION = r"(?<![A-Za-z0-9])[Cc][Vv][Ee]-[0-9]{4}-[0-9]{4,}"


def cve_mentions(items: DataFrame, cves: DataFrame) -> DataFrame:
    """Every CVE that an item's ``text`` names, matched with the CVE table.

    ``items`` has ``item_type``, ``item_id``, ``created_at`` and ``text``. A CVE counts once per item, however
    often and in whatever case it is named. ``lead_days`` is positive if the item is older than the
    disclosure. CVEs that the table does not have keep their row. Only ids and times are shuffled, not texts.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(CVE_MENTION), F.lit(0)), F.upper))
    mentions = items.select(
        "item_type", "item_id", F.col("created_at").alias("mentioned_at"), F.explode_outer(named).alias("cve_id")
    ).where("cve_id is not null")
    feed = cves.select(F.col("cve_id").alias("feed_id"), "severity", F.col("published_date").alias("disclosed_at"))
    return mentions.join(feed, F.col("cve_id") == F.col("feed_id"), "left").select(
        "cve_id", "item_type", "item_id", "mentioned_at", F.col("feed_id").isNotNull().alias("in_feed"), "severity",
        "disclosed_at", F.datediff("disclosed_at", "mentioned_at").alias("lead_days"),
    )
