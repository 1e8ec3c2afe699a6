"""Package risk rules, download rates, fingerprints, popularity and look-alike names.

Rules are data: a profile is an ordered list of (flag, condition) pairs, so
the three rule sets in use share one implementation. Flags appear in profile
order; a condition that evaluates to NULL raises no flag.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.text import alternation, contains_any, matches
from supplywatch.functions.timestamps import date_lit, days_between, ts_lit
from supplywatch.session import materialize

# Terms that suggest a package handles crypto wallets or keys.
CRYPTO_TERMS = ("crypto", "wallet", "bitcoin", "ethereum", "seed", "mnemonic")
# Terms that suggest a placeholder or unfinished description.
PLACEHOLDER_TERMS = ("test", "example", "placeholder", "todo", "lorem ipsum")


@dataclass(frozen=True)
class PackageColumns:
    """Column names the rules read; the defaults are the packages table's."""

    name: str = "name"
    description: str = "description"
    downloads: str = "downloads"
    created_at: str = "created_at"
    is_verified: str = "is_verified"
    source_flag: str = "source_flagged_suspicious"


Condition = Callable[[PackageColumns, Column], Column]


@dataclass(frozen=True)
class RuleProfile:
    """An ordered rule set; ``marks_suspicious`` adds ``is_suspicious``."""

    name: str
    rules: tuple[tuple[str, Condition], ...]
    marks_suspicious: bool = True


def _col(name: str) -> Column:
    return F.col(name)


def _age(c: PackageColumns, as_of_date: Column) -> Column:
    return days_between(_col(c.created_at), as_of_date)


def _crypto(name_only_extra: Sequence[str], shared_extra: Sequence[str]) -> Condition:
    def cond(c: PackageColumns, as_of_date: Column) -> Column:
        terms = list(CRYPTO_TERMS) + list(shared_extra)
        hit = contains_any(_col(c.name), terms) | contains_any(_col(c.description), terms)
        if name_only_extra:
            hit = hit | contains_any(_col(c.name), name_only_extra)
        return hit

    return cond


def _short_description(limit: int) -> Condition:
    return lambda c, d: F.length(F.coalesce(_col(c.description), F.lit(""))) < limit


def _unverified_high_downloads(c: PackageColumns, d: Column) -> Column:
    return (_col(c.is_verified) == F.lit(False)) & (_col(c.downloads) > 3000)


def _new_with_high_downloads(c: PackageColumns, d: Column) -> Column:
    return (_col(c.downloads) > 500) & (_age(c, d) < 14)


def _source_flagged(c: PackageColumns, d: Column) -> Column:
    return _col(c.source_flag) == F.lit(True)


def _crypto_pattern(c: PackageColumns, d: Column) -> Column:
    pattern = alternation(CRYPTO_TERMS) + r"|private.?key"
    return matches(_col(c.name), pattern) | matches(_col(c.description), pattern)


def _suspicious_description(c: PackageColumns, d: Column) -> Column:
    desc = _col(c.description)
    return matches(desc, alternation(PLACEHOLDER_TERMS)) | (F.length(desc) < 20)


def _rapid_downloads(c: PackageColumns, d: Column) -> Column:
    return (_col(c.downloads) > 1000) & (_age(c, d) < 7)


STANDARD = RuleProfile(
    "standard",
    (
        ("CRYPTO_KEYWORDS", _crypto(name_only_extra=("eth",), shared_extra=("private",))),
        ("SHORT_DESCRIPTION", _short_description(30)),
        ("UNVERIFIED_HIGH_DOWNLOADS", _unverified_high_downloads),
        ("NEW_WITH_HIGH_DOWNLOADS", _new_with_high_downloads),
        ("SOURCE_FLAGGED", _source_flagged),
    ),
)

REFRESH = RuleProfile(
    "refresh",
    (
        ("CRYPTO_KEYWORDS", _crypto(name_only_extra=(), shared_extra=("private",))),
        ("SHORT_DESCRIPTION", _short_description(30)),
        ("UNVERIFIED_HIGH_DOWNLOADS", _unverified_high_downloads),
        ("SOURCE_FLAGGED", _source_flagged),
    ),
)

PATTERNS = RuleProfile(
    "patterns",
    (
        ("CRYPTO_KEYWORDS", _crypto_pattern),
        ("SUSPICIOUS_DESCRIPTION", _suspicious_description),
        ("RAPID_DOWNLOADS", _rapid_downloads),
    ),
    marks_suspicious=False,
)


def flag_packages(
    df: DataFrame,
    as_of: str | dt.datetime,
    profile: RuleProfile = STANDARD,
    columns: PackageColumns = PackageColumns(),
) -> DataFrame:
    """Add ``risk_flags`` (in rule order), ``risk_score`` (flag count) and ``is_suspicious``."""
    as_of_date = date_lit(as_of)
    flags = F.array_compact(
        F.array(*[F.when(F.coalesce(cond(columns, as_of_date), F.lit(False)), F.lit(flag)) for flag, cond in profile.rules])
    )
    out = df.withColumn("risk_flags", flags).withColumn("risk_score", F.size("risk_flags").cast("int"))
    if profile.marks_suspicious:
        out = out.withColumn("is_suspicious", F.col("risk_score") > 0)
    return out


def download_rate(df: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Add ``days_since_creation`` and ``downloads_per_day``.

    The rate is downloads over age when the age is positive, else the
    downloads themselves.
    """
    age = days_between(F.col("created_at"), date_lit(as_of)).cast("int")
    return df.withColumn("days_since_creation", age).withColumn(
        "downloads_per_day",
        F.when(F.col("days_since_creation") > 0, F.col("downloads") / F.col("days_since_creation")).otherwise(
            F.col("downloads").cast("double")
        ),
    )


TRACKED_FIELDS = ("description", "publisher_id", "is_verified", "version")


def record_hash(df: DataFrame) -> DataFrame:
    """Add ``record_hash``: MD5 over the tracked fields joined by ``||``.

    NULL text counts as empty; a NULL verified flag is left out together with
    its separator (``concat_ws`` skips NULL arguments).
    """
    verified = F.when(F.col("is_verified").isNotNull(), F.col("is_verified").cast("string"))
    text = F.concat_ws(
        "||",
        F.coalesce(F.col("description"), F.lit("")),
        F.coalesce(F.col("publisher_id"), F.lit("")),
        verified,
        F.coalesce(F.col("version"), F.lit("")),
    )
    return df.withColumn("record_hash", F.md5(text))


RISK_SCORE_COLUMNS = [
    "package_id", "name", "description", "publisher_name", "is_verified", "downloads", "stars",
    "risk_flags", "risk_score", "is_suspicious", "created_at", "updated_at", "days_since_creation",
    "downloads_per_day", "has_history_changes", "scored_at",
]


def package_risk_scores(packages: DataFrame, history: DataFrame | None, as_of: str | dt.datetime) -> DataFrame:
    """Score every package row with its download rate and whether its tracked fields ever changed.

    ``has_history_changes`` is true when the package has more than one history
    version; without a history it is false. Versions are counted per package
    before the join, so the join sees one small row per package.
    """
    scored = download_rate(packages, as_of)
    if history is None:
        changed = scored.withColumn("has_history_changes", F.lit(False))
    else:
        versions = history.groupBy("package_id").agg(F.count(F.lit(1)).alias("_versions"))
        changed = scored.join(versions, "package_id", "left").withColumn(
            "has_history_changes", F.coalesce(F.col("_versions") > 1, F.lit(False))
        )
    return changed.withColumn("scored_at", ts_lit(as_of)).select(*RISK_SCORE_COLUMNS)


REVIEW_QUEUE_COLUMNS = [
    "package_id", "name", "description", "publisher_name", "is_verified", "downloads", "risk_score",
    "risk_flags", "days_since_creation", "downloads_per_day", "created_at", "review_status",
    "reviewer_notes", "flagged_at",
]


def review_queue(scores: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Every suspicious package, pending manual review. Readers sort by score, then downloads."""
    return (
        scores.where(F.col("is_suspicious") == F.lit(True))
        .withColumn("review_status", F.lit("PENDING"))
        .withColumn("reviewer_notes", F.lit(None).cast("string"))
        .withColumn("flagged_at", ts_lit(as_of))
        .select(*REVIEW_QUEUE_COLUMNS)
    )


DECISION_COLUMNS = ["review_status", "reviewer_notes", "flagged_at"]


def review_decisions(queue: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One entry per package: what ``queue`` says about it, else what ``earlier`` entries said.

    Packages that left the queue keep their entry that way. If a package is listed several times and its
    rows differ, one that is no longer pending decides.
    """
    decided = F.struct((F.col("review_status") != "PENDING").alias("decided"), *DECISION_COLUMNS)
    listed = queue.where("package_id is not null").groupBy("package_id").agg(F.max(decided).alias("entry"))
    entries = listed.select("package_id", *(F.col(f"entry.{c}").alias(c) for c in DECISION_COLUMNS))
    if earlier is None:
        return entries
    return entries.unionByName(earlier.join(entries.select("package_id"), "package_id", "left_anti"))


def with_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """A newly built queue with status, notes and flag time of every package that has an entry."""
    entries = decisions.select("package_id", F.struct(*DECISION_COLUMNS).alias("_entry"))
    joined = queue.join(entries, "package_id", "left")
    kept = {c: F.when(F.col("_entry").isNotNull(), F.col(f"_entry.{c}")).otherwise(F.col(c)) for c in DECISION_COLUMNS}
    return joined.withColumns(kept).select(*queue.columns)


def nearest_rank_percentile(df: DataFrame, column: str, q: float, min_accuracy: int = 10000) -> int | None:
    """Exact nearest-rank percentile: the smallest value with at least ``q`` of values at or below it.

    An approximate percentile sketch first brackets the answer; only the
    distinct values inside the bracket are then ranked exactly. With ``n``
    values the sketch accuracy is ``max(min_accuracy, sqrt(n))``, so both the
    sketch and the bracket hold on the order of ``sqrt(n)`` values and no
    task ever holds the whole column. The bracket is three times as wide as the
    sketch's error bound; should it miss all the same, it grows step by step
    until it holds the answer, so the result is always exact. The column is
    written once (a single numeric column) and every pass reads that copy.
    """
    if not 0 <= q <= 1:
        raise ValueError("q must be between 0 and 1")
    values = materialize(df.where(F.col(column).isNotNull()).select(F.col(column).alias("v")), "percentile_values")
    n = values.count()
    if not n:
        return None
    accuracy = max(min_accuracy, math.isqrt(n))
    # k = ceil(q * n) without floating-point error for decimal q such as 0.9.
    k = max(1, int(-(-Fraction(str(q)) * n // 1)))
    margin = 3.0 / accuracy
    while True:
        # at 0 and 1 the sketch gives the smallest and greatest value, so the widest bracket holds every value
        ends = [max(0.0, q - margin), min(1.0, q + margin)]
        lo, hi = values.agg(F.percentile_approx("v", ends, accuracy).alias("ends")).first()["ends"]
        below = values.where(F.col("v") < lo).count()
        bracket = values.where(F.col("v").between(lo, hi)).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
        w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hit = (
            bracket.withColumn("cum", F.sum("c").over(w) + F.lit(below))
            .where(F.col("cum") >= k)
            .agg(F.min("v").alias("v"))
            .first()["v"]
        )
        if below < k and hit is not None:
            return hit
        margin *= 8


POPULARITY_COLUMNS = ["package_id", "name", "publisher_id", "downloads", "threshold"]


def unverified_popular(packages: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Unverified packages at or above the exact nearest-rank download percentile."""
    threshold = nearest_rank_percentile(packages, "downloads", quantile)
    return _unverified_at_least(packages, threshold)


def unverified_popular_approx(packages: DataFrame, quantile: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """As :func:`unverified_popular` with a one-pass approximate percentile.

    The sketch's rank error is at most ``1/accuracy`` of the rows, well inside
    a 1% tolerance, and the threshold is a value that occurs in the data.
    """
    threshold = packages.agg(F.percentile_approx("downloads", quantile, accuracy).alias("t")).first()["t"]
    return _unverified_at_least(packages, threshold)


def _unverified_at_least(packages: DataFrame, threshold: int | None) -> DataFrame:
    t = F.lit(threshold).cast("bigint")
    return (
        packages.where((F.col("is_verified") == F.lit(False)) & (F.col("downloads") >= t))
        .withColumn("threshold", t)
        .select(*POPULARITY_COLUMNS)
    )


def typosquats(packages: DataFrame, top_n: int = 50, max_distance: int = 2) -> DataFrame:
    """Names within ``max_distance`` edits (but not equal) of one of the ``top_n`` most downloaded names.

    Popular names are ranked by their greatest downloads, then by name. Two
    names can only be that close if their lengths differ by at most
    ``max_distance``, so each popular name is expanded to the lengths it can
    match and joined on length: an equi-join against a side of at most
    ``top_n * (2 * max_distance + 1)`` rows instead of comparing all pairs.
    The distinct names are written once and read by both steps.
    """
    names = materialize(
        packages.where(F.col("name").isNotNull()).groupBy("name").agg(F.max("downloads").alias("_top")), "package_names"
    )
    popular = names.orderBy(F.col("_top").desc_nulls_last(), F.col("name").asc()).limit(top_n)
    offsets = F.array(*[F.lit(i) for i in range(-max_distance, max_distance + 1)])
    popular_by_length = popular.select(
        F.col("name").alias("popular_name"),
        F.explode(F.transform(offsets, lambda o: F.length("name") + o)).alias("_len"),
    )
    candidates = names.select(F.col("name").alias("candidate_name"), F.length("name").alias("_len"))
    pairs = candidates.join(F.broadcast(popular_by_length), "_len").where(
        F.col("popular_name") != F.col("candidate_name")
    )
    distance = F.levenshtein("popular_name", "candidate_name", max_distance)
    return (
        pairs.withColumn("distance", distance)
        .where(F.col("distance").between(1, max_distance))
        .select("popular_name", "candidate_name", F.col("distance").cast("int"))
    )
