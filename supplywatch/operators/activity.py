"""Code-host activity: security tags on issues and releases, issue ages, issue search and the backlog."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.text import contains_any
from supplywatch.functions.timestamps import date_lit

# Security watch list of the issues table (compared exactly, case-sensitively).
ISSUE_SECURITY_LABELS = ("security", "vulnerability", "cve", "bug", "critical")
# Security watch list of the ingest summary (compared on lower-cased labels).
INGEST_SECURITY_LABELS = ("security", "vulnerability", "cve", "exploit", "malicious")
# Label preset of the issue search for security issues.
SEARCH_SECURITY_PRESET = ("security", "vulnerability", "cve")
# Release-note terms that mark a security release.
RELEASE_SECURITY_TERMS = ("security", "cve", "vulnerability")


def labels_overlap(labels_col: str, watch: Sequence[str], fold_case: bool = False):
    """True on a shared label; false without one; NULL for NULL labels or a NULL element and no match."""
    labels = F.col(labels_col)
    if fold_case:
        labels = F.transform(labels, lambda x: F.lower(x))
        watch = [w.lower() for w in watch]
    return F.arrays_overlap(labels, F.array(*[F.lit(w) for w in watch]))


def tag_security_issues(
    df: DataFrame,
    labels: Sequence[str] = ISSUE_SECURITY_LABELS,
    fold_case: bool = False,
    output: str = "is_security_related",
) -> DataFrame:
    """Add a flag for issues whose labels overlap a security watch list."""
    return df.withColumn(output, labels_overlap("labels", labels, fold_case))


def issue_ages(df: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """``days_to_close`` for issues with a close time, ``days_open`` for open issues (UTC days)."""
    created = F.to_date("created_at")
    return df.withColumn(
        "days_to_close",
        F.when(F.col("closed_at").isNotNull(), F.datediff(F.to_date("closed_at"), created)).cast("int"),
    ).withColumn(
        "days_open",
        F.when(F.col("state") == F.lit("open"), F.datediff(date_lit(as_of), created)).cast("int"),
    )


def tag_security_releases(df: DataFrame, terms: Sequence[str] = RELEASE_SECURITY_TERMS) -> DataFrame:
    """``is_security_release``: the notes mention a security term; NULL notes give NULL."""
    return df.withColumn("is_security_release", contains_any(F.col("release_notes"), terms))


def search_issues(
    issues: DataFrame,
    state: str = "all",
    labels: Sequence[str] = (),
    match: str = "any",
    per_page: int = 100,
    page: int = 1,
) -> DataFrame:
    """Issues by state and labels (exact, case-sensitive), newest update first, one page at a time."""
    rows = issues
    if state != "all":
        rows = rows.where(F.col("state") == F.lit(state))
    if labels:
        wanted = F.array(*[F.lit(x) for x in labels])
        if match == "all":
            cond = F.forall(wanted, lambda x: F.coalesce(F.array_contains(F.col("labels"), x), F.lit(False)))
        elif match == "any":
            cond = F.exists(wanted, lambda x: F.coalesce(F.array_contains(F.col("labels"), x), F.lit(False)))
        else:
            raise ValueError("match must be 'any' or 'all'")
        rows = rows.where(cond)
    per_page = max(1, int(per_page))
    return (
        rows.orderBy(F.col("updated_at").desc_nulls_last(), F.col("issue_id").desc())
        .offset((max(1, int(page)) - 1) * per_page)
        .limit(per_page)
        .select("issue_id", "repo_name", "issue_number", "title", "state", "updated_at", "labels")
    )


def issue_backlog(issues: DataFrame, last_day: str | dt.date | dt.datetime) -> DataFrame:
    """Per repository and day: issues opened and closed, and (security) issues open at the end of the day.

    Days run without gaps from the repository's first issue to ``last_day``. An issue is open from
    ``created_at`` until ``closed_at``; one that closed before it was created closes when it is created.
    Issues without a repository or creation time, and closed ones without a closing time, are left out.

    Openings and closings are summed per repository and day before the running sums, so a window holds
    one row per day with any, however many issues the repository has. The quiet days up to the next such
    day are then filled in with its balance.
    """
    usable = issues.where(
        F.col("repo_name").isNotNull() & F.col("created_at").isNotNull()
        & (~F.col("state").eqNullSafe("closed") | F.col("closed_at").isNotNull())
    )
    security = F.coalesce("is_security_related", F.lit(False)).cast("int").alias("security")
    opened = usable.select("repo_name", F.to_date("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), security)
    ended = usable.where("closed_at is not null")
    closed = ended.select(
        "repo_name", F.to_date(F.greatest("created_at", "closed_at")).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"),
        (-security).alias("security"),
    )
    daily = opened.unionByName(closed).where(F.col("day") <= date_lit(last_day)).groupBy("repo_name", "day")
    daily = daily.agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "security")))
    by_day = Window.partitionBy("repo_name").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily.select(
        "repo_name", F.col("day").alias("busy_day"), "opened", "closed",
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_issues"),
        F.sum("security").over(so_far).alias("open_security_issues"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), date_lit(last_day)).alias("until"),
    )
    filled = balances.withColumn("day", F.explode(F.sequence("busy_day", "until")))
    on_the_day = lambda column: F.when(F.col("day") == F.col("busy_day"), F.col(column)).otherwise(0).alias(column)
    return filled.select("repo_name", "day", on_the_day("opened"), on_the_day("closed"), "open_issues", "open_security_issues")
