"""Risk rules, CVE ratings, security tags and health scores at their thresholds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplywatch.operators import activity, cves, metrics, packages

AS_OF = "2025-06-01T06:00:00+00:00"
PKG_SCHEMA = (
    "package_id string, name string, description string, is_verified boolean, downloads bigint, "
    "created_at timestamp, source_flagged_suspicious boolean"
)


def _days_ago(n: int) -> dt.datetime:
    return dt.datetime(2025, 6, 1, 3) - dt.timedelta(days=n)


def _flags(spark, rows, profile):
    df = spark.createDataFrame(rows, PKG_SCHEMA)
    return {r.package_id: r.risk_flags for r in packages.flag_packages(df, AS_OF, profile).collect()}


def test_standard_thresholds(spark):
    long_desc = "x" * 40
    rows = [
        ("d29", "plain", "y" * 29, True, 1, _days_ago(100), False),
        ("d30", "plain", "y" * 30, True, 1, _days_ago(100), False),
        ("u3001", "plain", long_desc, False, 3001, _days_ago(100), False),
        ("u3000", "plain", long_desc, False, 3000, _days_ago(100), False),
        ("age13", "plain", long_desc, True, 501, _days_ago(13), False),
        ("age14", "plain", long_desc, True, 501, _days_ago(14), False),
        ("method", "method-kit", long_desc, True, 1, _days_ago(100), False),
        ("private", "private-notes", long_desc, True, 1, _days_ago(100), False),
        ("nulldesc", "plain", None, None, None, None, None),
        ("flagged", "plain", long_desc, True, 1, _days_ago(100), True),
        ("future", "plain", long_desc, True, 600, _days_ago(-3), False),
    ]
    got = _flags(spark, rows, packages.STANDARD)
    assert got["d29"] == ["SHORT_DESCRIPTION"] and got["d30"] == []
    assert got["u3001"] == ["UNVERIFIED_HIGH_DOWNLOADS"] and got["u3000"] == []
    assert got["age13"] == ["NEW_WITH_HIGH_DOWNLOADS"] and got["age14"] == []
    assert got["method"] == ["CRYPTO_KEYWORDS"] and got["private"] == ["CRYPTO_KEYWORDS"]
    assert got["nulldesc"] == ["SHORT_DESCRIPTION"]
    assert got["flagged"] == ["SOURCE_FLAGGED"]
    assert got["future"] == ["NEW_WITH_HIGH_DOWNLOADS"]


def test_profiles_differ_on_eth_and_private(spark):
    long_desc = "x" * 40
    rows = [
        ("method", "method-kit", long_desc, True, 1, _days_ago(100), False),
        ("private", "private-notes", long_desc, True, 1, _days_ago(100), False),
        ("nulldesc", "plain", None, True, 1, _days_ago(100), False),
    ]
    refresh = _flags(spark, rows, packages.REFRESH)
    patterns = _flags(spark, rows, packages.PATTERNS)
    assert refresh["method"] == [] and refresh["private"] == ["CRYPTO_KEYWORDS"]
    assert patterns["method"] == [] and patterns["private"] == []
    assert patterns["nulldesc"] == []


def test_pattern_rules(spark):
    rows = [
        ("latest", "plain", "the latest and greatest library here", True, 1, _days_ago(100), False),
        ("short", "plain", "tiny", True, 1, _days_ago(100), False),
        ("key", "my-private_key", "a perfectly ordinary description text", True, 1, _days_ago(100), False),
        ("rapid", "plain", "a perfectly ordinary description text", True, 1001, _days_ago(6), False),
        ("slow", "plain", "a perfectly ordinary description text", True, 1001, _days_ago(7), False),
    ]
    got = _flags(spark, rows, packages.PATTERNS)
    assert got["latest"] == ["SUSPICIOUS_DESCRIPTION"]
    assert got["short"] == ["SUSPICIOUS_DESCRIPTION"]
    assert got["key"] == ["CRYPTO_KEYWORDS"]
    assert got["rapid"] == ["RAPID_DOWNLOADS"] and got["slow"] == []


def test_download_rate(spark):
    df = spark.createDataFrame(
        [("a", 100, _days_ago(0)), ("b", 100, _days_ago(4)), ("c", None, _days_ago(4)), ("d", 7, None)],
        "package_id string, downloads bigint, created_at timestamp",
    )
    got = {r.package_id: (r.days_since_creation, r.downloads_per_day) for r in packages.download_rate(df, AS_OF).collect()}
    assert got == {"a": (0, 100.0), "b": (4, 25.0), "c": (4, None), "d": (None, 7.0)}


@pytest.mark.parametrize(
    "v2, expected", [(9.0, "CRITICAL"), (7.0, "HIGH"), (4.0, "MEDIUM"), (0.1, "LOW"), (0.0, "UNKNOWN"), (None, "UNKNOWN")]
)
def test_v2_severity_bands(spark, v2, expected):
    df = spark.createDataFrame([(None, None, v2)], "v31_score double, v31_severity string, v2_score double")
    assert cves.rate_cves(df).first().severity == expected


def test_v31_label_wins(spark):
    df = spark.createDataFrame([(3.0, "HIGH", 9.5)], "v31_score double, v31_severity string, v2_score double")
    row = cves.rate_cves(df).first()
    assert (row.cvss_score, row.severity) == (3.0, "HIGH")


def test_security_labels(spark):
    df = spark.createDataFrame(
        [(1, ["Security"]), (2, []), (3, None), (4, ["bug", None]), (5, ["docs", None]), (6, ["security "])],
        "issue_id int, labels array<string>",
    )
    tagged = activity.tag_security_issues(df)
    folded = activity.tag_security_issues(tagged, activity.INGEST_SECURITY_LABELS, fold_case=True, output="folded")
    got = {r.issue_id: (r.is_security_related, r.folded) for r in folded.collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (None, None), 4: (True, None), 5: (None, None), 6: (False, False)}


def _score(spark, fn, c, h, s, i):
    df = spark.createDataFrame([(c, h, s, i)], "c long, h long, s long, i long")
    return df.select(fn(F.col("c"), F.col("h"), F.col("s"), F.col("i")).alias("x")).first().x


def test_health_scores(spark):
    assert _score(spark, metrics.capped_score, 1, 1, 1, 0) == 96
    assert _score(spark, metrics.linear_score, 1, 1, 1, 0) == 95
    assert _score(spark, metrics.capped_score, 100, 100, 100, 100) == 50
    assert _score(spark, metrics.linear_score, 100, 100, 100, 100) == 0
    assert _score(spark, metrics.capped_score, None, None, None, None) == 100
    # 100 - 1.5 - 0.3*3 = 97.6 in exact decimal arithmetic
    assert _score(spark, metrics.linear_score, 0, 1, 3, 0) == 97
    assert _score(spark, metrics.capped_score, 0, 1, 0, 1) == 99
