"""Declared payload schemas for the landed API responses.

Payloads are decoded against these schemas, so unknown keys are ignored,
missing keys become NULL and values of the wrong JSON type become NULL.
"""

from pyspark.sql import types as T

_S, _L, _I, _B, _D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


PACKAGE = _struct(
    ("id", _S),
    ("name", _S),
    ("description", _S),
    ("version", _S),
    ("publisher", _struct(("id", _S), ("name", _S), ("verified", _B))),
    ("downloads", _L),
    ("stars", _I),
    ("created_at", _S),
    ("updated_at", _S),
    ("license", _S),
    ("repository", _S),
    ("keywords", T.ArrayType(_S)),
    ("_synthetic", _B),
    ("_is_suspicious", _B),
)

_CVSS_V31 = _struct(("version", _S), ("vectorString", _S), ("baseScore", _D), ("baseSeverity", _S))
_CVSS_V2 = _struct(("version", _S), ("vectorString", _S), ("baseScore", _D))

CVE_ITEM = _struct(
    ("id", _S),
    ("sourceIdentifier", _S),
    ("published", _S),
    ("lastModified", _S),
    ("vulnStatus", _S),
    ("descriptions", T.ArrayType(_struct(("lang", _S), ("value", _S)))),
    (
        "metrics",
        _struct(
            ("cvssMetricV31", T.ArrayType(_struct(("cvssData", _CVSS_V31)))),
            ("cvssMetricV2", T.ArrayType(_struct(("cvssData", _CVSS_V2)))),
        ),
    ),
    ("references", T.ArrayType(_struct(("url", _S), ("source", _S)))),
)

CVE_PAGE = _struct(
    ("resultsPerPage", _I),
    ("startIndex", _I),
    ("totalResults", _I),
    ("vulnerabilities", T.ArrayType(_struct(("cve", CVE_ITEM)))),
)

REPOSITORY = _struct(
    ("id", _L),
    ("name", _S),
    ("full_name", _S),
    ("description", _S),
    ("stargazers_count", _I),
    ("forks_count", _I),
    ("open_issues_count", _I),
    ("subscribers_count", _I),
    ("watchers_count", _I),
    ("size", _I),
    ("language", _S),
    ("created_at", _S),
    ("updated_at", _S),
    ("pushed_at", _S),
)

ISSUE = _struct(
    ("id", _L),
    ("number", _I),
    ("title", _S),
    ("state", _S),
    ("created_at", _S),
    ("updated_at", _S),
    ("closed_at", _S),
    ("body", _S),
    ("user", _struct(("login", _S), ("id", _L))),
    ("labels", T.ArrayType(_struct(("name", _S), ("color", _S)))),
    ("pull_request", _struct(("url", _S))),
    ("comments", _I),
    ("repository_url", _S),
)

RELEASE = _struct(
    ("id", _L),
    ("tag_name", _S),
    ("name", _S),
    ("body", _S),
    ("draft", _B),
    ("prerelease", _B),
    ("created_at", _S),
    ("published_at", _S),
    ("author", _struct(("login", _S))),
)

CONTRIBUTOR = _struct(("login", _S), ("contributions", _I))

RAW_ENVELOPE = T.StructType(
    [
        T.StructField("raw_data", _S),
        T.StructField("source", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingestion_date", _S),
        T.StructField("status_code", _I),
        T.StructField("record_count", _I),
    ]
)

SAVED_RESPONSE = T.StructType(
    [
        T.StructField("data", _S),
        T.StructField("status_code", _I),
        T.StructField("fetched_at", _S),
        T.StructField("source", _S),
        T.StructField("endpoint", _S),
    ]
)
