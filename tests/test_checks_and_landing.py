"""Data-quality checks, the landing envelope, issue-page completeness and raw-log selections."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from supplywatch.functions.json import record_count
from supplywatch.operators import quality
from supplywatch.plans import checks, landing
from supplywatch.sources import raw as rawlog
from supplywatch.sources import sinks
from supplywatch.sources.raw import read_table


def test_not_null_and_empty_input(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    got = {r.column_name: r for r in quality.not_null(df, ["a", "b"]).collect()}
    assert got["a"].passed and got["a"].observed == 0.0
    assert not got["b"].passed and got["b"].null_count == 1 and got["b"].observed == 0.5
    empty = quality.not_null(df.limit(0), ["a"]).first()
    assert empty.passed and empty.observed == 0.0


def test_unique_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "k string")
    row = quality.unique(df, ["k"]).first()
    assert row.observed == 1.0 and not row.passed


def test_values_in_set_null_is_invalid_unless_listed(spark):
    df = spark.createDataFrame([("open",), ("closed",), (None,), ("Open",), ("Open",)], "state string")
    row = quality.values_in_set(df, "state", ["open", "closed"]).first()
    assert row.observed == 2.0 and row.invalid_values == ["Open"] and not row.passed
    listed = quality.values_in_set(df, "state", ["open", "closed", None]).first()
    assert listed.observed == 1.0


def test_freshness_parses_before_comparing(spark):
    # made-up fetch times: the +02:00 text is the newest string but not the newest instant
    df = spark.createDataFrame([("2025-05-31T12:00:00Z",), ("2025-05-31T13:00:00+02:00",), ("junk",)], "fetched_at string")
    row = quality.freshness(df, "fetched_at", "2025-06-01T06:00:00+00:00", 24).first()
    assert row.passed and abs(row.observed - 18.0) < 1e-9
    none = quality.freshness(df.where("fetched_at = 'junk'"), "fetched_at", "2025-06-01T06:00:00+00:00").first()
    assert not none.passed and none.observed is None


def test_row_count_and_range(spark):
    df = spark.createDataFrame([(1.0,), (11.0,), (None,), (-0.5,)], "s double")
    assert quality.row_count_range(df, 1, 4).first().passed
    assert not quality.row_count_range(df, 1, 3).first().passed
    assert quality.values_in_range(df, "s", 0.0, 10.0).first().observed == 2.0


def test_schema_check_reports_case_sensitive_missing_names(spark, sf0001):
    row = checks.schema_check(spark, sf0001).first()
    assert row.missing_columns == ["Risk_Flags"] and row.extra_columns == [] and not row.passed


def test_check_summary_strict_records_then_fails(spark, sf0001, tmp_path):
    store = str(tmp_path / "results")
    summary = checks.check_summary(spark, sf0001, store_path=store).first()
    assert summary.total_checks == 9 and summary.failed_checks + summary.passed_checks == 9
    with pytest.raises(quality.CheckFailed):
        checks.check_summary(spark, sf0001, strict=True, store_path=store)
    assert spark.read.parquet(store).count() == 18


def test_record_count_rule(spark):
    df = spark.createDataFrame([('{"vulnerabilities":[1,2,3]}',), ("[1,2]",), ('{"a":1}',)], "data string")
    got = [r.rc for r in df.select(record_count("data").alias("rc")).collect()]
    assert got == [3, 2, 1]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "data string, status_code int, fetched_at string, source string, endpoint string")


def test_append_merges_new_column_and_keeps_day_a_string(spark, sf0001, tmp_path):
    out = landing.append_raw_partitioned(spark, sf0001, table_path=str(tmp_path / "t"))
    assert dict(out.dtypes)["ingestion_date"] == "string"
    issue_rows = read_table(spark, sf0001, "issue_raw").count()
    assert out.where("endpoint IS NULL").count() == issue_rows


def test_rows_land_once_whatever_the_table_already_holds(spark, tmp_path):
    path = str(tmp_path / "raw")
    plain = "raw_data string, ingestion_date string, record_count int"
    one, two, three = ("[1]", "2025-06-01", 1), ("[1]", "2025-06-01", None), ("[2]", "2025-06-02", 1)
    sinks.append_partitioned(spark.createDataFrame([one], plain), path)  # a row stored without its identity
    for batch in ([one, two, two, three], [three, two], [one]):
        landing.land(spark.createDataFrame(batch, plain), path)
    # a batch with a new column knows the rows stored before the column existed
    landing.land(spark.createDataFrame([(*one, None), (*three, "e"), (*three, "e")], f"{plain}, endpoint string"), path)
    rows = sinks.read_partitioned(spark, path).select("raw_data", "ingestion_date", "record_count", "endpoint")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([(*one, None), (*two, None), (*three, None), (*three, "e")], key=str)


def test_snapshot_as_of_by_time_and_version(spark, sf0001):
    log = read_table(spark, sf0001, "package_raw")
    by_time = rawlog.snapshot_as_of(log, timestamp="2025-05-28T12:00:00+00:00")
    by_version = rawlog.snapshot_as_of(log, version=4)
    assert sorted(map(tuple, by_time.collect())) == sorted(map(tuple, by_version.collect()))
    assert {r.fetched_at.day for r in by_time.select("fetched_at").distinct().collect()} == {28}


def test_upsert_replaces_matched_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    got = sorted(tuple(r) for r in sinks.upsert(target, source, ["k"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(tuple(r) for r in sinks.upsert(sinks.upsert(target, source, ["k"]), source, ["k"]).collect()) == got


def _parse_time(text: str):
    text = text.strip()
    if text.isdigit():
        return dt.datetime.fromtimestamp(int(text), dt.timezone.utc)
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def test_complete_pages_match_a_direct_walk(spark, odd):
    rows = {tuple(r) for r in read_table(spark, odd, "api_responses").collect()}
    pages = {}
    for data, status, fetched, source, endpoint in rows:
        m = re.search(r"[?&]page=([0-9]+)", endpoint or "")
        if source != "codehost" or "/issues?" not in (endpoint or "") or not m:
            continue
        when = _parse_time(fetched)
        fetch = (re.sub(r"\?page=[0-9]+$", "", re.sub(r"\?page=[0-9]+&", "?", re.sub(r"&page=[0-9]+", "", endpoint))),
                 when.date() if when else None)
        length = None
        if status < 400:
            try:
                body = json.loads(data)
                length = len(body) if isinstance(body, list) else None
            except ValueError:
                length = None
        key = (fetch, int(m.group(1)))
        if length is not None:
            pages[key] = max(pages.get(key, -1), length)
        else:
            pages.setdefault(key, None)
    expected = set()
    for fetch in {k[0] for k in pages}:
        for n in range(1, 6):
            count = pages.get((fetch, n))
            if count is None or count == 0:
                break
            expected.add((fetch[0], fetch[1], n, count))
            if count < 100:
                break
    got = {(r.fetch_endpoint, r.fetch_date, r.page, r.issue_count) for r in landing.complete_issue_pages(spark, odd).collect()}
    assert got == expected
