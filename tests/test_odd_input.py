"""Valid but unusual pages, times and JSON texts, and pages that land late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplywatch.functions.json import is_json
from supplywatch.functions.timestamps import iso_timestamp, time_text
from supplywatch.operators import feeds
from supplywatch.operators.history import HISTORY_COLUMNS
from supplywatch.plans.changes import apply_pending_snapshots
from supplywatch.plans.inputs import package_history
from supplywatch.sources.raw import read_optional_table
from supplywatch.sources.sinks import append_partitioned, is_written, read_current
from tests.compare import spark_rows

ENVELOPE = "raw_data string, source string, fetched_at timestamp, ingestion_date string, status_code int, record_count int"


@pytest.mark.parametrize(
    ("text", "ids"),
    [
        ('\n\t [{"id": "a"}, {"id": "b"}]', ["a", "b"]),
        ('[{"id": "a"}, 5, {"id": "b"}]', ["a", None, "b"]),
        ('[{"id": "a"}', []),
        ('{"id": "a"}', []),
        ("[]", []),
    ],
)
def test_every_valid_array_page_gives_its_elements(spark, text, ids):
    page = spark.createDataFrame([(text, "s", dt.datetime(2025, 6, 1), "2025-06-01", 200, 1)], ENVELOPE)
    assert sorted((r.package_id for r in feeds.parse_packages(page).collect()), key=str) == sorted(ids, key=str)


def test_text_fields_of_another_type_are_null(spark):
    text = """[{"id": "a", "name": 5, "description": {"x": 1}, "version": "1.0", "downloads": 7,
        "publisher": {"id": true, "name": "p", "verified": true}, "keywords": ["k", 3]},
        {"id": "b", "name": null, "version": "2"}]"""
    page = spark.createDataFrame([(text, "s", dt.datetime(2025, 6, 1), "2025-06-01", 200, 2)], ENVELOPE)
    a, b = sorted(feeds.parse_packages(page).collect(), key=lambda r: r.package_id)
    assert (a.name, a.description, a.version, a.downloads) == (None, None, "1.0", 7)
    assert (a.publisher_id, a.publisher_name, a.is_verified) == (None, "p", True)
    assert a.keywords == ["k", None]
    assert (b.package_id, b.name, b.version, b.keywords) == ("b", None, "2", None)


def test_lists_of_texts_keep_only_texts_on_every_page(spark):
    lists = ['[1, "k"]', '["a]", "b\\\\", "\\"", 2.5]', '["x", null, "y"]', "[]", '"k"', "null", '["a", ["b"]]', '[{"k": "v"}]', "[true]"]
    expected = [[None, "k"], ["a]", "b\\", '"', None], ["x", None, "y"], [], None, None, ["a", None], [None], [None]]
    for name in ('"n"', "5"):  # alone, and beside another field of a wrong type
        pages = [(f'[{{"id": "{i}", "name": {name}, "keywords": {k}}}]', "s", dt.datetime(2025, 6, 1), "2025-06-01", 200, 1) for i, k in enumerate(lists)]
        found = {int(r.package_id): r.keywords for r in feeds.parse_packages(spark.createDataFrame(pages, ENVELOPE)).collect()}
        assert [found[i] for i in range(len(lists))] == expected


def test_pages_that_differ_in_which_column_is_null_are_two_pages(spark):
    rows = [('[{"id": "a"}]', "s", dt.datetime(2025, 6, 1), "2025-06-01", *x) for x in ((None, 1), (1, None))]
    assert feeds.parse_packages(spark.createDataFrame(rows, ENVELOPE)).count() == 2


def test_times_and_json_texts(spark):
    texts = ["12:30", "1748757600000000", "1748757600", "2025-06-01T06:00:00Z", "2025-06-01", "", "not-a-date"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(time_text("t"), iso_timestamp("t").isNotNull())
    assert [(r[0] is not None, r[1]) for r in rows.collect()] == [
        (False, False), (False, False), (True, False), (True, True), (True, True), (False, False), (False, False),
    ]
    bodies = ['{"a": 1}', "[1, 2]", "3", "404 page not found", '{"a":1} xx', "", "<html>"]
    found = spark.createDataFrame([(b,) for b in bodies], "b string").select(is_json("b")).collect()
    assert [r[0] for r in found] == [True, True, True, False, False, False, False]


def test_folder_without_files_and_unfinished_first_write(spark, tmp_path):
    (tmp_path / "release_raw.parquet").mkdir()
    assert read_optional_table(spark, str(tmp_path), "release_raw", ENVELOPE).count() == 0
    table = tmp_path / "table"
    (table / "_temporary" / "0").mkdir(parents=True)
    assert not is_written(spark, str(table))
    append_partitioned(spark.createDataFrame([("x", "2025-06-01")], "a string, ingestion_date string"), str(table))
    assert is_written(spark, str(table))


def test_pages_landed_after_their_snapshot_was_applied(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/package_raw.parquet")
    newest_three = [r[0] for r in log.select("fetched_at").distinct().orderBy(F.desc("fetched_at")).limit(3).collect()]
    held_back = F.col("fetched_at").isin(newest_three[1:]) & (F.crc32("raw_data") % 2 == 0)
    early, full, wh = (str(tmp_path / x) for x in ("early", "full", "wh"))
    log.where(~held_back).write.parquet(f"{early}/package_raw.parquet")
    log.write.parquet(f"{full}/package_raw.parquet")
    apply_pending_snapshots(spark, early, None, wh)
    caught_up = apply_pending_snapshots(spark, full, read_current(spark, f"{wh}/package_history"), wh)
    assert spark_rows(caught_up.select(*HISTORY_COLUMNS))[1] == spark_rows(package_history(spark, full))[1]
