"""Compacted logs, and issues published without personal data."""

from __future__ import annotations

import re
from collections import Counter

from supplywatch.operators import pseudonyms
from supplywatch.plans import codehost, landing
from supplywatch.plans.inputs import issues_table, raw
from supplywatch.sources import compaction
from supplywatch.sources.raw import RAW_TABLES
from supplywatch.sources.sinks import latest_version_path, read_partitioned

RAW = "raw_data string, source string, fetched_at timestamp, ingestion_date string, status_code int, record_count int"


def test_compacted_log(spark, tmp_path):
    page = lambda body, day, n=1: (body, "feed", None, day, 200, n)
    rows = [page("a", "2024-05-31"), page("a", "2024-05-31"), page("b", "2024-06-01"), page("b", "2024-06-01"), page("b", "2024-06-01", 2)]
    rows += [page(None, "2024-06-02")] * 3 + [page("c", "someday"), page("x" * 50, "2025-01-01"), page("y" * 50, "2025-01-01")]
    log, path = spark.createDataFrame(rows, RAW).repartition(7), str(tmp_path / "log")
    report = {tuple(r) for r in compaction.compact_log(log, path, "2025-06-01", file_bytes=20).collect()}
    assert report == {
        ("2024-05-31", 2, 2, 0, 0), ("2024-06-01", 3, 0, 1, 2), ("2024-06-02", 3, 0, 2, 1), ("someday", 1, 0, 0, 1), ("2025-01-01", 2, 0, 0, 2),
    }
    first = latest_version_path(spark, path)
    compacted = read_partitioned(spark, first).select(*log.columns)
    assert Counter(compacted.collect()) == Counter({r: 1 for r in log.where("ingestion_date <> '2024-05-31'").collect()})

    # a write that stopped half way leaves a folder without its mark of success
    (tmp_path / "log" / "v99999999999999999999-stopped" / "ingestion_date=2025-01-01").mkdir(parents=True)
    assert latest_version_path(spark, path) == first
    again = compaction.compact_log(compacted, path, "2025-06-01", file_bytes=20)
    assert all(r.pages_before == r.pages_after for r in again.collect())
    assert compaction.compact_log(log.limit(0), str(tmp_path / "none"), "2025-06-01").count() == 0


def test_every_compacted_file_has_a_task_of_its_own(spark, tmp_path):
    rows = [(f"{day} {i}", "feed", None, f"2025-01-{day:02d}", 200, 1) for day in range(1, 31) for i in range(3)]
    compaction.compact_log(spark.createDataFrame(rows, RAW), str(tmp_path / "log"), "2025-06-01")
    files = [f.name for f in (tmp_path / "log").rglob("*.parquet")]
    tasks = {re.match(r"part-(\d+)", name)[1] for name in files}
    assert len(files) == len(tasks) == 30


def test_compacting_all_logs(spark, odd, tmp_path):
    report = landing.maintain_raw_log(spark, odd, table_dir=str(tmp_path)).collect()
    for name in RAW_TABLES:
        stored = raw(spark, odd, name)
        kept = read_partitioned(spark, latest_version_path(spark, f"{tmp_path}/{name}")).select(*stored.columns)
        live = {tuple(map(str, r)) for r in stored.collect() if r.ingestion_date >= "2024-06-01"}
        assert sorted(tuple(map(str, r)) for r in kept.collect()) == sorted(live)
        days = [r for r in report if r.log_name == name]
        assert {r.ingestion_date: r.pages_before for r in days} == Counter(r.ingestion_date for r in stored.collect())
        assert sum(r.pages_after for r in days) == len(live)
        assert all(r.pages_before == r.expired_pages + r.repeated_pages + r.pages_after for r in days)


def expected_text(text, people):
    """Masks addresses one by one from the left, then replaces words between them."""
    if text is None:
        return None
    parts = re.split(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)
    word = lambda m: people.get(m[0].lower(), m[0])
    return "[email]".join(re.sub("[A-Za-z0-9_-]+", word, part) for part in parts)


# names and addresses are made up for the test
TEXTS = [
    "Ask Ann-Lee or ann-lee@example.org; not ann-lee2. BOB, bob's and _bob",
    "a@b.com_x@y.org..bob@host bob@host.tld. [email] email @bob %bob@x.y",
    "ébob bob\nbob", "", None, "nobody here", "x@y.z", "bob@x..y @@ bob@-.-",
]


def test_people_and_addresses_in_text(spark):
    issues = [(i, t, (t or "") + " Email", a) for i, (t, a) in enumerate(zip(TEXTS, ["BOB", "bob", "", None, "bot[app]", "Ann-Lee", "bob", "x"]))]
    frame = spark.createDataFrame(issues, "issue_id long, title string, body string, author string")
    logins = spark.createDataFrame([("Bob",), ("bob",), ("ann-lee",), ("",), (None,), ("bot[app]",), ("email",)], "login string")
    got = {r.issue_id: r for r in pseudonyms.deidentify_issues(frame, logins, b"key").collect()}
    keys = {a.lower(): got[i].author_key for i, _, _, a in issues if a}
    assert got[0].author_key == got[1].author_key and len(set(keys.values())) == len(keys) == 4
    assert got[2].author_key is None and got[3].author_key is None
    email = re.search(r"\S+\Z", got[3].body)[0]
    people = {"bob": keys["bob"], "ann-lee": keys["ann-lee"], "email": email}
    assert email.startswith("user-")
    for i, title, body, _ in issues:
        assert (got[i].title, got[i].body) == (expected_text(title, people), expected_text(body, people))
    other = pseudonyms.deidentify_issues(frame, logins, b"other key").where("issue_id = 0").first()
    assert other.author_key != got[0].author_key


def test_published_issues(spark, sf001, tmp_path):
    published = {r.issue_id: r for r in codehost.deidentified_issues(spark, sf001, b"key", str(tmp_path)).collect()}
    issues = issues_table(spark, sf001).collect()
    people = {r.author.lower(): published[r.issue_id].author_key for r in issues if r.author}
    assert len(published) == len(issues) and len(set(people.values())) == len(people) > 10
    for r in issues:
        row = published[r.issue_id]
        assert (row.state, row.labels, row.created_at) == (r.state, r.labels, r.created_at)
        for text in filter(None, (row.title, row.body)):
            assert not re.search(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z0-9]", text)
            assert not people.keys() & {w.lower() for w in re.findall("[A-Za-z0-9_-]+", text)}
