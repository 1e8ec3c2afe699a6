"""Structured Streaming versions of the landing, issue-state, CVE and package-history jobs.

Each stream reads a landed table as files arrive, in any order and batch
size, and maintains its output with ``foreachBatch``. Every batch function is
idempotent (a replayed batch changes nothing), so with the stream's own
checkpoint the result is exactly once across restarts.

Keyed tables are appended to: a batch writes its own rows and readers pick the
newest per key, so a batch costs in proportion to the keys it brings, not the table.
"""
