"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landed tables as views.

Each ``<name>.sql`` file computes the same rows as the job of that name; the
tests run both and compare. JSON payloads are decoded with DuckDB's own JSON
functions, so the comparison also checks the Spark decoding.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name → reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
