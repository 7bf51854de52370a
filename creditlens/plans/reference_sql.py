"""Reference SQL (DuckDB dialect) stating what some queries return, used as their tests.

Each ``sql/<query>.sql`` file computes one query's result from the tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every bundled reference query."""
    folder = resources.files("creditlens.plans") / "sql"
    return {p.name.removesuffix(".sql"): p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
