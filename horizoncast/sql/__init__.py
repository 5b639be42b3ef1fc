"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each ``<name>.sql`` reads the input tables by their names and returns the same
rows as the Spark job of that name.  They are used to test the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
