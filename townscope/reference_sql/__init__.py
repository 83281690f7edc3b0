"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the raw tables, registered as views under their names,
and computes the job's documented result independently of the Spark code.
Tests compare the jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, one ``<job>.sql`` file per job in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
