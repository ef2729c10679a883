"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file in plans/sql and streaming/sql is named after the job it describes and runs over
the input tables registered as views under their own names. The tests run
them with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql"]


def all_reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
