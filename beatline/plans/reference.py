"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each file in `reference_sql/` is named after the job it describes and reads
the raw tables as views under their own names.  The test suite runs them on
DuckDB over the same Parquet tables and compares the rows with the Spark
jobs' output.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("reference_sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
