"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file states what the job of the same name returns over the tables
registered as views under their own names; the tests run both and compare the rows. Averages
are rounded half up in integer arithmetic so that they compare exactly with Spark's decimals.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
