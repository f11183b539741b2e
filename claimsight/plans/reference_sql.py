"""Reference SQL (DuckDB dialect) for the cleaning job and the reports.

Each query is ``sql/cleaned_tables.sql`` (the cleaning rules restated as CTEs over the raw
views ``patients``, ``claims`` and ``billing``) followed by ``sql/<name>.sql``. The tests
run these in DuckDB and compare the results with the Spark jobs row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "cleaned_tables"

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def query(name: str) -> str:
    """The complete SQL statement for one query."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{base}\n{body}"
