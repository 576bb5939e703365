"""Reference SQL for the analyses, as DuckDB queries over the exports.

Each ``sql/<query>.sql`` states what its analysis returns in plain SQL, over
views named after the exports (``households``, ``choice_lists``, ...). The
test suite runs them in DuckDB and compares with the Spark results; they are
written in the literal, row-by-row shape, so the comparison also checks the
Spark plans' rewrites (aggregate first, decode later).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
