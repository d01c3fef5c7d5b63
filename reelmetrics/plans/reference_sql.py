"""Plain-SQL statements of what the queries return, for cross-checking.

Each ``sql/<query>.sql`` file states a query's result over views named after
the tables (ratings, films, viewers, genres, ...), written in portable SQL
(it runs on DuckDB). They are independent restatements used to test the
Spark plans, not the way the plans are executed.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
