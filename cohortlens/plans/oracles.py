"""Reference SQL (DuckDB dialect) stating what the named queries return.

One ``<query>.sql`` file per query sits in ``sql/`` beside this module; each
runs over views named after the tables and is used by the tests to check the
Spark plan's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
