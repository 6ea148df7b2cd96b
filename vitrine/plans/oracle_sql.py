"""DuckDB statements that state what deterministic queries return.

Each statement reads the catalogue tables as views named after them and gives
the same rows as the query of the same name; the test suite compares the two.
The statements live beside the jobs as ``<query>.sql`` files in ``sql/``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = _load()
