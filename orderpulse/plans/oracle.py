"""DuckDB statements that state what some jobs return, used to check them.

Each ``sql/<job>.sql`` file is one self-contained statement over the tables
registered as views under their own names, written the plain way.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
