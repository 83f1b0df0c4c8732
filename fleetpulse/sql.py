"""DuckDB statements of what a job returns, kept beside the operators as a cross-check.

Each ``operators/sql/<job>.sql`` reads the captured tables as views named after them
and states the job's result with its default parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
