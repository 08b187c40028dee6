"""DuckDB statements that state what each report returns, one file per report.

They serve as an independent check of the Spark operators: the same tables,
registered as views under their own names, must give the same rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_statement(name: str) -> str:
    """The DuckDB statement for report ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of every report that has a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
