"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["price_staging", "price_core", "source_priority", "batch_runs", "merge_runs", "vendor_bars"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel=1e-9, abs_=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(df, sql: str, data_dir: str, rel: float = 1e-9) -> list[str]:
    """Differences between ``df`` and the DuckDB statement; an empty list means equal."""
    cols, drows = duck_rows(sql, data_dir)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark={df.columns} duckdb={cols}")
        return problems
    srows = [tuple(_norm(v) for v in r) for r in df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row count spark={len(srows)} duckdb={len(drows)}")
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark={a}\nduckdb={b}")
            if len(problems) > 5:
                break
    return problems
