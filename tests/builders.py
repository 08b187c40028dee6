"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from barkeep.schemas import BATCH_RUNS, CORE, MERGE_RUNS, SOURCE_PRIORITY, STAGING, VENDOR_BARS

D = Decimal
T0 = dt.datetime(2026, 7, 1, 0, 0, 0)


def dec(x):
    return None if x is None else Decimal(str(x))


def core_rows(spark, symbol, prices, start=dt.date(2026, 1, 5), gap_after=None, source="atlas_feed"):
    """Core bars of one symbol with the given adj_close values on consecutive weekdays."""
    rows, day = [], start
    for i, p in enumerate(prices):
        if gap_after is not None and i == gap_after:
            day += dt.timedelta(days=31)
        v = dec(p)
        px = dec(p) if p is not None else D("1")
        rows.append((symbol, day, px, px, px, px, v, 100, source, T0, T0, T0))
        day += dt.timedelta(days=1)
        while day.weekday() >= 5:
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, CORE)


def config(spark, rows):
    return spark.createDataFrame([(s, p, a, None) for s, p, a in rows], SOURCE_PRIORITY)


def staging(spark, rows):
    """rows: (row_id, batch_id, symbol, trade_date, o, h, l, c, adj, volume, source, ingested_at)."""
    out = []
    for r in rows:
        rid, bid, sym, day, o, h, lo, c, adj, vol, src, ts = r
        out.append((rid, bid, sym, day, dec(o), dec(h), dec(lo), dec(c), dec(adj), vol, src, ts))
    return spark.createDataFrame(out, STAGING)


def empty_core(spark):
    return spark.createDataFrame([], CORE)


def batch_log(spark, rows):
    return spark.createDataFrame(rows, BATCH_RUNS)


def merge_log(spark, rows):
    return spark.createDataFrame(rows, MERGE_RUNS)


def vendor(spark, rows):
    return spark.createDataFrame(rows, VENDOR_BARS)
