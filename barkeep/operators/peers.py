"""Find the symbols whose daily returns move most like one another's."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators.metrics import log_returns

PEERS, MIN_DAYS = 5, 60
BLOCK_SYMBOLS = 1000
STILL = 1e-12  # returns whose variance is a smaller part of their mean square are all equal but for rounding


def correlations(x: np.ndarray, y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of every row of ``x`` with every row of ``y``; NaN is a day without a return.

    The correlation is minus infinity where there are too few days, or one of the two doesn't move on them.
    """
    in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    days, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    square_x, square_y = days * ((x * x) @ in_y.T), days * (in_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    known = (days >= max(min_days, 1)) & (spread_x > STILL * square_x) & (spread_y > STILL * square_y)
    together = days * (x @ y.T) - sum_x * sum_y
    found = np.full(days.shape, -np.inf)
    found[known] = np.clip(together[known] / np.sqrt(spread_x[known] * spread_y[known]), -1, 1)
    return found, days


def _best(found: np.ndarray, days: np.ndarray, k: int):
    """Row, column, correlation and days of the ``k`` highest correlations of each row."""
    k = min(k, found.shape[1])
    column = np.argpartition(-found, k - 1, axis=1)[:, :k].ravel()
    row = np.repeat(np.arange(len(found)), k)
    known = found[row, column] > -np.inf
    row, column = row[known], column[known]
    return row, column, found[row, column], days[row, column]


def similar_symbols(core: DataFrame, k: int = PEERS, min_days: int = MIN_DAYS, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """For each symbol the ``k`` others with the highest correlation of log returns, with the number of common days.

    Only days on which both have a return count, at least ``min_days`` of them.
    The result is exact: unrelated symbols correlate nearly as well as the best
    peers of many, so a search by signatures would miss too much. Symbols meet in
    pairs of blocks, a matrix product each, and only the best ``k`` of a row leave
    a task. A task holds two blocks of series with one entry a trading day.
    """
    returns = log_returns(core).where(F.col("log_return").isNotNull())
    series = (
        returns.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "log_return")).alias("series"))
        .where(F.size("series") >= min_days).select("symbol", F.col("series.day").alias("days"), F.col("series.log_return").alias("returns")).checkpoint()
    )
    blocks = max(1, math.ceil(series.count() / block_symbols))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    dealt = series.withColumn("block", own).select("*", F.inline(pairs))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        days = np.unique(np.asarray(pa.compute.list_flatten(table["days"])), return_inverse=True)[1]
        grid = np.full((table.num_rows, days.max(initial=-1) + 1), np.nan)
        grid[np.repeat(np.arange(table.num_rows), np.asarray(pa.compute.list_value_length(table["days"]))), days] = np.asarray(pa.compute.list_flatten(table["returns"]))
        first, last = (np.flatnonzero(np.asarray(table["block"]) == table[name][0].as_py()) for name in ("a", "b"))
        columns = []
        if len(first) and len(last):
            found, common = correlations(grid[first], grid[last], min_days)
            within = table["a"][0] == table["b"][0]
            if within:
                np.fill_diagonal(found, -np.inf)
            sides = [(first, last, found, common)] + [(last, first, found.T, common.T)] * (not within)
            for asked, known, about, n in sides:
                row, column, correlation, n_days = _best(about, n, k)
                columns.append((asked[row], known[column], correlation, n_days))
        row, column, correlation, n_days = (np.concatenate(c) for c in zip(*columns)) if columns else [np.zeros(0, int)] * 4
        return pa.table({
            "symbol": table["symbol"].take(pa.array(row)), "peer": table["symbol"].take(pa.array(column)),
            "correlation": pa.array(correlation, pa.float64()), "n_days": pa.array(n_days.astype(np.int64)),
        })

    found = dealt.groupBy("a", "b").applyInArrow(lambda table: compare(table), "symbol string, peer string, correlation double, n_days long")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")
