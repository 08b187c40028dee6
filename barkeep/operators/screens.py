"""Snapshots, screens, rankings and top-k reports over the per-bar metrics.

"Latest" has two meanings here. :func:`latest_prices` and
:func:`ma_crossover_screen` use each symbol's newest row. The snapshots
(:func:`latest_ma_snapshot`, :func:`momentum_ranking`) take, per column, the
value on the newest row where that column is not NULL, so a symbol's newest
date can be paired with an older average.

Per-symbol picks are aggregates (``max`` of a struct), which Spark combines
map-side; rankings over all symbols or rows use the distributed numbering of
:mod:`barkeep.functions.ordering`, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.ordering import number_rows, top_k
from barkeep.operators import metrics
from barkeep.operators.quality import fails_a_check
from barkeep.schemas import CORE_COLUMNS

DEFAULT_TOP_K = 10


def latest_prices(core: DataFrame) -> DataFrame:
    """Each symbol's own newest core bar, all twelve columns, NULLs kept."""
    rest = [c for c in CORE_COLUMNS if c != "symbol"]
    return (
        core.groupBy("symbol")
        .agg(F.max(F.struct(*rest)).alias("row"))
        .select("symbol", *[F.col(f"row.{c}").alias(c) for c in rest])
    )


def _last_known(column: str) -> Column:
    """Value of ``column`` on the newest row (by trade_date) where it is not NULL."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct("trade_date", column)))[column].alias(column)


def last_known_snapshot(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per symbol: the newest trade_date and the last known value of each column."""
    return df.groupBy("symbol").agg(F.max("trade_date").alias("trade_date"), *[_last_known(c) for c in columns])


def latest_ma_snapshot(core: DataFrame) -> DataFrame:
    """Per symbol, the last known adjusted close and 20- and 50-row averages."""
    return last_known_snapshot(
        metrics.moving_averages(core), ["adj_close", "moving_20d_average", "moving_50d_average"]
    )


def _bullish() -> Column:
    fast, slow = F.col("moving_20d_average"), F.col("moving_50d_average")
    return fast.isNotNull() & slow.isNotNull() & (fast > slow)


def bullish_snapshot(core: DataFrame) -> DataFrame:
    """Symbols whose last known 20-row average is strictly above the last known 50-row average."""
    snap = latest_ma_snapshot(core)
    return snap.where(_bullish())


def ma_crossover_screen(core: DataFrame) -> DataFrame:
    """Symbols whose newest bar has MA20 above MA50, widest gap first (a state, not an event)."""
    ma = metrics.moving_averages(core)
    cols = ["trade_date", "adj_close", "moving_20d_average", "moving_50d_average"]
    newest = ma.groupBy("symbol").agg(F.max(F.struct(*cols)).alias("row")).select(
        "symbol", *[F.col(f"row.{c}").alias(c) for c in cols]
    )
    screen = newest.where(_bullish()).withColumn(
        "gap", F.col("moving_20d_average") - F.col("moving_50d_average")
    )
    return number_rows(screen, [F.col("gap").desc(), F.col("symbol").asc()]).select(
        "symbol", *cols, "position"
    )


def _only_symbol(core: DataFrame, chosen: DataFrame) -> DataFrame:
    """Core rows of the single symbol in the one-row frame ``chosen`` (broadcast: exactly one row)."""
    return core.join(F.broadcast(chosen.where(F.col("symbol").isNotNull())), "symbol", "left_semi")


def _numbered(df: DataFrame) -> DataFrame:
    """Number one symbol's rows from its earliest trade date."""
    return df.withColumn("position", F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")))


def first_bullish_history(core: DataFrame) -> DataFrame:
    """Whole moving-average history of the alphabetically first bullish symbol; empty when none."""
    first = bullish_snapshot(core).agg(F.min("symbol").alias("symbol"))
    return _numbered(metrics.moving_averages(_only_symbol(core, first)))


def momentum_snapshot(core: DataFrame) -> DataFrame:
    return last_known_snapshot(metrics.momentum_signals(core), ["adj_close", "momentum_20d"])


def momentum_ranking(core: DataFrame) -> DataFrame:
    """Symbols ranked by last known 20-row momentum, highest first, NULLs last, ties by symbol."""
    snap = momentum_snapshot(core)
    return number_rows(snap, [F.col("momentum_20d").desc_nulls_last(), F.col("symbol").asc()])


def top_momentum_history(core: DataFrame) -> DataFrame:
    """Whole momentum history of the symbol ranked first by :func:`momentum_ranking`."""
    snap = momentum_snapshot(core)
    m = F.col("momentum_20d")
    # Smallest of (NULL last, -momentum, symbol) is the ranking's first row; one partial aggregate finds it.
    best = snap.agg(F.min(F.struct(m.isNull().alias("missing"), (-m).alias("neg"), F.col("symbol"))).alias("t"))
    top = best.select(F.col("t.symbol").alias("symbol"))
    return _numbered(metrics.momentum_signals(_only_symbol(core, top)))


def top_daily_returns(core: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` largest non-NULL daily returns over all symbols and days."""
    r = metrics.daily_returns(core).where(F.col("daily_return").isNotNull())
    return top_k(r, k, [F.col("daily_return").desc(), F.col("symbol").asc(), F.col("trade_date").asc()])


def top_volatility(core: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` highest non-NULL rolling volatilities, warm-up rows included."""
    v = metrics.rolling_volatility(core).where(F.col("rolling_20d_volatility").isNotNull())
    return top_k(v, k, [F.col("rolling_20d_volatility").desc(), F.col("symbol").asc(), F.col("trade_date").asc()])


def positive_momentum(core: DataFrame) -> DataFrame:
    """Every symbol-day with positive 20-row momentum, numbered from the highest."""
    m = metrics.momentum_signals(core).where(F.col("momentum_20d") > 0)
    return number_rows(m, [F.col("momentum_20d").desc(), F.col("symbol").asc(), F.col("trade_date").asc()])


def ordered_series(metric: DataFrame) -> DataFrame:
    """A per-bar metric in ``symbol, trade_date`` order: the data behind a line chart.

    A global sort range-partitions the rows, so no task holds more than its range.
    """
    return metric.orderBy("symbol", "trade_date")


def newest_bar_metrics(wide: DataFrame) -> DataFrame:
    """Each symbol's newest row of the wide metric table, with ``flagged_bars``, how many of its rows fail a check."""
    rest = [c for c in metrics.BAR_METRIC_COLUMNS if c != "symbol"]
    newest = wide.groupBy("symbol").agg(F.max(F.struct(*rest)).alias("row"), F.count_if(fails_a_check()).alias("flagged_bars"))
    return newest.select("symbol", "row.*", "flagged_bars")


def symbol_metric_history(core: DataFrame, symbol: str) -> DataFrame:
    """The full ordered metric history of one symbol (matched exactly), numbered from its earliest day.

    The symbol filter is pushed to the scan before the windows run; filtering
    on the window's partition key does not change any metric.
    """
    one = core.where(F.col("symbol") == F.lit(symbol))
    wide = metrics.bar_metrics_wide(one)
    return wide.withColumn("position", F.row_number().over(metrics.by_symbol()))
