"""Chart indicators per bar, and risk and return per symbol over a period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.operators import metrics

RSI_CHANGES = 14
FAST, SLOW, SIGNAL = 12, 26, 9
TRADING_DAYS = 252
MICROS = 1_000_000  # prices have six places, so they are whole numbers of millionths


def _toward(before: Column, value: Column, rows: int) -> Column:
    """The next value of an exponential average of ``rows`` rows; the first one is ``value`` itself."""
    return F.coalesce(before + (value - before) * 2 / (rows + 1), value)


def _next_state(states: Column, price: Column) -> Column:
    """Add the averages after one more price; a NULL price repeats the last ones."""
    last = F.element_at(states, -1)
    n = last["n"] + 1

    def smoothed(before: Column, change: Column) -> Column:
        change = F.greatest(change, F.lit(0.0))
        # The first changes add up to their mean.
        return F.when(n <= RSI_CHANGES + 1, before + change / RSI_CHANGES).otherwise(
            ((RSI_CHANGES - 1) * before + change) / RSI_CHANGES
        )

    fast, slow = _toward(last["fast"], price, FAST), _toward(last["slow"], price, SLOW)
    state = F.struct(
        n.alias("n"), price.alias("price"),
        smoothed(last["gain"], price - last["price"]).alias("gain"), smoothed(last["loss"], last["price"] - price).alias("loss"),
        fast.alias("fast"), slow.alias("slow"), _toward(last["signal"], fast - slow, SIGNAL).alias("signal"),
    )
    return F.concat(states, F.array(F.when(price.isNull(), last).otherwise(state)))


def technical_indicators(core: DataFrame) -> DataFrame:
    """RSI, MACD and Bollinger bands of adj_close for every core bar; NULL on bars without a price.

    The recursive averages are one fold over a symbol's bars in date order, an
    array bounded by the calendar. It follows the window for the bands on the
    same partitioning, so there is one shuffle.
    """
    price = F.col("adj_close").cast("double")
    last_20 = metrics.trailing(20)
    spread = F.when(F.count("adj_close").over(last_20) == 20, 2 * F.stddev_pop(price).over(last_20))
    bars = core.select("symbol", "trade_date", "adj_close", F.avg(price).over(last_20).alias("mean"), spread.alias("spread"))
    series = bars.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("trade_date", "adj_close", "mean", "spread"))).alias("bars"))
    unknown = F.lit(None).cast("double")
    start = F.array(F.struct(
        F.lit(0).alias("n"), unknown.alias("price"), F.lit(0.0).alias("gain"), F.lit(0.0).alias("loss"),
        unknown.alias("fast"), unknown.alias("slow"), unknown.alias("signal"),
    ))
    states = F.aggregate(F.transform("bars", lambda b: b["adj_close"].cast("double")), start, _next_state)
    rows = series.withColumn("states", states).select(
        "symbol", F.inline(F.arrays_zip("bars", F.slice("states", F.lit(2), F.size("bars")).alias("state")))
    )
    bar, state = F.col("bars"), F.col("state")
    moved = state["gain"] + state["loss"]
    priced = lambda value: F.when(bar["adj_close"].isNotNull(), value)
    return rows.select(
        "symbol", bar["trade_date"].alias("trade_date"), bar["adj_close"].alias("adj_close"),
        priced(F.when((state["n"] > RSI_CHANGES) & (moved > 0), 100 * state["gain"] / moved)).alias("rsi_14"),
        priced(state["fast"] - state["slow"]).alias("macd"), priced(state["signal"]).alias("macd_signal"),
        (bar["mean"] + bar["spread"]).alias("bollinger_upper"), (bar["mean"] - bar["spread"]).alias("bollinger_lower"),
    )


def risk_return_report(
    core: DataFrame, symbols: str | None = None, start: dt.date | None = None, end: dt.date | None = None, risk_free: float = 0.0,
) -> DataFrame:
    """Return, yearly volatility, Sharpe ratio and deepest fall of each symbol from ``start`` to before ``end``.

    ``symbols`` is a comma-separated list, by default all. A log return never
    looks back past a symbol's first price of the period, so the period and the
    symbols are cut at the scan, before the window.
    """
    if symbols is not None:
        core = core.where(F.col("symbol").isin([s.strip() for s in symbols.split(",")]))
    if start is not None:
        core = core.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        core = core.where(F.col("trade_date") < F.lit(end))
    price = F.when(F.col("adj_close") > 0, (F.col("adj_close") * MICROS).cast("long"))
    rows = core.select("symbol", "trade_date", price.alias("price"), metrics.log_return_expr(metrics.previous_close()).alias("log_return"))
    # Of equal highest prices the earliest counts: its day number, negated, is the greatest.
    peak = F.max(F.when(F.col("price").isNotNull(), F.struct("price", (-F.unix_date("trade_date")).alias("day"))))
    rows = rows.withColumn("peak", peak.over(metrics.by_symbol())).where("price is not null")
    fall = F.struct((F.col("price") / F.col("peak.price") - 1).alias("depth"), "trade_date", F.col("peak.day").alias("day"))
    found = rows.groupBy("symbol").agg(
        F.min(F.struct("trade_date", "price")).alias("first"), F.max(F.struct("trade_date", "price")).alias("last"),
        F.count("log_return").alias("n_returns"), F.avg("log_return").alias("mean"),
        (F.stddev_samp("log_return") * TRADING_DAYS**0.5).alias("annual_volatility"), F.min(fall).alias("fall"),
    )
    return found.select(
        "symbol", F.col("first.trade_date").alias("first_date"), F.col("last.trade_date").alias("last_date"),
        (F.col("last.price") / F.col("first.price") - 1).alias("cumulative_return"), "n_returns", "annual_volatility",
        F.try_divide(TRADING_DAYS * F.col("mean") - F.lit(float(risk_free)), F.col("annual_volatility")).alias("sharpe_ratio"),
        F.col("fall.depth").alias("max_drawdown"), F.date_from_unix_date(-F.col("fall.day")).alias("peak_date"),
        F.col("fall.trade_date").alias("trough_date"),
    )
