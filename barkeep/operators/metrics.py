"""Per-symbol time-series metrics over the core bar table.

A "day" is a row: for each symbol the bars are ordered by ``trade_date`` and
the previous bar is the row before, however many calendar days apart. Only
``adj_close`` feeds the metrics. Every metric here shares one window
specification, so any combination of them costs one shuffle on ``symbol`` and
one sort, and a filter on ``symbol`` reaches the Parquet scan.

A symbol's partition holds at most one row per trading day, so the window
buffers stay bounded by the calendar however large the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.columns import exact_decimal, flag, ratio_minus_one, truncate_decimal
from barkeep.schemas import PRICE

LARGE_MOVE_THRESHOLD = 0.3
VOLATILITY_ROWS = 20
MOMENTUM_ROWS = 20
AVERAGE_ROWS = (20, 50)

VALIDITY_FLAGS = ["valid_price_values", "valid_volume", "valid_high_low", "valid_open_range", "valid_close_range"]


def by_symbol() -> Window:
    """Rows of one symbol in trade-date order."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing(rows: int) -> Window:
    """The current row and the ``rows - 1`` rows before it, of the same symbol."""
    return by_symbol().rowsBetween(1 - rows, Window.currentRow)


def previous_close(offset: int = 1) -> Column:
    return F.lag("adj_close", offset).over(by_symbol())


def daily_return_expr(prev: str | Column = "previous_adj_close") -> Column:
    """``adj_close / prev - 1``; NULL when prev is NULL or <= 0 or adj_close is NULL (zero gives -1)."""
    prev = F.col(prev) if isinstance(prev, str) else prev
    return F.when((prev > 0) & F.col("adj_close").isNotNull(), ratio_minus_one("adj_close", prev))


def log_return_expr(prev: str | Column = "previous_adj_close") -> Column:
    """``ln(adj_close / prev)``; NULL unless both are above 0."""
    prev = F.col(prev) if isinstance(prev, str) else prev
    adj = F.col("adj_close")
    return F.when((prev > 0) & (adj > 0), F.log(adj.cast("double") / prev.cast("double")))


def large_move_expr(threshold: float = LARGE_MOVE_THRESHOLD, prev: str | Column = "previous_adj_close") -> Column:
    """1 when ``|adj_close - prev| > threshold * prev`` with prev > 0, decided exactly on decimals."""
    prev = F.col(prev) if isinstance(prev, str) else prev
    adj = F.col("adj_close")
    moved = F.abs(adj - prev) > prev * exact_decimal(threshold)
    return flag((prev > 0) & adj.isNotNull() & moved)


def running_totals(df: DataFrame) -> DataFrame:
    """Add ``_price_sum`` and ``_price_count``: running sum and count of adj_close per symbol.

    Both grow row by row (an unbounded-preceding frame is evaluated
    incrementally), so any trailing window sum is a difference of two running
    totals -- exact in decimals, and linear instead of re-adding every frame.
    """
    upto = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({
        "_price_sum": F.sum("adj_close").over(upto),
        "_price_count": F.count("adj_close").over(upto),
    })


def moving_average_expr(rows: int) -> Column:
    """Mean of the trailing ``rows`` adj_close values, truncated to six places.

    Needs the columns of :func:`running_totals`. NULL unless all ``rows`` rows
    exist and carry a price: the count skips NULLs, so a full count proves both.
    """
    back_sum = F.coalesce(F.lag("_price_sum", rows).over(by_symbol()), F.lit(0))
    back_count = F.coalesce(F.lag("_price_count", rows).over(by_symbol()), F.lit(0))
    full = (F.col("_price_count") - back_count) == rows
    return F.when(full, truncate_decimal((F.col("_price_sum") - back_sum) / F.lit(rows), 6).cast(PRICE))


def momentum_expr(rows: int = MOMENTUM_ROWS) -> Column:
    back = previous_close(rows)
    return F.when((back > 0) & F.col("adj_close").isNotNull(), ratio_minus_one("adj_close", back))


def validity_flag_exprs() -> list[Column]:
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return [
        flag((o > 0) & (h > 0) & (lo > 0) & (c > 0)).alias("valid_price_values"),
        flag(v >= 0).alias("valid_volume"),
        flag(lo <= h).alias("valid_high_low"),
        flag((lo <= o) & (o <= h)).alias("valid_open_range"),
        flag((lo <= c) & (c <= h)).alias("valid_close_range"),
    ]


def _with_previous(core: DataFrame) -> DataFrame:
    return core.withColumn("previous_adj_close", previous_close(1))


def daily_returns(core: DataFrame) -> DataFrame:
    """Simple daily return of the adjusted close for every core bar."""
    return _with_previous(core).select(
        "symbol", "trade_date", "adj_close", "previous_adj_close",
        daily_return_expr().alias("daily_return"),
    )


def log_returns(core: DataFrame) -> DataFrame:
    """Natural-log daily return of the adjusted close for every core bar."""
    return _with_previous(core).select(
        "symbol", "trade_date", "adj_close", "previous_adj_close",
        log_return_expr().alias("log_return"),
    )


def rolling_volatility(core: DataFrame, rows: int = VOLATILITY_ROWS) -> DataFrame:
    """Sample standard deviation of the non-NULL log returns in the trailing ``rows`` rows.

    NULL below two observations; no other warm-up rule and no annualizing.
    """
    logs = log_returns(core)
    return logs.select(
        "symbol", "trade_date", "log_return",
        F.stddev_samp("log_return").over(trailing(rows)).alias(f"rolling_{rows}d_volatility"),
    )


def moving_averages(core: DataFrame, windows: Sequence[int] = AVERAGE_ROWS) -> DataFrame:
    """Trailing moving averages of the adjusted close (default 20 and 50 rows)."""
    return running_totals(core).select(
        "symbol", "trade_date", "adj_close",
        *[moving_average_expr(n).alias(f"moving_{n}d_average") for n in windows],
    )


def momentum_signals(core: DataFrame, rows: int = MOMENTUM_ROWS) -> DataFrame:
    """``adj_close / (adj_close rows back) - 1`` for every core bar."""
    return core.select("symbol", "trade_date", "adj_close", momentum_expr(rows).alias(f"momentum_{rows}d"))


def data_quality_flags(core: DataFrame, threshold: float = LARGE_MOVE_THRESHOLD) -> DataFrame:
    """Per core bar: five validity flags, the daily return and the large-move flag."""
    return _with_previous(core).select(
        "symbol", "trade_date", *validity_flag_exprs(),
        daily_return_expr().alias("daily_return"),
        large_move_expr(threshold).alias("large_daily_move_flag"),
    )


def large_daily_moves(core: DataFrame, threshold: float = LARGE_MOVE_THRESHOLD) -> DataFrame:
    """Bars whose adjusted close moved by more than ``threshold`` from the previous row."""
    return (
        _with_previous(core)
        .where(large_move_expr(threshold) == 1)
        .select(
            "symbol", "trade_date", "previous_adj_close", "adj_close",
            daily_return_expr().alias("daily_return"),
        )
    )


BAR_METRIC_COLUMNS = [
    "symbol", "trade_date", "adj_close", "previous_adj_close", "daily_return", "log_return",
    "rolling_20d_volatility", "moving_20d_average", "moving_50d_average", "momentum_20d",
    *VALIDITY_FLAGS, "large_daily_move_flag",
]


def bar_metrics_wide(core: DataFrame, *carried: str) -> DataFrame:
    """Every per-bar metric and quality flag in one row per core bar, after them the ``carried`` columns of ``core``.

    One exchange on ``symbol`` and one sort serve all window expressions; the
    volatility is a second window over the first one's output on the same
    specification, which Spark evaluates without another shuffle.
    """
    first = running_totals(core).select(
        "symbol", "trade_date", "adj_close",
        previous_close(1).alias("previous_adj_close"),
        moving_average_expr(20).alias("moving_20d_average"),
        moving_average_expr(50).alias("moving_50d_average"),
        momentum_expr(MOMENTUM_ROWS).alias("momentum_20d"),
        *validity_flag_exprs(), *carried,
    )
    second = first.select(
        "*",
        daily_return_expr().alias("daily_return"),
        log_return_expr().alias("log_return"),
        large_move_expr().alias("large_daily_move_flag"),
    )
    third = second.withColumn(
        "rolling_20d_volatility", F.stddev_samp("log_return").over(trailing(VOLATILITY_ROWS))
    )
    return third.select(*BAR_METRIC_COLUMNS, *carried)
