"""Longer horizons: weekly and monthly bars, and what a trading rule would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.columns import ratio_minus_one
from barkeep.operators.metrics import daily_return_expr, moving_average_expr, previous_close, running_totals

PERIODS = ("week", "month")


def period_bars(core: DataFrame) -> DataFrame:
    """One bar a symbol and calendar week (from Monday), and one a symbol and month, with the return on the bar before.

    Days are reduced to weeks and months before the shuffle as far as a task has
    them. ``period_return`` is NULL without a period before, or if either price
    is NULL or the earlier one isn't above 0.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "trade_date").cast("date").alias("period_start")) for p in PERIODS])
    bars = core.select("*", F.inline(starts)).groupBy("period", "symbol", "period_start").agg(
        F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"), F.max_by(F.struct("adj_close"), "trade_date")["adj_close"].alias("adj_close"),
        F.sum("volume").alias("volume"), F.count("*").alias("n_bars"),
    )
    before = F.lag("adj_close").over(Window.partitionBy("period", "symbol").orderBy("period_start"))
    return bars.withColumn("period_return", F.when(before > 0, ratio_minus_one("adj_close", before)))


def crossover_backtest(core: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """What holding each symbol only while its fast average was above its slow one would have earned.

    The averages of one row decide about the next, so a signal never earns its
    own day. Rows count once the row before has both averages. There are no
    trading costs, and a missing return earns nothing.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    averages = running_totals(core).select(
        "symbol", "trade_date", "adj_close", previous_close(1).alias("previous_adj_close"),
        moving_average_expr(fast).alias("fast"), moving_average_expr(slow).alias("slow"),
    )
    days = averages.select(
        "symbol", "trade_date", (F.coalesce(daily_return_expr(), F.lit(0.0)) + 1).alias("growth"),
        (F.lag("fast").over(by_date) > F.lag("slow").over(by_date)).alias("above"),
    )
    held = F.coalesce("above", F.lit(False))
    days = days.select(
        "symbol", "trade_date", "growth", F.col("above").isNotNull().alias("counted"), held.alias("held"),
        (held & ~F.coalesce(F.lag(held).over(by_date), F.lit(False))).alias("entry"), F.when(held, F.col("growth")).otherwise(1.0).alias("earned"),
    )
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    wealth = days.withColumn("wealth", F.product("earned").over(so_far))
    fallen = wealth.withColumn("fall", F.col("wealth") / F.greatest(F.max("wealth").over(so_far), F.lit(1.0)) - 1)
    return fallen.where("counted").groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count("*").alias("days"),
        F.count_if("held").alias("held_days"), F.count_if("entry").alias("entries"), (F.product("earned") - 1).alias("strategy_return"),
        (F.product("growth") - 1).alias("hold_return"), F.least(F.min("fall"), F.lit(0.0)).alias("max_drawdown"),
    )
