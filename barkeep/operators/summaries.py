"""Per-symbol distribution summaries of returns and volatility.

Each summary groups by ``symbol`` right after the metric windows, which are
already hash-partitioned on ``symbol``, so no further shuffle is planned. The
exact quantiles keep one symbol's returns in memory: at most one value per
trading day. :func:`approx_return_quartiles` uses Spark's streaming quantile
sketch instead, whose state is fixed in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators import metrics

WHISKER = 1.5
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000 per symbol


def return_describe(core: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles and max of daily returns."""
    r = metrics.daily_returns(core)
    q = F.percentile("daily_return", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        r.groupBy("symbol")
        .agg(
            F.count("daily_return").alias("count"),
            F.avg("daily_return").alias("mean"),
            F.stddev_samp("daily_return").alias("std"),
            F.min("daily_return").alias("min"),
            q.alias("q"),
            F.max("daily_return").alias("max"),
        )
        .select(
            "symbol", "count", "mean", "std", "min",
            F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max",
        )
    )


def _with_box(core: DataFrame, whis: float) -> DataFrame:
    """Non-NULL daily returns with their symbol's quartiles and whiskers on every row.

    Quartiles and whiskers are whole-partition window aggregates over the
    same ``symbol`` partitioning the returns already have, so box stats and
    outliers need one shuffle and no join.
    """
    r = metrics.daily_returns(core).where(F.col("daily_return").isNotNull())
    whole = Window.partitionBy("symbol")
    q = F.percentile("daily_return", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(whole)
    with_q = r.select("symbol", "trade_date", "daily_return", q.alias("q")).select(
        "symbol", "trade_date", "daily_return",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    ret = F.col("daily_return")
    low = F.min(F.when(ret >= F.col("q1") - F.lit(whis) * iqr, ret)).over(whole)
    high = F.max(F.when(ret <= F.col("q3") + F.lit(whis) * iqr, ret)).over(whole)
    return with_q.select(
        "*", iqr.alias("iqr"),
        F.least(low, F.col("q1")).alias("whisker_low"),
        F.greatest(high, F.col("q3")).alias("whisker_high"),
    )


def return_box_stats(core: DataFrame, whis: float = WHISKER) -> DataFrame:
    """Quartiles and whiskers per symbol, as a box plot draws them."""
    box = _with_box(core, whis)
    cols = ["q1", "median", "q3", "iqr", "whisker_low", "whisker_high"]
    return box.groupBy("symbol").agg(*[F.first(c).alias(c) for c in cols])


def return_outliers(core: DataFrame, whis: float = WHISKER) -> DataFrame:
    """Daily returns strictly outside their symbol's whiskers."""
    ret = F.col("daily_return")
    return (
        _with_box(core, whis)
        .where((ret < F.col("whisker_low")) | (ret > F.col("whisker_high")))
        .select("symbol", "trade_date", "daily_return", "whisker_low", "whisker_high")
    )


def volatility_summary(core: DataFrame) -> DataFrame:
    """Mean, sample deviation and maximum of rolling volatility per symbol, warm-up values included."""
    v = metrics.rolling_volatility(core)
    c = "rolling_20d_volatility"
    return v.groupBy("symbol").agg(
        F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.max(c).alias("max")
    )


def approx_return_quartiles(core: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of daily returns per symbol from a fixed-size sketch."""
    r = metrics.daily_returns(core).where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.25, 0.5, 0.75], accuracy)
    return (
        r.groupBy("symbol")
        .agg(F.count("daily_return").alias("n"), q.alias("q"))
        .select(
            "symbol", "n",
            F.col("q")[0].alias("approx_q1"), F.col("q")[1].alias("approx_median"), F.col("q")[2].alias("approx_q3"),
        )
    )
