"""Register the price and run-log views for ad hoc SQL.

Each view is a lazy DataFrame registered as a temporary view; ``spark.sql``
over a view plans the same operators as calling them directly, so filters on
``symbol`` still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators import audit, metrics, screens

VIEWS = [
    "latest_prices", "daily_returns", "log_returns", "rolling_volatility", "moving_averages",
    "momentum_signals", "data_quality", "batch_run_summary", "merge_run_summary",
]


def register_price_views(core: DataFrame, batch_runs: DataFrame, merge_runs: DataFrame) -> list[str]:
    """Register the nine views by name; returns their names."""
    frames = {
        "latest_prices": screens.latest_prices(core),
        "daily_returns": metrics.daily_returns(core),
        "log_returns": metrics.log_returns(core),
        "rolling_volatility": metrics.rolling_volatility(core),
        "moving_averages": metrics.moving_averages(core),
        "momentum_signals": metrics.momentum_signals(core),
        "data_quality": metrics.data_quality_flags(core),
        "batch_run_summary": audit.batch_run_summary(batch_runs),
        "merge_run_summary": audit.merge_run_summary(merge_runs),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def view_inventory(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per registered view with its row count, queried through SQL by name."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("long"))


def query_views(spark: SparkSession, core: DataFrame, batch_runs: DataFrame, merge_runs: DataFrame, sql: str) -> DataFrame:
    """Register the nine views, then run ad hoc ``sql`` against them (lazily, like any DataFrame)."""
    register_price_views(core, batch_runs, merge_runs)
    return spark.sql(sql)
