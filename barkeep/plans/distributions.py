"""Stored distributions of daily returns, from which any period is answered.

For each month and symbol the store keeps a mergeable quantile sketch of the
daily returns. Quantiles over any months, of one symbol or of the whole market,
come from merging those sketches; no bar is read again. A sketch is tied to the
version of the month's stored metrics it was made from, so an update makes only
the sketches of months whose metrics have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.plans.metric_store import latest_per_month, read_metrics, update_metrics
from barkeep.sources.store import PriceStore

TABLE = "return_sketches"
SCHEMA = T.StructType([
    T.StructField("trade_month", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("symbol", T.StringType()), T.StructField("sketch", T.BinaryType()),
])
SIZE = 800
"""Values that a sketch holds exactly; beyond them its ranks are off by less than 1%."""
QUANTILES = {"p05": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}


def _versions(store: PriceStore) -> DataFrame:
    """The current metrics version of every month: a row per calendar month."""
    return store.spark.createDataFrame(latest_per_month(store), "trade_month string, version int")


def update_sketches(store: PriceStore) -> list[str]:
    """Bring the stored metrics and then the sketches up to the current core; returns the months that got new sketches."""
    update_metrics(store)
    versions = _versions(store)
    made = store.read_appended(TABLE, SCHEMA).select("trade_month", "version").distinct()
    # A month without any return has no sketch and is looked at again.
    months = sorted(r["trade_month"] for r in versions.join(made, ["trade_month", "version"], "left_anti").collect())
    if months:
        returns = read_metrics(store, *months).where("daily_return is not null").select(
            F.date_format("trade_date", "yyyy-MM").alias("trade_month"), "symbol", F.col("daily_return").cast("double").alias("value")
        )
        sketches = returns.groupBy("trade_month", "symbol").agg(F.kll_sketch_agg_double("value", SIZE).alias("sketch"))
        rows = sketches.join(F.broadcast(versions), "trade_month").select(*SCHEMA.names)
        store.append(TABLE, rows.repartitionByRange("trade_month", "symbol"))
    return months


def return_distributions(store: PriceStore, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Number and quantiles of the daily returns of each symbol, and of all together (``symbol`` NULL), in a range of months.

    Months are written like ``2026-04``, both ends belong to the range, and a
    missing end leaves it open. Call :func:`update_sketches` first if core has changed.
    """
    sketches = store.read_appended(TABLE, SCHEMA)
    if first_month is not None:
        sketches = sketches.where(F.col("trade_month") >= first_month)
    if last_month is not None:
        sketches = sketches.where(F.col("trade_month") <= last_month)
    current = sketches.join(F.broadcast(_versions(store)), ["trade_month", "version"], "left_semi")
    merged = current.rollup("symbol").agg(F.kll_merge_agg_double("sketch", SIZE).alias("sketch"), F.count("*").alias("n")).where("n > 0")
    quantile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return merged.select(
        "symbol", F.kll_sketch_get_n_double("sketch").alias("n_returns"), *[quantile(rank).alias(name) for name, rank in QUANTILES.items()]
    )
