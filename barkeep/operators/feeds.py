"""Feed monitoring: how late each source delivers and how much of core it wins.

Both reports aggregate staging per source. A single source can hold a large
share of all staged rows, so neither keeps a source's rows together: lateness
quantiles come from an exact histogram of whole days (one row per source and
distinct lateness, combined map-side), and key counts come from a two-level
distinct that is reduced per (source, key) before the per-source count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.columns import exact_decimal
from barkeep.operators import reconcile
from barkeep.schemas import KEY

DISAGREEMENT_TOLERANCE = 0.01

LATENESS_QUANTILES = (("median_days", 0.5), ("p90_days", 0.9))


def _nearest_rank(p: float, cumulative: Column, total: Column, value: Column) -> Column:
    """Smallest value whose cumulative count reaches ``ceil(p * total)``."""
    return F.min(F.when(cumulative >= F.ceil(F.lit(p) * total), value))


def ingestion_lateness(staging: DataFrame) -> DataFrame:
    """Per source: staged rows, same-day rows, median, 90th percentile and maximum lateness in days.

    Lateness is the number of calendar days from ``trade_date`` to the date of
    ``ingested_at``. Quantiles use the nearest-rank rule on whole days.
    """
    late = F.datediff(F.to_date("ingested_at"), F.col("trade_date"))
    hist = staging.groupBy("source", late.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    per_source = Window.partitionBy("source")
    running = Window.partitionBy("source").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        "source", "days", "n",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(per_source).alias("total"),
    )
    return cum.groupBy("source").agg(
        F.max("total").cast("long").alias("staged_rows"),
        F.sum(F.when(F.col("days") == 0, F.col("n")).otherwise(F.lit(0))).cast("long").alias("same_day_rows"),
        F.min("days").alias("min_days"),
        *[_nearest_rank(p, F.col("cum"), F.col("total"), F.col("days")).alias(name) for name, p in LATENESS_QUANTILES],
        F.max("days").alias("max_days"),
    )


def source_win_share(staging: DataFrame, core: DataFrame, config: DataFrame) -> DataFrame:
    """Per source seen in staging, core or the configuration: staged rows and keys, core bars won, share of core."""
    staged = (
        staging.groupBy("source", *KEY).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source").agg(F.sum("n").cast("long").alias("staged_rows"), F.count(F.lit(1)).cast("long").alias("staged_keys"))
    )
    won = core.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("core_bars"))
    cfg = config.select("source", "priority", "is_active")
    out = staged.join(won, "source", "full_outer").join(cfg, "source", "full_outer")
    # one row per source: the total over this small table is every core bar
    out = out.withColumn("all_bars", F.sum(F.coalesce("core_bars", F.lit(0))).over(Window.partitionBy()))
    return out.select(
        "source",
        F.col("priority").isNotNull().alias("configured"),
        "priority", "is_active",
        F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
        F.coalesce("staged_keys", F.lit(0)).cast("long").alias("staged_keys"),
        F.coalesce("core_bars", F.lit(0)).cast("long").alias("core_bars"),
        F.when(F.col("all_bars") > 0, F.coalesce("core_bars", F.lit(0)) / F.col("all_bars")).alias("core_share"),
    )


def source_disagreements(staging: DataFrame, config: DataFrame, tolerance: float = DISAGREEMENT_TOLERANCE) -> DataFrame:
    """Bars where an active source's latest version disagrees with the winning bar.

    Per (symbol, trade_date, source) the latest version (latest ``ingested_at``,
    then highest ``batch_id`` and ``row_id``) is compared with the merge's
    winner for that key; a row is listed when its close differs from the
    winner's by more than ``tolerance`` times the winner's close, decided on
    decimals. Beside a winner that closed at zero or below, every other close
    counts as a disagreement, and the relative difference is NULL. Each source is compared with the winner only, never with every
    other source, so a key yields at most one row per source.
    """
    candidates = reconcile.active_source_rows(staging.select(*reconcile.RANK_COLUMNS, "close"), config)
    latest = candidates.groupBy(*KEY, "source").agg(
        F.max(F.struct("ingested_at", "batch_id", "row_id", "close")).alias("v")
    ).select(*KEY, "source", F.col("v.close").alias("close"))
    winners = reconcile.best_staging_rows(staging.select(*reconcile.RANK_COLUMNS, "close"), config).select(
        *KEY, F.col("source").alias("winner_source"), F.col("close").alias("winner_close")
    )
    gap = F.abs(F.col("close") - F.col("winner_close"))
    return (
        latest.join(winners, KEY)
        .where((F.col("source") != F.col("winner_source")) & (gap > F.greatest("winner_close", F.lit(0)) * exact_decimal(tolerance)))
        .select(
            *KEY, "source", "close", "winner_source", "winner_close",
            F.when(F.col("winner_close") > 0, gap.cast("double") / F.col("winner_close").cast("double")).alias("relative_difference"),
        )
    )
