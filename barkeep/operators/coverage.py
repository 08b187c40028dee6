"""Which market days each symbol lacks in core, and whether staging could fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.columns import exact_decimal

TRADING_SPAN = 30  # calendar days, the bar's own included, for which a bar counts its symbol as trading


def market_calendar(bars: DataFrame, share: float = 0.5) -> DataFrame:
    """One row per trade date of ``bars`` (``symbol``, ``trade_date``), with the market days around it.

    ``is_market`` marks the dates on which at least ``share`` of the trading
    symbols have a bar. ``number`` counts the market days up to the date,
    ``before`` and ``after`` are the nearest ones on either side, ``newest`` the
    last of all. A bar's span ends where the next one of its symbol begins, so
    spans are counted by where they start and end; after that there is one row
    per calendar day, which the windows without a partition hold.
    """
    following = F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date"))
    spans = bars.withColumn("next", following).where("next is null or next > trade_date")
    end = F.least(F.date_add("trade_date", TRADING_SPAN), "next")
    changes = spans.select(F.inline(F.array(
        F.struct(F.col("trade_date").alias("trade_date"), F.lit(1).alias("change"), F.lit(1).alias("bar")),
        F.struct(end.alias("trade_date"), F.lit(-1).alias("change"), F.lit(0).alias("bar")),
    )))
    days = changes.groupBy("trade_date").agg(F.sum("change").alias("change"), F.sum("bar").alias("bars"))
    in_order = Window.orderBy("trade_date")
    market = F.col("bars") >= F.sum("change").over(in_order) * exact_decimal(share)
    marked = days.withColumn("is_market", market).where("bars > 0").withColumn("day", F.when(F.col("is_market"), F.col("trade_date")))
    return marked.select(
        "trade_date", "is_market", F.count("day").over(in_order).alias("number"),
        F.max("day").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("day").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
        F.max("day").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("newest"),
        F.count("day").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("numbers"),
    )


def missing_bar_ranges(core: DataFrame, staging: DataFrame, share: float = 0.5) -> DataFrame:
    """One row per symbol and run of market days after its first bar on which core has no bar of it.

    ``staged_days`` counts the days that staging has from any source;
    ``open_ended`` marks runs that reach the newest market day. The calendar is
    broadcast: it never has more rows than there are calendar days.
    """
    bars = core.select("symbol", "trade_date").where("symbol is not null and trade_date is not null")
    calendar = F.broadcast(market_calendar(bars, share))
    own = Window.partitionBy("symbol").orderBy("trade_date")
    # Bars on other dates don't break a run, but a symbol's first bar starts its history on any date.
    ends = bars.join(calendar, "trade_date").withColumn("place", F.row_number().over(own)).where("is_market or place = 1")
    following = lambda name: F.lead(name).over(own)
    gaps = (
        ends.withColumns({"next_number": F.coalesce(following("number"), F.col("numbers") + 1), "until": following("before")})
        .select(
            "symbol", F.col("after").alias("gap_start"), F.coalesce("until", "newest").alias("gap_end"),
            (F.col("number") + 1).alias("first"), (F.col("next_number") - 1).alias("last"), "newest",
        ).where("first <= last")
    )
    staged = (
        staging.select("symbol", "trade_date").distinct()
        .join(calendar.where("is_market").select("trade_date", F.col("number").alias("day")), "trade_date").select("symbol", "day", F.lit(1).alias("staged"))
    )
    days = gaps.withColumn("day", F.explode(F.sequence("first", "last"))).join(staged, ["symbol", "day"], "left")
    return days.groupBy("symbol", "gap_start", "gap_end").agg(
        F.count("*").alias("missing_days"), F.count("staged").alias("staged_days"),
        F.first(F.col("gap_end") == F.col("newest")).alias("open_ended"),
    )
