"""Data quality: health checks, flag counts and the declared rules of each table.

Parquet tables accept NOT NULL, key and CHECK declarations without enforcing
them, so the rules are operators that list violating rows. Writers call them
before writing and refuse the write when they return anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.columns import broken_rules, trim_blanks
from barkeep.operators import metrics

QUALITY_CHECKS = [
    ("Price Validation", "valid_price_values", 0),
    ("Volume Validation", "valid_volume", 0),
    ("High/Low Validation", "valid_high_low", 0),
    ("Open Range Validation", "valid_open_range", 0),
    ("Close Range Validation", "valid_close_range", 0),
    ("Large Daily Moves", "large_daily_move_flag", 1),
]
"""The six checks reported by :func:`quality_summary`: name, flag column and the flagged value."""

STAGING_REQUIRED = [
    "row_id", "batch_id", "symbol", "trade_date", "open", "high", "low", "close", "volume", "source", "ingested_at",
]
SYMBOL_MAX = 20
SOURCE_MAX = 40
PROCEDURE_MAX = 128
DESCRIPTION_MAX = 255
ERROR_MAX = 4000
RUN_STATUSES = ("STARTED", "SUCCESS", "FAILED")


def fails_a_check() -> Column:
    """True for a bar whose flags show a failed validity check or a large daily move."""
    bad = F.col("large_daily_move_flag") == 1
    for name in metrics.VALIDITY_FLAGS:
        bad = bad | (F.col(name) == 0)
    return bad


def health_check(core: DataFrame) -> DataFrame:
    """Core bars failing any validity check or flagged as a large daily move."""
    return metrics.data_quality_flags(core).where(fails_a_check())


def quality_summary(core: DataFrame) -> DataFrame:
    """Always six rows: each quality check and the number of core bars it flags."""
    flags = metrics.data_quality_flags(core)
    counts = flags.agg(*[
        F.count_if(F.col(column) == value).alias(f"c{i}") for i, (_, column, value) in enumerate(QUALITY_CHECKS)
    ])
    stack = F.array(*[
        F.struct(F.lit(name).alias("quality_check"), F.col(f"c{i}").cast("long").alias("flagged_records"))
        for i, (name, _, _) in enumerate(QUALITY_CHECKS)
    ])
    return counts.select(F.inline(stack))


def staging_constraint_violations(staging: DataFrame) -> DataFrame:
    """One row per staging row and broken rule (NOT NULL and length limits)."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in STAGING_REQUIRED]
    rules += [
        ("symbol_length", F.length("symbol") > SYMBOL_MAX),
        ("source_length", F.length("source") > SOURCE_MAX),
    ]
    return staging.select("row_id", F.explode(broken_rules(*rules)).alias("rule"))


def breaks_staging(normalized: Column) -> Column:
    """Whether a landed row, converted to the staging columns in struct ``normalized``, could not be staged.

    Besides the rules for landed rows this covers values that the conversion
    turns into NULL, such as an infinite price or one too large for its type.
    """
    given = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "source")
    missing = F.array_contains(F.array(*[normalized[c].isNull() for c in given if c in STAGING_REQUIRED]), True)
    too_long = (F.length(normalized["symbol"]) > SYMBOL_MAX) | (F.length(normalized["source"]) > SOURCE_MAX)
    return missing | F.coalesce(too_long, F.lit(False)) | (F.size(landed_rules()) > 0)


def _repeated(df: DataFrame, table: str, key_name: str, parts: list[str], text: Column) -> DataFrame:
    """Key values of ``parts`` on more than one row; ``text`` renders a key value as a string."""
    present = F.lit(True)
    for p in parts:
        present = present & F.col(p).isNotNull()
    return (
        df.where(present)
        .groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), text.alias("key_value"), "n")
    )


def key_violations(staging: DataFrame, core: DataFrame, config: DataFrame) -> DataFrame:
    """Key values that occur on more than one row of staging, core or the configuration."""
    core_key = F.concat_ws("|", F.col("symbol"), F.date_format("trade_date", "yyyy-MM-dd"))
    return (
        _repeated(staging, "price_staging", "row_id", ["row_id"], F.col("row_id").cast("string"))
        .unionByName(_repeated(core, "price_core", "symbol,trade_date", ["symbol", "trade_date"], core_key))
        .unionByName(_repeated(config, "source_priority", "source", ["source"], F.col("source")))
        .unionByName(_repeated(config, "source_priority", "priority", ["priority"], F.col("priority").cast("string")))
    )


def _counts_negative(columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | (F.col(c) < 0)
    return out


def _common_run_rules() -> list[tuple[str, Column]]:
    return [
        ("status", ~F.coalesce(F.col("status").isin(*RUN_STATUSES), F.lit(False))),
        ("error_length", F.length("error_message") > ERROR_MAX),
    ]


def run_log_constraint_violations(batch_runs: DataFrame, merge_runs: DataFrame) -> DataFrame:
    """Rows of the batch and merge logs that break their declared rules; repeats count once."""
    finished_early = F.col("finished_at") < F.col("started_at")
    b_rules = _common_run_rules() + [
        ("source_length", F.length("source") > SOURCE_MAX),
        ("negative_count", _counts_negative(["rows_inserted"])),
        ("finished_before_start", finished_early),
    ]
    counts = ["rows_in_staging_total", "rows_in_staging_scope", "best_rows_selected", "rows_inserted", "rows_updated"]
    m_rules = _common_run_rules() + [
        ("procedure_length", F.length("procedure_name") > PROCEDURE_MAX),
        ("filter_length", (F.length("symbol_filter") > SYMBOL_MAX) | (F.length("source_filter") > SOURCE_MAX)),
        ("negative_count", _counts_negative(counts)),
        ("finished_before_start", finished_early),
    ]
    b = batch_runs.select(
        F.lit("batch_runs").alias("table_name"), F.col("batch_id").alias("run_id"), "status",
        F.explode(broken_rules(*b_rules)).alias("rule"),
    )
    m = merge_runs.select(
        F.lit("merge_runs").alias("table_name"), "run_id", "status",
        F.explode(broken_rules(*m_rules)).alias("rule"),
    )
    return b.unionByName(m).dropDuplicates()


def landed_rules() -> Column:
    """Names of the staging rules a landed vendor row breaks."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    symbol = trim_blanks("ticker")
    return broken_rules(
        ("open_missing", missing("open")),
        ("high_missing", missing("high")),
        ("low_missing", missing("low")),
        ("close_missing", missing("close")),
        ("volume_missing", F.col("volume").isNull()),
        ("symbol_empty", F.length(symbol) == 0),
        ("symbol_length", F.length(symbol) > SYMBOL_MAX),
    )


def landed_bar_violations(vendor: DataFrame) -> DataFrame:
    """Per landing, raw ticker, bar date and rule: the number of landed rows breaking it."""
    return (
        vendor.select("landing_id", "ticker", "bar_date", F.explode(landed_rules()).alias("rule"))
        .groupBy("landing_id", "ticker", "bar_date", "rule")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rejected_landings(vendor: DataFrame) -> DataFrame:
    """Landing ids with at least one violating row (each landing is accepted or rejected whole)."""
    return vendor.where(F.size(landed_rules()) > 0).select("landing_id").distinct()


def config_violations(config: DataFrame) -> DataFrame:
    """Rules a new source configuration breaks: one row per broken rule and offending value."""
    per_row = config.select(
        F.col("source").alias("value"),
        F.explode(broken_rules(
            ("source_missing", F.col("source").isNull() | (F.length("source") == 0)),
            ("source_length", F.length("source") > SOURCE_MAX),
            ("priority_invalid", F.col("priority").isNull() | (F.col("priority") <= 0)),
            ("description_length", F.length("description") > DESCRIPTION_MAX),
        )).alias("rule"),
    )
    dup_source = (
        config.where(F.col("source").isNotNull()).groupBy("source").count().where("count > 1")
        .select(F.col("source").alias("value"), F.lit("source_repeated").alias("rule"))
    )
    dup_priority = (
        config.where(F.col("priority").isNotNull()).groupBy("priority").count().where("count > 1")
        .select(F.col("priority").cast("string").alias("value"), F.lit("priority_repeated").alias("rule"))
    )
    return per_row.unionByName(dup_source).unionByName(dup_priority)


def price_spikes(core: DataFrame, side: int = 10, limit: int = 5) -> DataFrame:
    """Prices further from the median of their neighbours than ``limit`` times the median distance within the window.

    The window holds the price and up to ``side`` known ones before and after it.
    Twice the medians are whole sums of prices, so the test is exact; with a
    spread of 0 any price but the median is a spike. Rows without an adjusted
    close are skipped.
    """
    near = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-side, side)
    known = core.where(F.col("adj_close").isNotNull()).select("symbol", "trade_date", "adj_close", F.collect_list("adj_close").over(near).alias("prices"))
    n = F.size("prices")

    def middle_two(values: Column) -> Column:
        ordered = F.sort_array(values)
        return F.get(ordered, F.floor((n - 1) / 2)) + F.get(ordered, F.floor(n / 2))

    distance = lambda price, twice: F.abs(price * 2 - twice)
    twice = known.withColumn("twice", middle_two(F.col("prices")))
    # Spark moves the filter below these columns and puts their expressions in. As an argument the median is then
    # worked out once a row; inside the function it would be once for every price of the window.
    spread = twice.withColumn("spread", middle_two(F.zip_with("prices", F.array_repeat("twice", n), distance)))
    return spread.where(distance(F.col("adj_close"), F.col("twice")) * 2 > F.col("spread") * limit).select(
        "symbol", "trade_date", "adj_close", (F.col("twice").cast("double") / 2).alias("window_median"),
        (F.col("spread").cast("double") / 4).alias("window_spread"),
    )
