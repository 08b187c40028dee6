"""Explicit schemas of the price, configuration and run-log tables.

Every reader passes one of these so no job depends on schema inference.
Prices are ``decimal(18,6)``; stamps are ``timestamp_ntz`` (wall-clock time
without a zone).
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)
NTZ = T.TimestampNTZType()

KEY = ["symbol", "trade_date"]
"""Business key of a daily bar."""

BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "source", "ingested_at"]
"""Columns a merge copies whole from the winning staged row into core."""


def _fields(*spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


STAGING = _fields(
    ("row_id", T.LongType()),
    ("batch_id", T.LongType()),
    ("symbol", T.StringType()),
    ("trade_date", T.DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("adj_close", PRICE),
    ("volume", T.LongType()),
    ("source", T.StringType()),
    ("ingested_at", NTZ),
)

CORE = _fields(
    ("symbol", T.StringType()),
    ("trade_date", T.DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("adj_close", PRICE),
    ("volume", T.LongType()),
    ("source", T.StringType()),
    ("ingested_at", NTZ),
    ("core_created_at", NTZ),
    ("core_last_updated_at", NTZ),
)

SOURCE_PRIORITY = _fields(
    ("source", T.StringType()),
    ("priority", T.IntegerType()),
    ("is_active", T.BooleanType()),
    ("description", T.StringType()),
)

BATCH_RUNS = _fields(
    ("batch_id", T.LongType()),
    ("source", T.StringType()),
    ("status", T.StringType()),
    ("started_at", NTZ),
    ("finished_at", NTZ),
    ("rows_inserted", T.LongType()),
    ("error_message", T.StringType()),
    ("logged_at", NTZ),
)

MERGE_RUNS = _fields(
    ("run_id", T.LongType()),
    ("procedure_name", T.StringType()),
    ("status", T.StringType()),
    ("started_at", NTZ),
    ("finished_at", NTZ),
    ("symbol_filter", T.StringType()),
    ("trade_date_filter", T.DateType()),
    ("source_filter", T.StringType()),
    ("rows_in_staging_total", T.LongType()),
    ("rows_in_staging_scope", T.LongType()),
    ("best_rows_selected", T.LongType()),
    ("rows_inserted", T.LongType()),
    ("rows_updated", T.LongType()),
    ("error_message", T.StringType()),
    ("logged_at", NTZ),
)

VENDOR_BARS = _fields(
    ("landing_id", T.LongType()),
    ("feed", T.StringType()),
    ("ticker", T.StringType()),
    ("bar_date", T.DateType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("adj_close", T.DoubleType()),
    ("volume", T.LongType()),
    ("landed_at", NTZ),
    ("file_name", T.StringType()),
)

TABLES = {
    "price_staging": STAGING,
    "price_core": CORE,
    "source_priority": SOURCE_PRIORITY,
    "batch_runs": BATCH_RUNS,
    "merge_runs": MERGE_RUNS,
    "vendor_bars": VENDOR_BARS,
}
"""Table name -> schema for every table barkeep reads."""

STAGING_COLUMNS = [f.name for f in STAGING.fields]
CORE_COLUMNS = [f.name for f in CORE.fields]
BATCH_RUN_STATE_COLUMNS = [
    "batch_id", "source", "status", "started_at", "finished_at", "rows_inserted", "error_message",
]
MERGE_RUN_STATE_COLUMNS = [f.name for f in MERGE_RUNS.fields if f.name != "logged_at"]
