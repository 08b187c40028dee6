"""Ready-to-run jobs over a folder of tables.

Each function links the folder's tables into a fresh store inside the
session's shared checkpoint folder (``spark.checkpoint.dir``) -- read in
place, never copied or written -- runs one job against it exactly as a
deployment would, and returns what the job wrote, read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.plans import config as config_plan
from barkeep.plans import daily, distributions, ingest, merge, metric_store, recovery, views, withdrawal
from barkeep.plans.reports import RUN_TIME
from barkeep.session import work_folder
from barkeep.sources.store import PriceStore
from barkeep.sources.tables import TableFolder
from barkeep.streaming import bar_metrics
from barkeep.streaming import jobs as streams

SCOPED_SOURCE = "harbor_data"
"""Source filter of the scoped merge run: a mid-priority feed, so scoping shows which keys it may claim."""

REFRESH_FROM = dt.date(2026, 4, 1)
"""First trade date recomputed by the incremental metric refresh."""

RANGE_SOURCE = "atlas_feed"
RANGE = (dt.date(2026, 1, 1), dt.date(2026, 7, 1))


def _store(spark: SparkSession, root: str, name: str, tables: tuple[str, ...] = PriceStore.STORED) -> PriceStore:
    return PriceStore.create_from_tables(spark, work_folder(spark, name), root, tables)


def upsert_core_prices(spark: SparkSession, root: str) -> DataFrame:
    """Merge all staging into core at the default run time; the new core."""
    store = _store(spark, root, "upsert")
    merge.run_merge(store, RUN_TIME)
    return store.core()


def upsert_core_prices_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Merge only the staged rows of one source; the new core."""
    store = _store(spark, root, "upsert-scoped")
    merge.run_merge(store, RUN_TIME, source=SCOPED_SOURCE)
    return store.core()


def upsert_fixed_priority(spark: SparkSession, root: str) -> DataFrame:
    """Merge without configuration, the default preferred source first; the new core."""
    store = _store(spark, root, "upsert-fixed", ("price_staging", "price_core", "merge_runs"))
    merge.run_merge(store, RUN_TIME, preferred="atlas_feed")
    return store.core()


def rebuild_core_from_staging(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild core from all staged history into a new table; the rebuilt table."""
    store = _store(spark, root, "rebuild", ("price_staging", "source_priority"))
    version = merge.rebuild_core(store, RUN_TIME)
    from barkeep.schemas import CORE

    return store.read_version("price_core_rebuild", CORE, version)


def load_source_config(spark: SparkSession, root: str) -> DataFrame:
    """Validate the folder's source configuration and make it current; the loaded rows."""
    store = _store(spark, root, "config", ("source_priority",))
    try:
        return config_plan.load_source_config(store, TableFolder(spark, root).source_priority)
    except config_plan.ConfigRejected:
        return store.config().limit(0)


def bar_metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    """Compute and store every per-bar metric; the stored table."""
    store = _store(spark, root, "metrics", ("price_core",))
    return metric_store.write_metrics(store)


def incremental_metric_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store all metrics, then recompute those dated on or after the refresh date; the refreshed rows."""
    store = _store(spark, root, "metrics-refresh", ("price_core",))
    metric_store.write_metrics(store)
    return metric_store.refresh_metrics(store, REFRESH_FROM)


def register_price_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the nine views and count each through SQL."""
    t = TableFolder(spark, root)
    names = views.register_price_views(t.price_core, t.batch_runs, t.merge_runs)
    return views.view_inventory(spark, names)


def _first_landing(vendor_rows: DataFrame) -> int | None:
    first = ingest.landing_order(vendor_rows).orderBy("first_landed", "landing_id").select("landing_id").first()
    return None if first is None else first["landing_id"]


def ingest_landed_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the first landing in landed order; the staging rows it appended (none when rejected)."""
    store = _store(spark, root, "ingest-one")
    vendor_rows = TableFolder(spark, root).vendor_bars
    landing = _first_landing(vendor_rows)
    if landing is None:
        return store.staging().limit(0)
    try:
        staged, _ = ingest.ingest_landed_batch(store, vendor_rows, landing, RUN_TIME)
    except ingest.LandingRejected:
        return store.staging().limit(0)
    return staged.rows_frame(store)


def ingest_all_landings(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landing in landed order, merging after each; the final core."""
    store = _store(spark, root, "ingest-all")
    ingest.ingest_all_landings(store, TableFolder(spark, root).vendor_bars, RUN_TIME)
    return store.core()


def daily_market_update(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landing, bring the stored metrics up to date; each symbol's newest bar with its metrics."""
    store = _store(spark, root, "daily")
    return daily.update_market(store, TableFolder(spark, root).vendor_bars, RUN_TIME)


def close_interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    """Finish what interrupted runs had staged and give each its final status; one row a run closed."""
    return recovery.close_interrupted_runs(_store(spark, root, "close-runs"), RUN_TIME)


def withdraw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Take every failed batch back out of staging and core; one row a core bar that it had supplied."""
    return withdrawal.withdraw_batches(_store(spark, root, "withdraw"), RUN_TIME)


def ingest_ticker_range(spark: SparkSession, root: str) -> DataFrame:
    """Stage one feed's landed bars of every core symbol for the first half of 2026 as one batch and merge."""
    store = _store(spark, root, "ingest-range")
    t = TableFolder(spark, root)
    universe = t.price_core.select(F.col("symbol").alias("ticker"))
    try:
        staged, _ = ingest.ingest_ticker_range(store, t.vendor_bars, RANGE_SOURCE, universe, *RANGE, RUN_TIME)
    except ingest.LandingRejected:
        return store.staging().limit(0)
    return staged.rows_frame(store)


def stage_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Append every valid landing to staging as its own batch; the appended rows."""
    store = _store(spark, root, "stage", ("price_staging", "batch_runs"))
    staged = ingest.stage_landed_bars(store, TableFolder(spark, root).vendor_bars, RUN_TIME)
    return staged.rows_frame(store)


def stream_stage_landings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's landed vendor files into staging; the appended rows."""
    store = _store(spark, root, "stream-stage", ("price_staging", "batch_runs"))
    before = store.staging_high_marks()[0]
    streams.stream_stage_landings(
        store, root, f"{store.root}/_checkpoints/stage", RUN_TIME, pattern="vendor_bars*.parquet"
    )
    return store.staging().where(F.col("batch_id") > F.lit(before))


def stream_close_landings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's landed vendor files, closing a landing after ten quiet minutes; every part and its status."""
    store = _store(spark, root, "stream-close", ("price_staging", "batch_runs"))
    streams.stream_stage_landings(
        store, root, f"{store.root}/_checkpoints/close", RUN_TIME, pattern="vendor_bars*.parquet", quiet=streams.QUIET
    )
    return streams.landing_parts(store)


def stream_upsert_core(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's staged rows into core, merging per micro-batch; the final core."""
    store = _store(spark, root, "stream-upsert", ("price_core", "source_priority", "merge_runs"))
    streams.stream_upsert_core(
        store, root, f"{store.root}/_checkpoints/upsert", RUN_TIME, pattern="price_staging*.parquet"
    )
    return store.core()


def stream_batch_run_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's batch log into the batch-state table; the final state."""
    store = PriceStore(spark, work_folder(spark, "stream-state"))
    streams.stream_batch_run_state(store, root, f"{store.root}/_checkpoints/state", pattern="batch_runs*.parquet")
    return streams.read_batch_state(store)


def stream_bar_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's core bars into a table of per-bar metrics; all its rows."""
    store = PriceStore(spark, work_folder(spark, "stream-metrics"))
    bar_metrics.stream_bar_metrics(store, root, f"{store.root}/_checkpoints/metrics", pattern="price_core*.parquet")
    return bar_metrics.read_streamed_metrics(store)


def return_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Store metrics and monthly return sketches; the quantiles of every symbol and of the market over all months."""
    store = _store(spark, root, "distributions", ("price_core",))
    distributions.update_sketches(store)
    return distributions.return_distributions(store)
