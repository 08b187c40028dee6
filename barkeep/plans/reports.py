"""Ready-to-run analyses over a folder of tables, one function per report.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected. Parameters take the defaults a daily
run uses; the operators in :mod:`barkeep.operators` accept any other value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators import audit, coverage, feeds, horizons, indicators, metrics, patterns, peers, quality, reconcile, regimes, reliability, screens, summaries
from barkeep.sources import vendor
from barkeep.sources.store import StoreTables, open_tables
from barkeep.sources.tables import TableFolder

RUN_TIME = dt.datetime(2026, 7, 6, 0, 0, 0)
"""Default run time for merge reports: after every stamp in a year of daily data ending mid-2026."""


def _t(spark: SparkSession, root: str) -> TableFolder | StoreTables:
    return open_tables(spark, root)


# -- metrics over core -------------------------------------------------------

def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_returns(_t(spark, root).price_core)


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    return metrics.log_returns(_t(spark, root).price_core)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rolling_volatility(_t(spark, root).price_core)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return metrics.moving_averages(_t(spark, root).price_core)


def momentum_signals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.momentum_signals(_t(spark, root).price_core)


def bar_metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    return metrics.bar_metrics_wide(_t(spark, root).price_core)


def data_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    return metrics.data_quality_flags(_t(spark, root).price_core)


def large_daily_moves(spark: SparkSession, root: str, threshold: float = metrics.LARGE_MOVE_THRESHOLD) -> DataFrame:
    return metrics.large_daily_moves(_t(spark, root).price_core, threshold)


# -- quality -----------------------------------------------------------------

def health_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.health_check(_t(spark, root).price_core)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_summary(_t(spark, root).price_core)


def staging_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.staging_constraint_violations(_t(spark, root).price_staging)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.key_violations(t.price_staging, t.price_core, t.source_priority)


def run_log_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.run_log_constraint_violations(t.batch_runs, t.merge_runs)


def landed_bar_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.landed_bar_violations(_t(spark, root).vendor_bars)


# -- screens -----------------------------------------------------------------

def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return screens.latest_prices(_t(spark, root).price_core)


def latest_ma_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return screens.latest_ma_snapshot(_t(spark, root).price_core)


def bullish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return screens.bullish_snapshot(_t(spark, root).price_core)


def ma_crossover_screen(spark: SparkSession, root: str) -> DataFrame:
    return screens.ma_crossover_screen(_t(spark, root).price_core)


def first_bullish_history(spark: SparkSession, root: str) -> DataFrame:
    return screens.first_bullish_history(_t(spark, root).price_core)


def momentum_ranking(spark: SparkSession, root: str) -> DataFrame:
    return screens.momentum_ranking(_t(spark, root).price_core)


def top_momentum_history(spark: SparkSession, root: str) -> DataFrame:
    return screens.top_momentum_history(_t(spark, root).price_core)


def top_daily_returns(spark: SparkSession, root: str, k: int = screens.DEFAULT_TOP_K) -> DataFrame:
    return screens.top_daily_returns(_t(spark, root).price_core, k)


def top_volatility(spark: SparkSession, root: str, k: int = screens.DEFAULT_TOP_K) -> DataFrame:
    return screens.top_volatility(_t(spark, root).price_core, k)


def positive_momentum(spark: SparkSession, root: str) -> DataFrame:
    return screens.positive_momentum(_t(spark, root).price_core)


def symbol_metric_history(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """History of one symbol, by default the one with the most core bars (the benchmark symbol in a typical feed)."""
    core = _t(spark, root).price_core
    if symbol is None:
        busiest = core.groupBy("symbol").count().orderBy(F.col("count").desc(), F.col("symbol")).select("symbol").first()
        symbol = busiest["symbol"] if busiest else ""
    return screens.symbol_metric_history(core, symbol)


# -- summaries ---------------------------------------------------------------

def return_describe(spark: SparkSession, root: str) -> DataFrame:
    return summaries.return_describe(_t(spark, root).price_core)


def return_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.return_box_stats(_t(spark, root).price_core)


def return_outliers(spark: SparkSession, root: str) -> DataFrame:
    return summaries.return_outliers(_t(spark, root).price_core)


def volatility_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.volatility_summary(_t(spark, root).price_core)


def approx_return_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_return_quartiles(_t(spark, root).price_core)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    return indicators.technical_indicators(_t(spark, root).price_core)


def risk_return_report(
    spark: SparkSession, root: str, symbols: str | None = None, start: dt.date | None = None, end: dt.date | None = None,
    risk_free: float = 0.0,
) -> DataFrame:
    return indicators.risk_return_report(_t(spark, root).price_core, symbols, start, end, risk_free)


def missing_bar_ranges(spark: SparkSession, root: str, share: float = 0.5) -> DataFrame:
    t = _t(spark, root)
    return coverage.missing_bar_ranges(t.price_core, t.price_staging, share)


# -- reconciliation ----------------------------------------------------------

def preferred_bar_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.preferred_bar_history(t.price_staging, t.source_priority)


def active_source_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.active_source_rows(t.price_staging, t.source_priority)


def best_staging_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.best_staging_rows(t.price_staging, t.source_priority)


def staging_top_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Largest daily gains straight from staging: reconcile, compute returns, take the top ten."""
    t = _t(spark, root)
    bars = reconcile.best_staging_rows(t.price_staging, t.source_priority)
    return screens.top_daily_returns(bars)


def upsert_updates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.upsert_updates(t.price_core, t.price_staging, t.source_priority)


def upsert_inserts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.upsert_inserts(t.price_core, t.price_staging, t.source_priority)


def upsert_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.upsert_metrics(t.price_core, t.price_staging, t.source_priority)


def equal_timestamp_blocks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.equal_timestamp_blocks(t.price_core, t.price_staging, t.source_priority)


def core_rebuild_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.core_rebuild_drift(t.price_core, t.price_staging, t.source_priority)


# -- feed monitoring ---------------------------------------------------------

def ingestion_lateness(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingestion_lateness(_t(spark, root).price_staging)


def source_disagreements(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.source_disagreements(t.price_staging, t.source_priority)


def source_win_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.source_win_share(t.price_staging, t.price_core, t.source_priority)


def source_reliability(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reliability.source_reliability(t.price_staging, t.source_priority)


# -- longer horizons ---------------------------------------------------------

def period_bars(spark: SparkSession, root: str) -> DataFrame:
    return horizons.period_bars(_t(spark, root).price_core)


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    return horizons.crossover_backtest(_t(spark, root).price_core)


def volatility_regimes(spark: SparkSession, root: str, min_rows: int = regimes.MIN_ROWS, penalty: float = regimes.PENALTY) -> DataFrame:
    return regimes.volatility_regimes(_t(spark, root).price_core, min_rows, penalty)


def price_patterns(spark: SparkSession, root: str, pattern: str = patterns.FALL_AND_RECOVERY) -> DataFrame:
    return patterns.price_patterns(_t(spark, root).price_core, pattern)


def similar_symbols(spark: SparkSession, root: str, k: int = peers.PEERS, min_days: int = peers.MIN_DAYS) -> DataFrame:
    return peers.similar_symbols(_t(spark, root).price_core, k, min_days)


def price_spikes(spark: SparkSession, root: str, side: int = 10, limit: int = 5) -> DataFrame:
    return quality.price_spikes(_t(spark, root).price_core, side, limit)


# -- run audit ---------------------------------------------------------------

def batch_run_state(spark: SparkSession, root: str) -> DataFrame:
    return audit.batch_run_state(_t(spark, root).batch_runs)


def merge_run_state(spark: SparkSession, root: str) -> DataFrame:
    return audit.merge_run_state(_t(spark, root).merge_runs)


def batch_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.batch_run_summary(_t(spark, root).batch_runs)


def merge_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.merge_run_summary(_t(spark, root).merge_runs)


def batch_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.batch_log_reconciliation(t.batch_runs, t.price_staging)


def unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.unfinished_runs(t.batch_runs, t.merge_runs)


# -- landed vendor files -----------------------------------------------------

DEFAULT_RANGE = (dt.date(2026, 1, 1), dt.date(2026, 7, 1))


def scan_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of every symbol already in core, over the first half of 2026.

    The ticker list is the core symbol universe, passed as a DataFrame so it
    stays distributed.
    """
    t = _t(spark, root)
    universe = t.price_core.select(F.col("symbol").alias("ticker"))
    return vendor.scan_landed_bars(t.vendor_bars, universe, *DEFAULT_RANGE)


def normalize_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    return vendor.normalize_vendor_bars(_t(spark, root).vendor_bars)
