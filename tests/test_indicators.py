"""Parameters and edges of the indicator, risk, coverage and history reports, on hand-built bars."""

import datetime as dt
import math

import pytest

from barkeep.operators import coverage, indicators, metrics, reconcile, screens
from tests.builders import config, core_rows, staging

DAY = dt.date(2026, 1, 5)


def test_risk_report_cuts_period_and_symbols(spark):
    core = core_rows(spark, "AA", [500, 100, 120, 60, 90, 120, 900]).unionByName(core_rows(spark, "aa", [1, 2])).unionByName(core_rows(spark, "B", [1]))
    rows = indicators.risk_return_report(core, " AA , B", dt.date(2026, 1, 6), dt.date(2026, 1, 13), 0.02).collect()
    assert [r["symbol"] for r in rows] == ["AA"]  # B has no price in the period, and aa is another symbol
    r = rows[0]
    assert (r["first_date"], r["last_date"], r["n_returns"]) == (dt.date(2026, 1, 6), dt.date(2026, 1, 12), 4)
    assert r["cumulative_return"] == pytest.approx(0.2) and r["max_drawdown"] == -0.5
    assert (r["peak_date"], r["trough_date"]) == (dt.date(2026, 1, 7), dt.date(2026, 1, 8))
    assert r["sharpe_ratio"] == pytest.approx((252 * math.log(1.2) / 4 - 0.02) / r["annual_volatility"])


def test_risk_report_without_falls_or_returns(spark):
    r = indicators.risk_return_report(core_rows(spark, "A", [None, 0, 5])).first()
    assert (r["n_returns"], r["annual_volatility"], r["sharpe_ratio"], r["max_drawdown"]) == (0, None, None, 0.0)
    assert r["peak_date"] == r["trough_date"] == r["first_date"] == dt.date(2026, 1, 7)


def test_indicators_skip_bars_without_a_price(spark):
    prices = [10 + (i * 7) % 5 for i in range(30)]
    plain = indicators.technical_indicators(core_rows(spark, "A", prices)).orderBy("trade_date").collect()
    gap = indicators.technical_indicators(core_rows(spark, "A", [*prices[:17], None, *prices[17:]])).orderBy("trade_date").collect()
    assert gap[17]["rsi_14"] is gap[17]["macd"] is gap[17]["macd_signal"] is None
    assert [r["macd"] for r in gap if r["adj_close"] is not None] == [r["macd"] for r in plain]
    assert plain[13]["rsi_14"] is None and 0 < plain[14]["rsi_14"] < 100
    still = indicators.technical_indicators(core_rows(spark, "A", [5] * 20)).orderBy("trade_date").collect()[-1]
    assert (still["rsi_14"], still["macd"], still["bollinger_upper"]) == (None, 0.0, 5.0)


def test_missing_days_by_share_of_trading_symbols(spark):
    full = core_rows(spark, "A", range(1, 11)).unionByName(core_rows(spark, "B", range(1, 11)))
    core = full.where(~((full.symbol == "B") & full.trade_date.isin(dt.date(2026, 1, 7), dt.date(2026, 1, 8), dt.date(2026, 1, 16))))
    staged = staging(spark, [(i, 1, "B", dt.date(2026, 1, 8), 1, 1, 1, 1, 1, 1, "any", dt.datetime(2026, 2, 1)) for i in (1, 2)])
    found = coverage.missing_bar_ranges(core, staged).orderBy("gap_start").collect()
    assert [tuple(r) for r in found] == [
        ("B", dt.date(2026, 1, 7), dt.date(2026, 1, 8), 2, 1, False), ("B", dt.date(2026, 1, 16), dt.date(2026, 1, 16), 1, 0, True),
    ]
    assert coverage.missing_bar_ranges(core, staged, share=0.6).isEmpty()  # days with one of two symbols are no market days


def test_history_follows_priority_and_returning_values(spark):
    at = lambda hour: dt.datetime(2026, 1, 6, hour)
    bar = lambda row, price, source, hour: (row, row, "A", DAY, price, price, price, price, price, 1, source, at(hour))
    rows = [bar(1, 5, "second", 1), bar(2, 6, "first", 2), bar(3, 9, "second", 3), bar(4, 7, "first", 4), bar(5, 6, "first", 4), bar(6, 6, "off", 5), bar(7, 8, "first", 6), bar(8, 6, "first", 7)]
    sources = config(spark, [("first", 1, True), ("second", 2, True), ("off", 3, False)])
    found = reconcile.preferred_bar_history(staging(spark, rows), sources).orderBy("version").collect()
    assert [(r["version"], r["valid_from"], r["valid_to"], int(r["close"])) for r in found] == [
        (1, at(1), at(2), 5), (2, at(2), at(6), 6), (3, at(6), at(7), 8), (4, at(7), None, 6),
    ]


def test_symbol_history_is_exact_numbered_and_empty_for_an_absent_symbol(spark):
    core = core_rows(spark, "AB", [1, 2, 3]).unionByName(core_rows(spark, "ab", [7, 8]))
    rows = screens.symbol_metric_history(core, "AB").orderBy("position").collect()
    assert [(r["position"], int(r["adj_close"]), r["daily_return"]) for r in rows] == [(1, 1, None), (2, 2, 1.0), (3, 3, 0.5)]
    assert screens.symbol_metric_history(core, "A").isEmpty()
    assert rows[0].asDict().keys() >= set(metrics.BAR_METRIC_COLUMNS)
