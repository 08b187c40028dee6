"""Per-bar metrics on small hand-built series with NULL and zero prices, gaps and warm-up."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from barkeep.operators import metrics, screens
from tests.builders import core_rows


def _by_date(df, col):
    return [r[col] for r in df.orderBy("trade_date").collect()]


def test_returns_volatility_and_large_moves(spark):
    core = core_rows(spark, "EDGE", [100, 130, 91, None, 100, 0, 50, 70])
    wide = metrics.bar_metrics_wide(core).orderBy("trade_date").collect()
    daily = [r["daily_return"] for r in wide]
    expected = [None, 0.3, -0.3, None, None, -1.0, None, 0.4]
    for got, want in zip(daily, expected):
        assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12)
    logs = [None if r["log_return"] is None else round(r["log_return"], 6) for r in wide]
    assert logs == [None, 0.262364, -0.356675, None, None, None, None, 0.336472]
    vols = [None if r["rolling_20d_volatility"] is None else round(r["rolling_20d_volatility"], 6) for r in wide]
    assert vols == [None, None, 0.437727, 0.437727, 0.437727, 0.437727, 0.437727, 0.380604]
    # exactly 30% up and down is not a large move; -100% and +40% are
    assert [r["large_daily_move_flag"] for r in wide] == [0, 0, 0, 0, 0, 1, 0, 1]


def test_warm_up_rows(spark):
    core = core_rows(spark, "RAMP", list(range(1, 61)))
    ma = metrics.moving_averages(core).orderBy("trade_date").collect()
    first20 = next(i for i, r in enumerate(ma) if r["moving_20d_average"] is not None)
    first50 = next(i for i, r in enumerate(ma) if r["moving_50d_average"] is not None)
    assert (first20, ma[first20]["moving_20d_average"]) == (19, Decimal("10.500000"))
    assert (first50, ma[first50]["moving_50d_average"]) == (49, Decimal("25.500000"))
    mom = metrics.momentum_signals(core).orderBy("trade_date").collect()
    first = next(i for i, r in enumerate(mom) if r["momentum_20d"] is not None)
    assert first == 20 and math.isclose(mom[first]["momentum_20d"], 20.0)


def test_calendar_gap_changes_nothing(spark):
    plain = metrics.bar_metrics_wide(core_rows(spark, "GAP", list(range(1, 61))))
    gapped = metrics.bar_metrics_wide(core_rows(spark, "GAP", list(range(1, 61)), gap_after=30))
    cols = [c for c in plain.columns if c != "trade_date"]
    a = [tuple(r[c] for c in cols) for r in plain.orderBy("trade_date").collect()]
    b = [tuple(r[c] for c in cols) for r in gapped.orderBy("trade_date").collect()]
    assert a == b


def test_average_truncates_toward_zero(spark):
    # 20 prices summing to 200.000019: the exact mean 10.00000095 truncates to 10.000000
    prices = [Decimal("10")] * 19 + [Decimal("10.000019")]
    core = core_rows(spark, "TRUNC", prices)
    last = metrics.moving_averages(core).orderBy(F.col("trade_date").desc()).first()
    assert last["moving_20d_average"] == Decimal("10.000000")


def test_latest_snapshot_pairs_newest_date_with_older_average(spark):
    core = core_rows(spark, "LAST", list(range(1, 61)) + [None])
    snap = screens.latest_ma_snapshot(core).first()
    assert snap["moving_20d_average"] == Decimal("50.500000")
    assert snap["moving_50d_average"] == Decimal("35.500000")
    assert screens.bullish_snapshot(core).count() == 1
    assert screens.ma_crossover_screen(core).count() == 0  # newest row has no averages


def test_no_bullish_symbol_gives_empty_history(spark):
    core = core_rows(spark, "DOWN", list(range(60, 0, -1)))
    assert screens.first_bullish_history(core).count() == 0
