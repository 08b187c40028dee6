"""Quantiles from stored sketches against all returns, also after core has changed."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barkeep.operators import metrics
from barkeep.plans import distributions
from barkeep.sources.store import PriceStore


def _by_hand(core, first="0000", last="9999"):
    values = defaultdict(list)
    for r in metrics.daily_returns(core).where("daily_return is not null").collect():
        if first <= f"{r['trade_date']:%Y-%m}" <= last:
            for symbol in (r["symbol"], None):
                values[symbol].append(float(r["daily_return"]))
    return {symbol: sorted(v) for symbol, v in values.items()}


def _check(df, want, error=0.01):
    got = {r["symbol"]: r for r in df.collect()}
    assert {s: r["n_returns"] for s, r in got.items()} == {s: len(v) for s, v in want.items()}
    for symbol, values in want.items():
        for name, rank in distributions.QUANTILES.items():
            below, upto = (side(values, got[symbol][name]) for side in (bisect.bisect_left, bisect.bisect_right))
            # Up to one value's rank may be lost to rounding.
            assert below - 1 <= (rank + error) * len(values) and upto + 1 >= (rank - error) * len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_period_comes_from_sketches_within_their_error(spark, data_root, scratch, folder):
    store = PriceStore.create_from_tables(spark, scratch, f"{data_root}/{folder}", ("price_core",))
    distributions.update_sketches(store)
    _check(distributions.return_distributions(store), _by_hand(store.core()))
    period = "2025-11", "2026-02"
    _check(distributions.return_distributions(store, *period), _by_hand(store.core(), *period))
    assert distributions.return_distributions(store, "2031-01").isEmpty()


def test_an_update_makes_sketches_of_changed_months_only(spark, data_root, scratch):
    store = PriceStore.create_from_tables(spark, scratch, f"{data_root}/sf0.001", ("price_core",))
    months = distributions.update_sketches(store)
    assert months[0] == "2025-07" and distributions.update_sketches(store) == []
    doubled = F.when(F.col("trade_date") >= "2026-04-20", F.col("adj_close") * 2).otherwise(F.col("adj_close")).cast("decimal(18,6)")
    store.write_version("price_core", store.core().withColumn("adj_close", doubled))
    assert distributions.update_sketches(store) == [m for m in months if m >= "2026-04"]
    _check(distributions.return_distributions(store), _by_hand(store.core()))
