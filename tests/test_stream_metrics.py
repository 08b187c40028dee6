"""Metrics of a stream of bars equal a full computation over the same bars."""

import random

import pytest

from barkeep.operators import metrics
from barkeep.operators.sql import duckdb_statement
from barkeep.plans import jobs
from barkeep.sources.store import PriceStore
from barkeep.streaming import bar_metrics
from tests.builders import core_rows
from tests.duckdb_check import compare


def _bars(spark):
    draw = random.Random(4)
    price = lambda: draw.choice([None, 0, *[round(draw.uniform(5, 50), 6) for _ in range(12)]])
    long, short = [price() for _ in range(130)], [price() for _ in range(7)]
    return core_rows(spark, "LONG", long).unionByName(core_rows(spark, "SHORT", short)).cache()


def _arrive(bars, folder):
    bars.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_metrics_over_files_and_a_restart_equal_a_full_computation(spark, scratch):
    bars, folder, store = _bars(spark), f"{scratch}/bars", PriceStore(spark, f"{scratch}/store")
    days = ["2026-01-05", "2026-01-08", "2026-03-02", "2026-03-03", "2026-06-01", "2027-01-01"]
    for n, (start, end) in enumerate(zip(days, days[1:])):
        _arrive(bars.where(f"trade_date >= '{start}' and trade_date < '{end}'"), folder)
        if n != 1:  # two files wait for the third run
            bar_metrics.stream_bar_metrics(store, folder, f"{scratch}/checkpoint", max_files=1)
    assert _rows(bar_metrics.read_streamed_metrics(store)) == _rows(metrics.bar_metrics_wide(bars))
    assert bar_metrics.late_bars(store).isEmpty()


def test_late_bars_are_set_aside_and_change_nothing(spark, scratch):
    bars, folder, store = _bars(spark), f"{scratch}/bars", PriceStore(spark, f"{scratch}/store")
    run = lambda: bar_metrics.stream_bar_metrics(store, folder, f"{scratch}/checkpoint")
    late = "trade_date in ('2026-01-06', '2026-02-10')"
    for part in (f"trade_date < '2026-03-02' and not {late}", f"trade_date >= '2026-03-02' or {late}"):
        _arrive(bars.where(part), folder)
        run()
    assert _rows(bar_metrics.read_streamed_metrics(store)) == _rows(metrics.bar_metrics_wide(bars.where(f"not {late}")))
    # The short symbol has no bar in February.
    assert _rows(bar_metrics.late_bars(store).select("symbol", "trade_date")) == _rows(bars.where(late).select("symbol", "trade_date"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_table_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert not compare(jobs.stream_bar_metrics(spark, root), duckdb_statement("bar_metrics_wide"), root)
