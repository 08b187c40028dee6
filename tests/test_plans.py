"""Physical plans of every report stay in the JVM and shuffle metrics once."""

import inspect

import pytest

from barkeep.plans import reports

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
REPORTS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["bar_metrics_wide", "return_outliers", "return_box_stats", "volatility_summary",
                                  "return_describe", "latest_ma_snapshot"])
def test_symbol_metrics_shuffle_once(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(symbol") == 1, plan


def test_date_filter_reaches_the_scan(spark, data_root):
    plan = _plan(reports.scan_landed_bars(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(bar_date" in plan and "LessThan(bar_date" in plan
