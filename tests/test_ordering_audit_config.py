"""Distributed numbering, approximate quartiles, run-log rules, configuration loads and plan shapes."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barkeep.functions.ordering import assign_ids, number_rows, top_k
from barkeep.operators import metrics, reconcile, summaries
from barkeep.plans import config as config_plan
from barkeep.schemas import SOURCE_PRIORITY
from barkeep.sources.store import PriceStore
from tests.builders import config, core_rows


def test_number_rows_matches_sorting_on_the_driver(spark):
    random.seed(7)
    vals = [(i, random.choice([None, *range(40)]), random.random()) for i in range(3000)]
    df = spark.createDataFrame(vals, "id long, g int, x double").repartition(7)
    order = [F.col("g").desc_nulls_last(), F.col("x").asc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in number_rows(df, order).collect()}
    expect = sorted(vals, key=lambda v: (v[1] is None, -(v[1] or 0), v[2], v[0]))
    assert [got[v[0]] for v in expect] == list(range(1, 3001))


def test_assign_ids_are_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=6).withColumn("k", F.col("id") % 3)
    out, total = assign_ids(df, "rid", 101)
    ids = sorted(r["rid"] for r in out.collect())
    assert total == 1000 and ids == list(range(101, 1101))


def test_top_k_with_ties(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "id long, v long")
    rows = top_k(df, 7, [F.col("v").desc(), F.col("id").asc()]).collect()
    assert [(r["id"], r["position"]) for r in rows] == [(4, 1), (9, 2), (14, 3), (19, 4), (24, 5), (29, 6), (34, 7)]


def test_approx_quartiles_within_rank_error(spark):
    random.seed(3)
    prices = [100 + random.randint(-30, 30) for _ in range(400)]
    core = core_rows(spark, "APPX", prices)
    returns = sorted(r["daily_return"] for r in metrics.daily_returns(core).collect() if r["daily_return"] is not None)
    got = summaries.approx_return_quartiles(core).first()
    n = len(returns)
    assert got["n"] == n
    for p, col in [(0.25, "approx_q1"), (0.5, "approx_median"), (0.75, "approx_q3")]:
        target, slack = math.ceil(p * n), math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(returns) if v == got[col]]
        assert any(abs(r - target) <= slack for r in ranks)


def test_config_load_validates_before_replacing(spark, scratch):
    store = PriceStore(spark, scratch)
    good = spark.createDataFrame([("a", 1, None, None), ("b", 2, False, "x")], SOURCE_PRIORITY)
    loaded = {r["source"]: r["is_active"] for r in config_plan.load_source_config(store, good).collect()}
    assert loaded == {"a": True, "b": False}
    bad = spark.createDataFrame([("a", 1, True, None), ("a ", 1, True, None)], SOURCE_PRIORITY)
    with pytest.raises(config_plan.ConfigRejected):
        config_plan.load_source_config(store, bad)
    assert {r["source"] for r in store.config().collect()} == {"a", "b"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_metrics_shuffle_once_and_stay_in_the_jvm(spark):
    core = core_rows(spark, "PLAN", list(range(1, 80)))
    plan = _plan(metrics.bar_metrics_wide(core))
    assert plan.count("Exchange hashpartitioning(symbol") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_best_rows_combine_before_the_shuffle(spark):
    stage = spark.createDataFrame([], "row_id long, batch_id long, symbol string, trade_date date, open decimal(18,6), "
                                  "high decimal(18,6), low decimal(18,6), close decimal(18,6), adj_close decimal(18,6), "
                                  "volume long, source string, ingested_at timestamp_ntz")
    cfg = config(spark, [("a", 1, True)])
    plan = _plan(reconcile.best_staging_rows(stage, cfg))
    assert "BroadcastHashJoin" in plan
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(symbol" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])  # below the shuffle
    summary = _plan(reconcile.key_summary(reconcile.rank_by_config(stage, cfg)))
    assert "partial_max" in summary


def test_number_rows_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "id long")
    assert number_rows(empty, [F.col("id")]).count() == 0
    one = spark.createDataFrame([(5,)], "id long")
    assert [tuple(r) for r in number_rows(one, [F.col("id")]).collect()] == [(5, 1)]


def test_merge_counters_read_only_rank_columns(spark, data_root):
    from barkeep.sources.tables import TableFolder

    t = TableFolder(spark, f"{data_root}/sf0.001")
    plan = _plan(reconcile.upsert_metrics(t.price_core, t.price_staging, t.source_priority))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert len(schemas) >= 2
    for schema in schemas:
        assert "open" not in schema and "adj_close" not in schema, schema
