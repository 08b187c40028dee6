"""Stored metrics, their incremental refresh, and the SQL views."""

import datetime as dt

from barkeep.operators import metrics, screens
from barkeep.plans import views
from barkeep.sources.tables import TableFolder


def _rows(df):
    return sorted(tuple(r) for r in df.select(*metrics.BAR_METRIC_COLUMNS).collect())


def test_views_answer_sql_by_name(spark, data_root):
    t = TableFolder(spark, f"{data_root}/sf0.01")
    names = views.register_price_views(t.price_core, t.batch_runs, t.merge_runs)
    assert len(names) == 9
    via_sql = spark.sql("SELECT symbol, trade_date FROM latest_prices")
    direct = screens.latest_prices(t.price_core).select("symbol", "trade_date")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.collect()))
    counts = {r["view_name"]: r["row_count"] for r in views.view_inventory(spark, names).collect()}
    assert counts["daily_returns"] == t.price_core.count()
