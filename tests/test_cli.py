"""The command line drives the same jobs as the library."""

from pathlib import Path

import pytest

from barkeep.cli import main
from barkeep.sources.store import PriceStore


def test_import_merge_and_report(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    store_dir = f"{scratch}/store"
    assert main(["import", store_dir, tables]) == 0
    assert main(["merge", store_dir, "--now", "2026-07-06T00:00:00"]) == 0
    store = PriceStore(spark, store_dir)
    assert store.merge_runs().where("status = 'SUCCESS'").count() >= 1
    assert main(["ingest-range", store_dir, f"{tables}/vendor_bars.parquet", "--source", "atlas_feed",
                 "--tickers", "NONE_SUCH", "--start", "2026-01-01", "--end", "2026-07-01"]) == 0
    assert main(["compact", store_dir]) == 0
    assert store.merge_runs().where("status = 'SUCCESS'").count() >= 1
    out = f"{scratch}/top"
    assert main(["report", "staging_top_daily_returns", tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_sql_over_views(spark, scratch, data_root):
    out = f"{scratch}/sql"
    query = "SELECT symbol, count(*) AS n FROM daily_returns WHERE daily_return > 0 GROUP BY symbol"
    assert main(["sql", query, f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_reports_and_sql_read_a_store(spark, scratch, data_root):
    tables, store_dir = f"{data_root}/sf0.001", f"{scratch}/store"
    main(["import", store_dir, tables, "--link"])
    main(["merge", store_dir, "--now", "2026-07-06T00:00:00"])
    core = PriceStore(spark, store_dir).core()
    assert main(["report", "top_daily_returns", store_dir, "--k", "3", "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 3
    symbol = core.agg({"symbol": "min"}).first()[0]
    assert main(["report", "symbol_metric_history", store_dir, "--symbol", symbol, "--out", f"{scratch}/one"]) == 0
    assert spark.read.parquet(f"{scratch}/one").count() == core.where(core.symbol == symbol).count()
    assert main(["sql", "SELECT count(*) AS n FROM daily_returns", store_dir, "--out", f"{scratch}/n"]) == 0
    assert spark.read.parquet(f"{scratch}/n").first()["n"] == core.count() > spark.read.parquet(f"{tables}/price_core.parquet").count()
    with pytest.raises(SystemExit, match="takes no k"):
        main(["report", "latest_prices", store_dir, "--k", "3"])


def test_load_config_from_csv(spark, scratch):
    path = Path(scratch) / "sources.csv"
    path.write_text("source,priority,is_active,description\nfeed_one,1,true,first\nfeed_two,2,,\n")
    assert main(["load-config", f"{scratch}/store", str(path)]) == 0
    assert {tuple(r)[:3] for r in PriceStore(spark, f"{scratch}/store").config().collect()} == {("feed_one", 1, True), ("feed_two", 2, True)}
