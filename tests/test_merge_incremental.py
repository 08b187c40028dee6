"""A merge that folds new staging writes into the kept summary equals one that ranks all staging."""

import datetime as dt
from barkeep.sources.store import PriceStore
from barkeep.sources.tables import read_table

NOW = dt.datetime(2026, 7, 6)


def _store(spark, root, data):
    store = PriceStore(spark, root)
    staged = read_table(spark, data, "price_staging")
    store.append("price_staging", staged.where("batch_id % 3 <> 0"), "early")
    store.write_version("price_core", read_table(spark, data, "price_core"))
    store.write_version("source_priority", read_table(spark, data, "source_priority"))
    return store, staged


def test_replaced_months_are_read_without_the_whole_version(spark, scratch):
    store, schema = PriceStore(spark, f"{scratch}/months"), "symbol string, trade_date date, close int"
    rows = lambda *r: spark.createDataFrame([(s, dt.date(2026, m, 5), c) for s, m, c in r], schema)
    june, july = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    read = lambda months: store.read_version("prices", rows(("A", 6, 1)).schema, months=months)
    closes = lambda months: sorted(r["close"] for r in read(months).collect())
    store.write_version("prices", rows(("A", 6, 1), ("A", 7, 2), ("B", 7, 3)))
    store.write_months("prices", rows(("A", 7, 20), ("B", 7, 30)), [july])
    assert not any("/prices/" in path for path in read([july]).inputFiles())
    assert closes([july]) == [20, 30] and closes([june]) == [1]
    assert closes([june, july]) == closes(None) == [1, 20, 30] and closes([]) == []
