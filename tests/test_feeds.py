"""Feed reports on hand-built staging: lateness quantiles, win share and disagreements."""

import datetime as dt

from barkeep.operators import feeds
from barkeep.schemas import CORE
from tests.builders import config, staging

DAY = dt.date(2026, 3, 2)


def _at(days, hour=9):
    return dt.datetime(2026, 3, 2, hour) + dt.timedelta(days=days)


# Made-up staged bars: source a arrives 0, 0, 1, 5 and 60 days late; b once a day early (a clock error).
ROWS = [
    (1, 1, "X", DAY, 10, 10, 10, 10, 10, 1, "a", _at(0)),
    (2, 1, "Y", DAY, 10, 10, 10, 10, 10, 1, "a", _at(0, 23)),
    (3, 2, "Z", DAY, 10, 10, 10, 10, 10, 1, "a", _at(1)),
    (4, 3, "W", DAY, 10, 10, 10, 10, 10, 1, "a", _at(5)),
    (5, 4, "V", DAY, 10, 10, 10, 10, 10, 1, "a", _at(60)),
    (6, 5, "X", DAY, 10.2, 10.2, 10.2, 10.2, 10.2, 1, "b", _at(-1)),
    (7, 6, "Y", DAY, 10.05, 10.05, 10.05, 10.05, 10.05, 1, "b", _at(2)),
    (8, 7, "X", DAY, 99, 99, 99, 99, 99, 1, "off", _at(3)),
]


def test_lateness_uses_nearest_rank_on_whole_days(spark):
    got = {r["source"]: tuple(r)[1:] for r in feeds.ingestion_lateness(staging(spark, ROWS)).collect()}
    # a: days 0, 0, 1, 5, 60 -> median is the 3rd value (1), 90th percentile the 5th (60)
    assert got["a"] == (5, 2, 0, 1, 60, 60)
    assert got["b"] == (2, 0, -1, -1, 2, 2)
    assert got["off"] == (1, 0, 3, 3, 3, 3)


def test_disagreements_compare_each_source_with_the_winner(spark):
    cfg = config(spark, [("a", 1, True), ("b", 2, True), ("off", 3, False)])
    got = sorted((r["symbol"], r["source"], r["winner_source"]) for r in
                 feeds.source_disagreements(staging(spark, ROWS), cfg).collect())
    # X: b closes 2% away from a (listed); Y: b is 0.5% away (within 1%); the inactive source is never compared
    assert got == [("X", "b", "a")]


def test_win_share_counts_every_source(spark):
    cfg = config(spark, [("a", 1, True), ("b", 2, True), ("ghost", 9, True)])
    core = spark.createDataFrame([], CORE)
    got = {r["source"]: (r["configured"], r["staged_rows"], r["staged_keys"], r["core_bars"])
           for r in feeds.source_win_share(staging(spark, ROWS), core, cfg).collect()}
    assert got == {"a": (True, 5, 5, 0), "b": (True, 2, 2, 0), "off": (False, 1, 1, 0), "ghost": (True, 0, 0, 0)}


def test_disagreement_with_a_winner_that_closed_at_zero(spark):
    rows = [(1, 1, "X", DAY, 0, 0, 0, 0, 0, 1, "a", _at(0)), (2, 2, "X", DAY, 5, 5, 5, 5, 5, 1, "b", _at(0)), (3, 3, "X", DAY, 0, 0, 0, 0, 0, 1, "c", _at(0))]
    cfg = config(spark, [("a", 1, True), ("b", 2, True), ("c", 3, True)])
    got = [(r["source"], r["relative_difference"]) for r in feeds.source_disagreements(staging(spark, rows), cfg).collect()]
    assert got == [("b", None)]
