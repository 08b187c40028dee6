"""Price spikes against medians worked out by hand, and how often the query works them out."""

import re
from statistics import median

from pyspark.sql import functions as F

from barkeep.operators import quality
from tests.builders import core_rows


def by_hand(rows, side, limit):
    """Symbol, date and both medians of the spikes in rows of symbol, date and price."""
    found = []
    for symbol in {r[0] for r in rows}:
        known = sorted((date, price) for s, date, price in rows if s == symbol and price is not None)
        for i, (date, price) in enumerate(known):
            near = [p for _, p in known[max(i - side, 0) : i + side + 1]]
            middle = median(near)
            spread = median(abs(p - middle) for p in near)
            if abs(price - middle) > limit * spread:
                found.append((symbol, date, float(middle), float(spread)))
    return found


def test_spikes_with_missing_repeated_and_odd_prices(spark):
    rising = core_rows(spark, "RISE", [10, 11, None, 12, 90, 13, 12, 14, 0, 15, -7, 16, 17])
    flat = core_rows(spark, "FLAT", [5, 5, 5, 6, 5, 5])
    nameless = core_rows(spark, "NONE", [1, 2, 50, 3, 2, None]).withColumn("symbol", F.lit(None).cast("string"))
    core = rising.unionByName(flat).unionByName(flat).unionByName(nameless).unionByName(core_rows(spark, "LONE", [3]))
    rows = [tuple(r) for r in core.select("symbol", "trade_date", "adj_close").collect()]
    for side, limit in ((10, 5), (2, 3), (1, 0)):
        found = quality.price_spikes(core, side, limit).drop("adj_close").collect()
        assert found and sorted(map(str, map(tuple, found))) == sorted(map(str, by_hand(rows, side, limit)))


def test_medians_are_not_worked_out_for_every_price_of_a_window(spark):
    plan = quality.price_spikes(core_rows(spark, "PLAN", [1, 2, 3]))._jdf.queryExecution().optimizedPlan().toString()
    # What follows "lambdafunction(" up to its arguments runs once an element.
    bodies = re.findall(r"lambdafunction\((.*?), lambda ", plan)
    assert bodies and not any("sort_array" in body for body in bodies), plan
