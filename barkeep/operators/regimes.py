"""Divide price histories into calm and turbulent periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.operators.metrics import log_returns

MIN_ROWS = 20
PENALTY = 15.0
LEAST_VARIANCE = 1e-8


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _squares(series: Column) -> Column:
    """Sum of the squared returns of a series."""
    return F.aggregate(series, F.lit(0.0), lambda total, r: total + r["log_return"] * r["log_return"])


def _best_cuts(series: Column, min_rows: int, penalty: float) -> Column:
    """Where the runs of the cheapest cut begin, and the length of the series at the end."""
    n = F.size(series)
    sums = F.aggregate(series, F.array(F.lit(0.0)), lambda s, r: F.concat(s, F.array(F.element_at(s, -1) + r["log_return"] * r["log_return"])))
    entry = lambda cost, start: F.struct(cost.alias("cost"), start.cast("int").alias("start"))
    # Beginnings shorter than a run can't be cut, but for the empty one, which costs nothing.
    short = F.array(entry(F.lit(0.0), F.lit(0)), *[entry(F.lit(float("inf")), F.lit(0))] * (min_rows - 1))

    def longer(s: Column):
        def add(best: Column, end: Column) -> Column:
            def run(start: Column) -> Column:
                size = end - start
                mean = F.greatest((F.get(s, end) - F.get(s, start)) / size, F.lit(LEAST_VARIANCE))
                return entry(F.get(best, start)["cost"] + size * F.log(mean) + F.lit(float(penalty)), start)

            return F.concat(best, F.array(F.array_min(F.transform(F.sequence(F.lit(0), end - min_rows), run))))

        return add

    best = _once(sums, lambda s: F.aggregate(F.sequence(F.lit(min_rows), n), short, longer(s)))
    back = lambda b: F.aggregate(
        F.sequence(F.lit(1), n), F.array(n),
        lambda cuts, _: F.when(F.element_at(cuts, -1) > 0, F.concat(cuts, F.array(F.get(b, F.element_at(cuts, -1))["start"]))).otherwise(cuts),
    )
    return F.reverse(_once(best, back))


def volatility_regimes(core: DataFrame, min_rows: int = MIN_ROWS, penalty: float = PENALTY) -> DataFrame:
    """The periods between changes of each symbol's volatility, by penalised likelihood.

    Returns are cut into runs of at least ``min_rows`` so that the sum of
    ``n ln(mean square) + penalty`` is least; the best cut of each beginning of the
    series is found from those of shorter ones. A higher penalty finds fewer
    changes. Rows without a log return are skipped, and symbols with fewer than
    ``min_rows`` others are left out. A symbol's series has one entry a trading
    day; the work grows with its square.
    """
    returns = log_returns(core).where(F.col("log_return").isNotNull())
    series = returns.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("trade_date", "log_return"))).alias("series"))

    def runs(cuts: Column) -> Column:
        def describe(i: Column) -> Column:
            start, end = F.get(cuts, i - 1), F.get(cuts, i)
            part = F.slice("series", start + 1, end - start)
            return F.struct(
                i.cast("int").alias("regime"), F.get("series", start)["trade_date"].alias("start_date"), F.get("series", end - 1)["trade_date"].alias("end_date"),
                (end - start).cast("long").alias("n_returns"), F.sqrt(_squares(part) / (end - start)).alias("volatility"),
            )

        return F.transform(F.sequence(F.lit(1), F.size(cuts) - 1), describe)

    long_enough = series.where(F.size("series") >= min_rows)
    return long_enough.select("symbol", F.inline(_once(_best_cuts(F.col("series"), min_rows, penalty), runs)))
