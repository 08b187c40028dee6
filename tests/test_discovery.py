"""Source reliability and volatility regimes against planted truths and plain Python."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from barkeep.operators import regimes, reliability
from barkeep.sources.tables import TableFolder
from tests.builders import T0, config, core_rows, staging


def by_hand(rows):
    latest = {}
    for r in rows:
        key = (r["symbol"], r["trade_date"]), r["source"]
        latest[key] = max(latest.get(key, (r["ingested_at"], r["batch_id"], r["row_id"], r["close"])), (r["ingested_at"], r["batch_id"], r["row_id"], r["close"]))
    bars = defaultdict(dict)
    for (bar, source), (*_, close) in latest.items():
        if close > 0:
            bars[bar][source] = float(close)
    bars = [claims for claims in bars.values() if len(claims) > 1]
    sources = sorted({s for claims in bars for s in claims})
    weight = dict.fromkeys(sources, 1.0)
    for _ in range(100):
        off = defaultdict(list)
        for claims in bars:
            estimate = sum(weight[s] * c for s, c in claims.items()) / sum(weight[s] for s in claims)
            for s, c in claims.items():
                off[s].append(abs(c - estimate) / estimate)
        error = {s: sum(x) / len(x) + 1e-9 for s, x in off.items()}
        before, weight = weight, {s: -math.log(e / sum(error.values())) for s, e in error.items()}
        if all(abs(weight[s] - before[s]) <= 1e-6 for s in sources):
            break
    return {s: (len(off[s]), error[s], weight[s]) for s in sources}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_reliability_equals_plain_python(spark, data_root, table):
    t = TableFolder(spark, f"{data_root}/{table}")
    want = by_hand(t.price_staging.collect())
    priority = {r["source"]: (r["priority"], r["is_active"]) for r in t.source_priority.collect()}
    got = reliability.source_reliability(t.price_staging, t.source_priority).collect()
    assert {r["source"] for r in got} == set(want)
    for r in got:
        assert r["n_claims"] == want[r["source"]][0] and (r["priority"], r["is_active"]) == priority.get(r["source"], (None, None))
        assert (r["error"], r["weight"]) == pytest.approx(want[r["source"]][1:], rel=1e-5)


def test_reliability_recovers_planted_errors(spark):
    draw, planted, rows = np.random.default_rng(1), {"close": 0.001, "fair, \"odd\"": 0.01, "far": 0.05}, []
    for bar in range(400):
        true = draw.uniform(50, 150)
        for source, error in planted.items():
            price = round(true * (1 + draw.choice([-1, 1]) * error), 6)
            rows.append((len(rows), 1, f"S{bar}", dt.date(2026, 1, 5), price, price, price, price, price, 1, source, T0))
    got = {r["source"]: r for r in reliability.source_reliability(staging(spark, rows), config(spark, [("far", 1, True)])).collect()}
    # Estimates are drawn a little towards the worse sources.
    assert all(abs(got[s]["error"] - e) < 0.006 for s, e in planted.items())
    assert got["close"]["weight"] > got["fair, \"odd\""]["weight"] > got["far"]["weight"] and got["far"]["priority"] == 1
    assert reliability.source_reliability(staging(spark, rows[:1]), config(spark, [("far", 1, True)])).count() == 0


def least_cost(squares, min_rows, penalty):
    """The least cost over all cuts, tried one by one."""
    n = len(squares)
    run = lambda a, b: (b - a) * math.log(max(sum(squares[a:b]) / (b - a), 1e-8)) + penalty
    best = {0: 0.0}
    for end in range(min_rows, n + 1):
        best[end] = min((best[a] + run(a, end) for a in best if end - a >= min_rows), default=math.inf)
    return best[n], run


def test_regimes_find_planted_changes_at_the_least_cost(spark):
    draw = np.random.default_rng(2)
    steps = np.concatenate([draw.normal(0, s, n) for s, n in ((0.005, 60), (0.05, 40), (0.005, 50))])
    prices = [100.0, *np.round(100 * np.exp(np.cumsum(steps)), 6)]
    prices[30] = None
    core = core_rows(spark, "MOVES", prices).unionByName(core_rows(spark, "SHORT", prices[:20])).unionByName(core_rows(spark, "STILL", [5] * 50))
    got = defaultdict(list)
    for r in regimes.volatility_regimes(core).orderBy("symbol", "regime").collect():
        got[r["symbol"]].append(r)
    assert set(got) == {"MOVES", "STILL"} and len(got["STILL"]) == 1 and got["STILL"][0]["volatility"] == 0
    assert [r["regime"] for r in got["MOVES"]] == [1, 2, 3] and all(abs(r["n_returns"] - n) <= 4 for r, n in zip(got["MOVES"], (58, 40, 50)))
    squares = [math.log(b / a) ** 2 for a, b in zip(prices, prices[1:]) if a and b]
    least, run = least_cost(squares, 20, 15)
    ends = np.cumsum([0, *(r["n_returns"] for r in got["MOVES"])])
    assert ends[-1] == len(squares) and sum(run(a, b) for a, b in zip(ends, ends[1:])) == pytest.approx(least, abs=1e-6)
