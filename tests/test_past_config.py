"""Ranking by the configuration of a row's time against plain Python, with ties and gaps."""

import datetime as dt
import random

from barkeep.operators import reconcile
from barkeep.plans import config as configs
from barkeep.sources.store import PriceStore
from tests.builders import T0, config, staging

HOUR = dt.timedelta(hours=1)
LOADS = [
    (2, [("quay", 1, True), ("pier", 2, True)]),
    (5, [("quay", 7, True), ("pier", 3, False), ("lock", 4, True)]),
    (5, [("quay", 9, True), ("pier", 5, True)]),  # at the same time as the one before, and lacks a source
    (8, []),
    (9, [("lock", 1, True), ("quay", 2, True)]),
]


def _winner(rows):
    best = {}
    for row in rows:
        number, batch, symbol, *_, source, stamp = row
        held = [sources for hour, sources in LOADS if T0 + hour * HOUR <= stamp]
        priority = {s: p for s, p, active in held[-1] if active}.get(source) if held else None
        if priority is not None:
            rank = (-priority, stamp, batch, number)
            best[symbol] = max(best.get(symbol, (rank, source)), (rank, source))
    return {symbol: (source, stamp, -priority) for symbol, ((priority, stamp, *_), source) in best.items()}


def test_winners_by_the_configuration_of_their_time(spark, scratch):
    draw, day = random.Random(2), dt.date(2026, 4, 15)
    rows = [
        (n, n // 9, f"S{draw.randrange(60)}", day, 1, 1, 1, 1, 1, 5, draw.choice(["quay", "pier", "lock", "none"]), T0 + draw.randrange(12) * HOUR)
        for n in range(250)
    ]
    store = PriceStore(spark, scratch)
    for hour, sources in LOADS:
        configs.load_source_config(store, config(spark, sources), T0 + hour * HOUR)
    got = reconcile.best_rows_by_past_config(staging(spark, rows), configs.config_history(store)).collect()
    assert {r["symbol"]: (r["source"], r["ingested_at"], r["source_priority"]) for r in got} == _winner(rows)
    assert len(got) == len({r["symbol"] for r in got})
