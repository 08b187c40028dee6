"""Merge laws on random small tables, checked against a brute-force merge written in plain Python."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barkeep.operators import reconcile
from barkeep.schemas import CORE, SOURCE_PRIORITY, STAGING

NOW = dt.datetime(2026, 7, 6)
BASE = dt.datetime(2026, 1, 1)
SOURCES = ["s1", "s2", "s3", "gone"]
KEYS = [("A", dt.date(2026, 3, d)) for d in (2, 3)] + [("B", dt.date(2026, 3, 2))]

config_st = st.lists(
    st.tuples(st.sampled_from(SOURCES[:3]), st.booleans()), min_size=1, max_size=3, unique_by=lambda t: t[0]
).map(lambda rows: [(s, i + 1, a) for i, (s, a) in enumerate(rows)])
staged_st = st.lists(
    st.tuples(st.sampled_from(KEYS), st.sampled_from(SOURCES), st.integers(0, 3), st.integers(1, 3),
              st.one_of(st.none(), st.integers(1, 9))),
    max_size=12,
)
core_st = st.lists(
    st.tuples(st.sampled_from(SOURCES), st.integers(0, 3), st.one_of(st.none(), st.integers(1, 9))),
    min_size=len(KEYS), max_size=len(KEYS),
).flatmap(lambda rows: st.lists(st.booleans(), min_size=len(KEYS), max_size=len(KEYS)).map(
    lambda keep: [(k, *r) for k, r, y in zip(KEYS, rows, keep) if y]))


def _frames(spark, cfg, staged, core):
    c = spark.createDataFrame([(s, p, a, None) for s, p, a in cfg], SOURCE_PRIORITY)
    rows = []
    for i, ((sym, day), src, hour, batch, adj) in enumerate(staged):
        v = Decimal(i + 1)
        rows.append((i + 1, batch, sym, day, v, v, v, v, None if adj is None else Decimal(adj), i, src, BASE + dt.timedelta(hours=hour)))
    s = spark.createDataFrame(rows, STAGING)
    k = spark.createDataFrame([
        (sym, day, Decimal(0), Decimal(0), Decimal(0), Decimal(0), None if adj is None else Decimal(adj), 0, src,
         BASE + dt.timedelta(hours=hour), BASE, BASE)
        for (sym, day), src, hour, adj in core
    ], CORE)
    return c, s, k


def _brute_force(cfg, staged, core):
    prio = {s: p for s, p, _ in cfg}
    active = {s for s, _, a in cfg if a}
    best = {}
    for i, (key, src, hour, batch, adj) in enumerate(staged):
        if src not in active:
            continue
        rank = (-prio[src], hour, batch, i + 1)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, src, hour, i + 1)
    out = {key: (src, hour) for key, src, hour, adj in core}
    updated = inserted = 0
    for key, (rank, src, hour, rid) in best.items():
        if key not in out:
            out[key] = (src, hour)
            inserted += 1
            continue
        cur_src, cur_hour = out[key]
        if cur_src in prio and (prio[src] < prio[cur_src] or (prio[src] == prio[cur_src] and hour > cur_hour)):
            out[key] = (src, hour)
            updated += 1
    scope = sum(1 for _, src, *_ in staged if src in active)
    return out, (len(staged), scope, len(best), updated, inserted)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(cfg=config_st, staged=staged_st, core=core_st)
def test_merge_matches_brute_force(spark, cfg, staged, core):
    c, s, k = _frames(spark, cfg, staged, core)
    want, counts = _brute_force(cfg, staged, core)
    nxt = reconcile.upsert_core_prices(k, s, c, NOW)
    got = {(r["symbol"], r["trade_date"]): (r["source"], int((r["ingested_at"] - BASE).total_seconds() // 3600))
           for r in nxt.collect()}
    assert got == want
    m = reconcile.upsert_metrics(k, s, c).first()
    assert tuple(m) == counts
    assert m["rows_inserted"] + m["rows_updated"] <= m["best_rows_selected"] <= m["rows_in_staging_scope"] <= m["rows_in_staging_total"]
    assert nxt.count() >= k.count()  # core never shrinks
    again = reconcile.upsert_core_prices(nxt, s, c, NOW + dt.timedelta(hours=1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, nxt.collect()))  # a rerun changes nothing
    spread = reconcile.upsert_core_prices(k.repartition(3), s.repartition(5), c, NOW)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, nxt.collect()))
