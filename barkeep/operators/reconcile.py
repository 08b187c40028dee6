"""Reconciliation: choose one preferred bar per symbol and day and merge it into core.

Ranking rules
    A staged row is a *candidate* when its source equals, exactly, an active
    source in the configuration. Per ``(symbol, trade_date)`` the best
    candidate has the smallest priority number, then the latest
    ``ingested_at``, then the highest ``batch_id``, then the highest
    ``row_id``.

Merge rules
    A key missing from core receives its best candidate. A core row is
    replaced when its source is configured (active or not) and the best
    candidate has a smaller priority number, or the same one and a strictly
    later ``ingested_at``; values are never compared. Rows are never deleted.
    Because an equal stamp keeps the current row, an incremental merge can
    differ from a rebuild (see :func:`equal_timestamp_blocks`).

Plan shape
    The best row per key is ``row_number() == 1`` (or, where counts are
    needed too, ``max(struct(rank, bar))``): either way Spark reduces each key
    to one row per task before the shuffle, so a key that was polled thousands
    of times (the hot benchmark symbol) costs one row per task.
    The configuration is broadcast after a size check. The merge is one full
    outer join on the key between the per-key winners and core; the winners
    are already hash-partitioned on the key, so only core is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.columns import all_same, broadcast_if_small, same, wall_clock
from barkeep.schemas import BAR_VALUES, KEY

PRICE_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
BEST_COLUMNS = [*KEY, "open", "high", "low", "close", "adj_close", "volume", "source", "ingested_at", "source_priority"]
DEFAULT_PREFERRED_SOURCE = "atlas_feed"


# -- ranking -----------------------------------------------------------------

def _config_lookup(config: DataFrame, active_only: bool, name: str) -> DataFrame:
    cfg = config.where(F.col("is_active")) if active_only else config
    return broadcast_if_small(cfg.select("source", F.col("priority").alias(name)))


def rank_by_config(staging: DataFrame, config: DataFrame) -> DataFrame:
    """Staging rows with ``source_priority`` from the active configuration, NULL when not a candidate."""
    return staging.join(_config_lookup(config, True, "source_priority"), "source", "left").select(
        *staging.columns, "source_priority"
    )


def rank_by_past_config(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Staging rows with the ``source_priority`` that their source had when they came; NULL when it was no candidate then.

    ``history`` has every configuration loaded so far: its sources, each with
    ``valid_from`` and the ``version`` of the load. A load holds until the next
    one and replaces it whole, so a source that it lacks is no candidate; of
    loads with the same ``valid_from`` the highest version holds. Before the
    first load there are no candidates, and rows without a stamp are none.
    """
    in_time = Window.orderBy("valid_from", "version")  # one row for each load
    loads = history.select("valid_from", "version").distinct().withColumn("valid_to", F.lead("valid_from").over(in_time))
    valid = history.where("is_active").join(loads, ["valid_from", "version"]).select(
        F.col("source").alias("_source"), F.col("priority").alias("source_priority"), "valid_from", "valid_to"
    )
    stamp = F.col("ingested_at")
    then = (stamp >= F.col("valid_from")) & (F.col("valid_to").isNull() | (stamp < F.col("valid_to")))
    return staging.join(broadcast_if_small(valid), (F.col("source") == F.col("_source")) & then, "left").select(
        *staging.columns, "source_priority"
    )


def rank_fixed(staging: DataFrame, preferred: str = DEFAULT_PREFERRED_SOURCE) -> DataFrame:
    """Staging rows ranked 1 for the preferred source and 2 for every other source."""
    return staging.withColumn("source_priority", _fixed_rank(F.col("source"), preferred))


def _fixed_rank(source: Column, preferred: str) -> Column:
    return F.when(source == F.lit(preferred), F.lit(1)).otherwise(F.lit(2))


def core_with_priority(core: DataFrame, config: DataFrame) -> DataFrame:
    """Core rows with ``core_priority``: their source's priority, active or not; NULL when unconfigured."""
    return core.join(_config_lookup(config, False, "core_priority"), "source", "left").select(
        *core.columns, "core_priority"
    )


def core_with_fixed_priority(core: DataFrame, preferred: str = DEFAULT_PREFERRED_SOURCE) -> DataFrame:
    return core.withColumn("core_priority", _fixed_rank(F.col("source"), preferred))


def scope_condition(symbol=None, trade_date=None, source=None) -> Column:
    """Equality filters joined by AND; an absent filter matches every row."""
    cond = F.lit(True)
    if symbol is not None:
        cond = cond & (F.col("symbol") == F.lit(symbol))
    if trade_date is not None:
        cond = cond & (F.col("trade_date") == F.lit(trade_date).cast("date"))
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    return cond


def _ranked_bar(columns: list[str]) -> Column:
    """Orderable struct: max() picks the best candidate, then carries its bar.

    The bar holds the value columns present in ``columns``, so a caller that
    needs only sources and stamps reads only those from the scan.
    """
    rank = F.struct(
        (-F.col("source_priority")).alias("neg_priority"),
        F.col("ingested_at").alias("stamp"),
        F.col("batch_id").alias("batch"),
        F.col("row_id").alias("row"),
    )
    bar = F.struct(*[F.col(c) for c in BEST_COLUMNS[2:] if c in columns])
    return F.struct(rank.alias("rank"), bar.alias("bar"))


def active_source_rows(staging: DataFrame, config: DataFrame) -> DataFrame:
    """Staging rows from active configured sources with ``source_priority`` attached."""
    return staging.join(_config_lookup(config, True, "source_priority"), "source", "inner").select(
        *staging.columns, "source_priority"
    )


def best_rows(candidates: DataFrame) -> DataFrame:
    """One winning row per key among ranked candidates (which carry ``source_priority``).

    ``row_number() == 1`` over the ranking order: Spark plans a partial
    window-group limit before the shuffle, so each task sends at most one row
    per key, however many versions a hot key has. ``row_id`` is unique, so the
    order is total and the winner is the same as :func:`key_summary`'s.
    """
    rank = Window.partitionBy(*KEY).orderBy(
        F.col("source_priority").asc(), F.col("ingested_at").desc(), F.col("batch_id").desc(), F.col("row_id").desc()
    )
    bar = [c for c in BEST_COLUMNS[2:] if c in candidates.columns]
    return candidates.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1).select(*KEY, *bar)


def best_staging_rows(staging: DataFrame, config: DataFrame) -> DataFrame:
    """One winning staged row per key among active configured sources."""
    return best_rows(active_source_rows(staging, config))


def best_rows_by_past_config(staging: DataFrame, history: DataFrame) -> DataFrame:
    """One winning staged row per key, each row ranked by the configuration of the time at which it came."""
    return best_rows(rank_by_past_config(staging, history).where(F.col("source_priority").isNotNull()))


def key_summary(ranked: DataFrame, in_scope: Column | None = None, by: Sequence[str] = KEY) -> DataFrame:
    """Per key: every staged row counted, candidates in scope counted, and the best candidate.

    ``ranked`` carries ``source_priority`` (NULL for non-candidates). Rows of
    keys without any candidate still count toward ``n_total``.
    """
    candidate = F.col("source_priority").isNotNull()
    if in_scope is not None:
        candidate = candidate & in_scope
    return ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(candidate).alias("n_scope"),
        F.max(F.when(candidate, _ranked_bar(ranked.columns))).alias("best"),
    )


# -- merge -------------------------------------------------------------------

def _replaces(best_priority: Column, best_stamp: Column, cur_priority: Column, cur_stamp: Column) -> Column:
    return cur_priority.isNotNull() & (
        (best_priority < cur_priority) | ((best_priority == cur_priority) & (best_stamp > cur_stamp))
    )


def merge_plan(core_ranked: DataFrame, summary: DataFrame) -> DataFrame:
    """Join per-key winners with core and decide each key's action.

    Output: the key, ``cur`` (the core row as a struct, NULL for a new key),
    ``best`` (winner struct, NULL without candidates), counters and
    ``action`` in ``insert``, ``update``, ``keep`` or ``none`` (no row).
    """
    cur = core_ranked.select(*KEY, F.struct(*[c for c in core_ranked.columns if c not in KEY]).alias("cur"))
    joined = summary.join(cur, KEY, "full_outer")
    best_p = F.col("best.bar.source_priority")
    best_t = F.col("best.bar.ingested_at")
    action = (
        F.when(F.col("cur").isNull() & F.col("best").isNotNull(), F.lit("insert"))
        .when(F.col("cur").isNull(), F.lit("none"))
        .when(F.col("best").isNotNull() & _replaces(best_p, best_t, F.col("cur.core_priority"), F.col("cur.ingested_at")), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    return joined.select(
        *KEY, "cur", "best",
        F.coalesce(F.col("n_total"), F.lit(0)).alias("n_total"),
        F.coalesce(F.col("n_scope"), F.lit(0)).alias("n_scope"),
        action.alias("action"),
    )


def next_core(plan: DataFrame, now: dt.datetime) -> DataFrame:
    """The core table after applying ``plan`` at run time ``now``."""
    now_lit = wall_clock(now)
    take = F.col("action").isin("insert", "update")
    values = [F.when(take, F.col(f"best.bar.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in BAR_VALUES]
    return plan.where(F.col("action") != "none").select(
        *KEY, *values,
        F.when(F.col("action") == "insert", now_lit).otherwise(F.col("cur.core_created_at")).alias("core_created_at"),
        F.when(take, now_lit).otherwise(F.col("cur.core_last_updated_at")).alias("core_last_updated_at"),
    )


def core_after_steps(core_ranked: DataFrame, candidates: DataFrame, steps: DataFrame, now: dt.datetime) -> DataFrame:
    """The core rows after each of several merges that follow one another, without running them one by one.

    ``candidates`` has the best candidate that a ``step`` (1, 2, ...) brings for a
    key, and ``steps`` says after which steps a ``month`` is wanted. Merges replace a bar
    only by one of better priority or, at the same priority, later stamp. So the bar after a
    step is the best of the current one and all brought so far, and of equals the first.
    Step 1 runs at ``now`` and each other a second after the one before. ``action``
    is what the step did to the row: ``insert``, ``update`` or ``keep``.
    """
    brought = F.struct(
        F.col("best.rank.neg_priority"), F.col("best.rank.stamp"), (-F.col("step")).alias("neg_step"),
        F.col("best.rank.batch"), F.col("best.rank.row"), F.col("best.bar"),
    )
    found = candidates.where(F.col("best").isNotNull()).groupBy(*KEY).agg(F.collect_list(brought).alias("found"))
    cur = core_ranked.select(*KEY, F.struct(*[c for c in core_ranked.columns if c not in KEY]).alias("cur"))
    rows = cur.join(found, KEY, "full_outer").withColumn("month", F.trunc("trade_date", "month")).join(F.broadcast(steps), "month")
    rows = rows.withColumn("best", F.array_max(F.filter("found", lambda c: -c["neg_step"] <= F.col("step"))))
    rows = rows.where(F.col("cur").isNotNull() | F.col("best").isNotNull())

    new = F.col("cur").isNull()
    take = new | F.coalesce(
        _replaces(F.col("best.bar.source_priority"), F.col("best.stamp"), F.col("cur.core_priority"), F.col("cur.ingested_at")), F.lit(False)
    )
    first, last = F.array_min(F.transform("found", lambda c: -c["neg_step"])), -F.col("best.neg_step")
    time_of = lambda step: wall_clock(now) + F.make_dt_interval(secs=step - 1)
    return rows.select(
        *KEY, *[F.when(take, F.col(f"best.bar.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in BAR_VALUES],
        F.when(new, time_of(first)).otherwise(F.col("cur.core_created_at")).alias("core_created_at"),
        F.when(take, time_of(last)).otherwise(F.col("cur.core_last_updated_at")).alias("core_last_updated_at"),
        "step",
        F.when(new & (first == F.col("step")), F.lit("insert")).when(take & (last == F.col("step")), F.lit("update"))
        .otherwise(F.lit("keep")).alias("action"),
    )


def merge_counters(plan: DataFrame) -> list[Column]:
    """The five counters a merge run logs, as aggregate expressions over ``plan``."""
    return [
        F.coalesce(F.sum("n_total"), F.lit(0)).cast("long").alias("rows_in_staging_total"),
        F.coalesce(F.sum("n_scope"), F.lit(0)).cast("long").alias("rows_in_staging_scope"),
        F.count("best").cast("long").alias("best_rows_selected"),
        F.count_if(F.col("action") == "update").cast("long").alias("rows_updated"),
        F.count_if(F.col("action") == "insert").cast("long").alias("rows_inserted"),
    ]


def upsert_core_prices(
    core: DataFrame, staging: DataFrame, config: DataFrame, now: dt.datetime,
    symbol=None, trade_date=None, source=None,
) -> DataFrame:
    """The next core after merging staging, optionally scoped by symbol, trade date and source.

    Filters apply before ranking, so a run scoped to a weak source can insert
    its keys but cannot replace a better core row.
    """
    summary = key_summary(rank_by_config(staging, config), scope_condition(symbol, trade_date, source))
    return next_core(merge_plan(core_with_priority(core, config), summary), now)


def upsert_fixed_priority(
    core: DataFrame, staging: DataFrame, now: dt.datetime, preferred: str = DEFAULT_PREFERRED_SOURCE
) -> DataFrame:
    """The next core when one preferred source ranks 1 and every other source ties at 2."""
    summary = key_summary(rank_fixed(staging, preferred))
    return next_core(merge_plan(core_with_fixed_priority(core, preferred), summary), now)


def rebuild_core(staging: DataFrame, config: DataFrame, now: dt.datetime) -> DataFrame:
    """Core rebuilt from all staged history: every key's best candidate, both stamps ``now``."""
    now_lit = wall_clock(now)
    return best_staging_rows(staging, config).select(
        *KEY, *BAR_VALUES, now_lit.alias("core_created_at"), now_lit.alias("core_last_updated_at")
    )


RANK_COLUMNS = ["row_id", "batch_id", *KEY, "source", "ingested_at"]
"""Staging columns that decide a merge; prices are only carried, never compared."""


def _rank_only(staging: DataFrame) -> DataFrame:
    return staging.select(*RANK_COLUMNS)


def _core_rank_only(core: DataFrame) -> DataFrame:
    return core.select(*KEY, "source", "ingested_at")


def upsert_metrics(core: DataFrame, staging: DataFrame, config: DataFrame, symbol=None, trade_date=None, source=None) -> DataFrame:
    """One row with the five merge counters, computed without writing anything.

    Only keys, sources and stamps decide the counters, so only those columns
    are read from staging and core.
    """
    ranked = _rank_only(staging).join(_config_lookup(config, True, "source_priority"), "source", "left")
    summary = key_summary(ranked, scope_condition(symbol, trade_date, source))
    cur = _core_rank_only(core).join(_config_lookup(config, False, "core_priority"), "source", "left")
    plan = merge_plan(cur, summary)
    counters = merge_counters(plan)
    return plan.agg(*counters).select(
        "rows_in_staging_total", "rows_in_staging_scope", "best_rows_selected", "rows_updated", "rows_inserted"
    )


# -- explanations ------------------------------------------------------------

def _best_vs_core(staging: DataFrame, core: DataFrame, config: DataFrame) -> DataFrame:
    best = best_staging_rows(staging, config)
    cur = core.join(_config_lookup(config, False, "core_priority"), "source", "left").where(
        F.col("core_priority").isNotNull()
    )
    b = best.select(*KEY, F.struct(*[c for c in best.columns if c not in KEY]).alias("new"))
    c = cur.select(*KEY, F.struct(*[x for x in cur.columns if x not in KEY]).alias("old"))
    return b.join(c, KEY, "inner")


def upsert_updates(core: DataFrame, staging: DataFrame, config: DataFrame) -> DataFrame:
    """Core rows the next merge replaces, with reason ``priority`` or ``freshness``.

    Only keys, sources and stamps are read: values never decide a merge.
    """
    pairs = _best_vs_core(_rank_only(staging), _core_rank_only(core), config)
    new_p, old_p = F.col("new.source_priority"), F.col("old.core_priority")
    reason = (
        F.when(new_p < old_p, F.lit("priority"))
        .when((new_p == old_p) & (F.col("new.ingested_at") > F.col("old.ingested_at")), F.lit("freshness"))
    )
    return pairs.select(
        *KEY,
        F.col("old.source").alias("old_source"),
        old_p.alias("old_priority"),
        F.col("old.ingested_at").alias("old_ingested_at"),
        F.col("new.source").alias("new_source"),
        new_p.alias("new_priority"),
        F.col("new.ingested_at").alias("new_ingested_at"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def upsert_inserts(core: DataFrame, staging: DataFrame, config: DataFrame) -> DataFrame:
    """Winning staged rows whose key is not yet in core."""
    return best_staging_rows(staging, config).join(core.select(*KEY), KEY, "left_anti")


def equal_timestamp_blocks(core: DataFrame, staging: DataFrame, config: DataFrame) -> DataFrame:
    """Core rows the merge keeps although a rebuild would change them (equal priority and stamp)."""
    pairs = _best_vs_core(staging, core, config)
    differs = ~all_same([(F.col(f"new.{c}"), F.col(f"old.{c}")) for c in [*PRICE_VALUES, "source"]])
    tie = (F.col("new.source_priority") == F.col("old.core_priority")) & (
        F.col("new.ingested_at") == F.col("old.ingested_at")
    )
    return pairs.where(tie & differs).select(
        *KEY,
        F.col("old.ingested_at").alias("ingested_at"),
        F.col("old.source").alias("core_source"),
        F.col("old.close").alias("core_close"),
        F.col("new.source").alias("candidate_source"),
        F.col("new.close").alias("candidate_close"),
    )


def core_rebuild_drift(core: DataFrame, staging: DataFrame, config: DataFrame) -> DataFrame:
    """Keys where the current core and a rebuild from staging disagree."""
    rebuilt = best_staging_rows(staging, config).select(*KEY, F.struct(*BAR_VALUES).alias("r"))
    current = core.select(*KEY, F.struct(*BAR_VALUES).alias("c"))
    joined = current.join(rebuilt, KEY, "full_outer")
    differs = ~all_same([(F.col(f"c.{x}"), F.col(f"r.{x}")) for x in BAR_VALUES])
    status = (
        F.when(F.col("r").isNull(), F.lit("core_only"))
        .when(F.col("c").isNull(), F.lit("rebuild_only"))
        .when(differs, F.lit("different"))
    )
    return joined.select(
        *KEY, status.alias("status"),
        F.col("c.source").alias("core_source"),
        F.col("r.source").alias("rebuild_source"),
    ).where(F.col("status").isNotNull())


def preferred_bar_history(staging: DataFrame, config: DataFrame) -> DataFrame:
    """Every version of each preferred bar with the time for which it was the best one staged.

    At each stamp the best row is a running maximum over what had arrived by
    then; rows with equal stamps take effect together. A version begins where
    the best row's values or source differ from those before it. The present
    configuration ranks the sources at all times. Rows without a stamp take no part.
    """
    values = ["open", "high", "low", "close", "adj_close", "volume", "source"]
    staged = active_source_rows(staging.where(F.col("ingested_at").isNotNull()), config)
    by_stamp = Window.partitionBy(*KEY).orderBy("ingested_at")
    best = F.max(_ranked_bar(staged.columns)).over(by_stamp)
    bars = staged.select(*KEY, "ingested_at", best.alias("best")).select(
        *KEY, "ingested_at", F.struct(*[F.col(f"best.bar.{v}").alias(v) for v in values]).alias("bar")
    )
    versions = bars.withColumn("previous", F.lag("bar").over(by_stamp)).where(~same(F.col("bar"), F.col("previous")))
    return versions.select(
        *KEY, F.row_number().over(by_stamp).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_stamp).alias("valid_to"), "bar.*",
    )
