"""After a crash or stop: give every run that was left open its final status.

A batch is staged whole or not at all, so its rows in staging tell how it ended.
Staged rows are merged into core before their batch counts as a success. Merge
runs write core at the very end or not at all; one that was left open has failed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.functions.columns import wall_clock
from barkeep.operators import audit
from barkeep.plans.merge import run_merge
from barkeep.schemas import BATCH_RUNS, MERGE_RUNS
from barkeep.sources.store import PriceStore

INTERRUPTED = "interrupted before it finished"


def _final_rows(open_: DataFrame, closed: DataFrame, key: str, log: T.StructType) -> DataFrame:
    """Log rows of the final status: what the run logged when it started, with the outcome of ``closed``."""
    outcome = closed.select(F.col("id").alias(key), "status", "finished_at", "rows_inserted", "error_message", F.col("finished_at").alias("logged_at"))
    kept = [c for c in open_.columns if c == key or c not in outcome.columns]
    return open_.select(*kept).join(outcome, key).select(*log.fieldNames())


def close_interrupted_runs(store: PriceStore, now: dt.datetime, before: dt.datetime | None = None) -> DataFrame:
    """Close every batch and merge run that started before ``before`` (default ``now``) and never finished.

    A batch with staged rows becomes SUCCESS with their number, after a merge of
    all staging that is logged as a run of its own; one without becomes FAILED,
    as do merge runs. Later runs may still be going on and stay open. Returns
    one row a run closed; a second call closes nothing. If the merge fails, no
    status is written and core stays as it was.
    """
    due, end = F.col("started_at") < wall_clock(before or now), wall_clock(now)
    batches = audit.batch_run_state(store.batch_runs()).where("status = 'STARTED'").where(due)
    merges = audit.merge_run_state(store.merge_runs()).where("status = 'STARTED'").where(due).checkpoint()
    staged = store.staging().join(batches.select("batch_id"), "batch_id", "left_semi").groupBy("batch_id").agg(F.count("*").alias("n"))
    batches = batches.join(staged, "batch_id", "left").checkpoint()
    outcome = lambda runs, kind, key, n: runs.select(
        F.lit(kind).alias("kind"), F.col(key).alias("id"), F.when(n > 0, "SUCCESS").otherwise("FAILED").alias("status"), "started_at",
        end.alias("finished_at"), n.cast("long").alias("rows_inserted"), F.when(n == 0, INTERRUPTED).alias("error_message"),
    )
    closed_batches = outcome(batches, "batch", "batch_id", F.coalesce("n", F.lit(0)))
    closed_merges = outcome(merges, "merge", "run_id", F.lit(0))
    if not batches.where("n > 0").isEmpty():
        run_merge(store, now)
    for table, runs, closed, key, log in (
        ("batch_runs", batches.drop("n"), closed_batches, "batch_id", BATCH_RUNS), ("merge_runs", merges, closed_merges, "run_id", MERGE_RUNS),
    ):
        if not runs.isEmpty():
            store.append(table, _final_rows(runs, closed, key, log), f"closed-{uuid.uuid4().hex[:12]}")
    return closed_batches.unionByName(closed_merges)
