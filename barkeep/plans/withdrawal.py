"""Take bad batches back out: their rows leave staging, and core gets back what it would hold without them.

The withdrawal is recorded before core changes, so no later merge uses the rows,
and they stay readable (:meth:`barkeep.sources.store.PriceStore.all_staged`). A
run that stopped in between is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.columns import all_same, wall_clock
from barkeep.operators import audit, reconcile
from barkeep.schemas import BAR_VALUES, KEY
from barkeep.sources.store import WITHDRAWN, PriceStore, month_of

BAR = [*KEY, *BAR_VALUES]


def _supplied(core: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The core rows that some staged row equals in every value (``left_semi``), or that none does (``left_anti``)."""
    same = all_same((F.col(f"core.{c}"), F.col(f"staged.{c}")) for c in BAR)
    return core.alias("core").join(rows.select(*BAR).alias("staged"), same, how)


def withdraw_batches(store: PriceStore, now: dt.datetime, batches: Sequence[int] | None = None) -> DataFrame:
    """Withdraw ``batches``, by default every one whose last status is FAILED; one row per core bar they had supplied.

    Such a bar equals a withdrawn row and no other staged one. It is ``replaced``
    by the best staged row that is left for its key, or ``removed`` if there is
    none; the new values are NULL then. Other core rows stay as they are. Only
    the trade months of these bars are written, as one new version of core. A
    second call returns nothing.
    """
    spark = store.spark
    if batches is None:
        chosen = audit.batch_run_state(store.batch_runs()).where("status = 'FAILED'").select("batch_id")
    else:
        chosen = spark.createDataFrame([(b,) for b in batches], WITHDRAWN)
    chosen = chosen.distinct().checkpoint()
    known = store.read_appended("withdrawn_batches", WITHDRAWN)
    added = chosen.join(known, "batch_id", "left_anti")
    if not added.isEmpty():
        store.append("withdrawn_batches", added.coalesce(1), f"withdrawn-{uuid.uuid4().hex[:12]}")

    withdrawn = store.all_staged().join(chosen, "batch_id", "left_semi")
    suspects = _supplied(store.core(), withdrawn, "left_semi").checkpoint()
    left = store.staging().join(suspects.select(*KEY), KEY, "left_semi")
    affected = _supplied(suspects, left, "left_anti").select(*KEY, "core_created_at")
    best = reconcile.best_staging_rows(left, store.config()).select(*KEY, F.struct(*BAR_VALUES).alias("best"))
    changes = affected.join(best, KEY, "left").checkpoint()

    months = sorted(r[0] for r in changes.select(month_of("trade_date")).distinct().collect())
    if months:
        core = store.core(months=months)
        restored = changes.where("best is not null").select(*KEY, "best.*", "core_created_at", wall_clock(now).alias("core_last_updated_at"))
        kept = core.join(changes.select(*KEY), KEY, "left_anti")
        store.write_months("price_core", kept.unionByName(restored).repartition("symbol"), months)
    action = F.when(F.col("best").isNull(), "removed").otherwise("replaced")
    return changes.select(*KEY, action.alias("action"), *[F.col(f"best.{c}").alias(c) for c in BAR_VALUES])
