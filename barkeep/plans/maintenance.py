"""Store maintenance: compact the many small writes that logging leaves behind.

Every batch and merge appends a few one-row writes (log rows, ledger, marks).
Compaction rewrites each append-only table's writes as one write without
deleting anything, so listing and reading stay fast however many batches ran.
"""

from __future__ import annotations

from barkeep.plans import merge
from barkeep.schemas import BATCH_RUNS, MERGE_RUNS
from barkeep.sources.store import COMMITS, LEDGER, MARKS, PriceStore

LOG_TABLES = {
    "batch_runs": BATCH_RUNS,
    "merge_runs": MERGE_RUNS,
    "landing_batches": LEDGER,
    "staging_marks": MARKS,
    "price_core_commits": COMMITS,
    f"{merge.SUMMARY}_commits": COMMITS,
    f"{merge.SUMMARY}_meta": merge.SUMMARY_META,
}


def compact_logs(store: PriceStore, min_writes: int = 2) -> dict[str, str]:
    """Compact every log-like table with at least ``min_writes`` writes; returns table -> new write."""
    done = {}
    for table, schema in LOG_TABLES.items():
        name = store.compact(table, schema, min_writes)
        if name:
            done[table] = name
    return done
