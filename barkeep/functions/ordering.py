"""Distributed numbering: row positions and ids without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. The
helpers here number rows the way a cluster should: each partition counts its
rows, the driver turns the per-partition counts (one number per partition, so
bounded by the partition count, not the data) into offsets, and every row gets
``offset of its partition + its index inside the partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partition_offsets(df: DataFrame, start: int) -> tuple[list[int], int]:
    counts = (
        df.select(F.spark_partition_id().alias("pid"))
        .groupBy("pid")
        .count()
        .collect()
    )
    by_pid = {row["pid"]: row["count"] for row in counts}
    n_parts = max(by_pid) + 1 if by_pid else 0
    offsets, running = [], start
    for pid in range(n_parts):
        offsets.append(running)
        running += by_pid.get(pid, 0)
    return offsets, running - start


def _with_offsets(df: DataFrame, name: str, offsets: list[int]) -> DataFrame:
    mono = F.monotonically_increasing_id()
    pid = F.shiftright(mono, _LOCAL_BITS)
    local = mono - F.shiftleft(pid, _LOCAL_BITS)
    table = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array().cast("array<long>")
    return df.withColumn(name, F.element_at(table, (pid + 1).cast("int")) + local)


def number_rows(
    df: DataFrame, order: Sequence[str | Column], name: str = "position", start: int = 1, as_int: bool = True,
    split_ties: bool = False,
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order``.

    The rows are range-partitioned and sorted on ``order``, then checkpointed
    (to the session's ``spark.checkpoint.dir``) so both passes see the same
    partitions, even if an executor is lost in between. ``order`` should be a
    total order; with ``split_ties`` rows equal on ``order`` (for example
    repeated copies of one row) are told apart by their position in the input,
    so a large group of equal rows is spread over several ranges instead of
    filling one task.
    """
    order = list(order)
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        order = [*order, F.col("_tie")]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    if split_ties:
        ordered = ordered.drop("_tie")
    offsets, _ = _partition_offsets(ordered, start)
    out = _with_offsets(ordered, name, offsets)
    if as_int:
        out = out.withColumn(name, F.col(name).cast("int"))
    return out


def assign_ids(df: DataFrame, name: str, start: int) -> tuple[DataFrame, int]:
    """Dense ids ``start, start + 1, ...`` in partition order; returns the frame and the row count.

    ``df`` must be deterministic (a scan, filter and projection, or a
    checkpointed frame) because it is evaluated twice: once to count rows per
    partition and once to assign the ids.
    """
    offsets, total = _partition_offsets(df, start)
    return _with_offsets(df, name, offsets), total


def top_k(df: DataFrame, k: int, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so the numbering that follows
    touches only ``k`` rows.
    """
    from pyspark.sql import Window

    order = list(order)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
