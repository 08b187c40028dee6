"""Deal rows into shards in a reproducible random order.

Rows get their global number in a fixed order, and a keyed permutation turns
that number into a place in the shuffled order. Shard and slot follow from the
place by arithmetic, so shard sizes differ by one row at most, and any reader
can compute where a row went without reading the shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.ordering import number_rows
from barkeep.llm.permutation import permuted


def place_in_shards(rows: DataFrame, shards: int, order: Sequence[str | Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0) to every row.

    ``order`` fixes the row numbers, so equal input gives equal shards; rows
    that are equal on it are interchangeable. NULLs sort first. Columns named
    ``shard`` or ``slot`` are replaced. Only the columns of ``rows`` travel
    through the sort: select what is needed first. An empty table stays empty.
    """
    numbered = number_rows(rows.drop("shard", "slot"), order, name="_row", start=0, as_int=False, split_ties=True)
    place = permuted(F.col("_row"), F.lit(max(numbered.count(), 1)).cast("long"), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_row", "_place")
    )
