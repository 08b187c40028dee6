"""Exact nearest vectors by inner product, with a vector-approximation file.

Every component is also known by the cell of a grid that it lies in, in one
byte. The cells alone bound each inner product from both sides. Queries and
cells meet in blocks of bounded size, and exact vectors are read only as far
down the order of those bounds as one can still enter the k best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, ROWS = 4096, 16384
SLICE = 128
OPEN_ROWS = 64  # that cells may leave open to a query in a block, beyond the k best


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL for a vector that is NULL or has a NULL, NaN or infinite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def grid(low: int, high: int) -> tuple[int, int]:
    """Bits that a cell leaves out, and the number of the cell in the middle, so that at most 256 cells reach from ``low`` to ``high``."""
    bits = 0
    while (high >> bits) - (low >> bits) > 255:
        bits += 1
    return bits, (low >> bits) + 128


def within_reach(queries: np.ndarray, cells: np.ndarray, bits: int, middle: int, k: int):
    """Pairs of a query and a row of cells that can be among the query's ``k`` best, with bounds of twice their product."""
    centre = 2.0 * ((cells.astype(np.int64) + middle) << bits) + (2**bits - 1)
    for first in range(0, len(queries), SLICE):
        some = queries[first : first + SLICE].astype(float)
        about = some @ centre.T
        # The last term covers rounding in sums beyond 2**53.
        reach = np.abs(some).sum(axis=1) * (2**bits - 1) + np.abs(about).max(axis=1) * 1e-9
        last = max(len(cells) - k, 0)
        kth = np.partition(about, last, axis=1)[:, last]
        query, row = np.nonzero(about >= (kth - 2 * reach)[:, None])
        yield first + query, row, about[query, row] - reach[query], about[query, row] + reach[query]


def best_of(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Pairs of a query and a row among its ``k`` best, ties to the smaller id, with twice their product as both bounds."""
    for query, rows, low, _ in _by_query(within_reach(queries, vectors, 0, 0, k)):
        best = np.lexsort((ids[rows], -low))[:k]
        yield np.full(len(best), query), rows[best], low[best], low[best]


def _by_query(found):
    for query, row, low, high in found:
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        for first, last in zip(starts, [*starts[1:], len(query)], strict=True):
            yield query[first], row[first:last], low[first:last], high[first:last]


def open_pairs(queries: DataFrame, vectors: DataFrame, bits: int, middle: int, blocks: tuple[int, int], k: int) -> DataFrame:
    """``query`` and ``row`` of all pairs that the cells leave open.

    Where they leave very many rows of a block open to a query, as among near
    copies of one vector, the exact vectors of that block tell its best rows.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod("row", F.lit(n)).cast("int")
    cells = F.transform("vector", lambda x: (F.shiftright(x.cast("long"), bits) - middle).cast("byte"))
    key = ["width", "query_block", "block"]
    left = queries.select("width", "row", "vector", block(blocks[0]).alias("query_block"), every(blocks[1]).alias("block"))
    right = vectors.select("width", "row", "vec_id", "vector", every(blocks[0]).alias("query_block"), block(blocks[1]).alias("block"))
    as_rows = lambda column: np.asarray(column.combine_chunks().flatten()).reshape(len(column), -1)

    def pairs(asked: pa.Table, known: pa.Table, found: list) -> pa.Table:
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0)), *found]
        query, row, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        crowded = np.bincount(query, minlength=asked.num_rows) > OPEN_ROWS + k
        few, many = ~crowded[query], np.flatnonzero(crowded)
        table = pa.table({"query": np.asarray(asked["row"])[query[few]], "row": np.asarray(known["row"])[row[few]], "low": low[few], "high": high[few]})
        left_out = pa.table({"query": np.asarray(asked["row"])[many]})
        table = pa.concat_tables([table, left_out], promote_options="default")
        for name in key:
            value = asked[name][0].as_py() if asked.num_rows else None
            table = table.append_column(name, pa.array([value] * table.num_rows, pa.int32()))
        return table

    def by_cells(asked: pa.Table, known: pa.Table) -> pa.Table:
        both = asked.num_rows and known.num_rows
        return pairs(asked, known, list(within_reach(as_rows(asked["vector"]), as_rows(known["cells"]), bits, middle, k)) if both else [])

    def by_vectors(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pairs(asked, known, [])
        ids = np.asarray(known["vec_id"].fill_null(np.iinfo(np.int64).max))
        return pairs(asked, known, list(best_of(as_rows(asked["vector"]), as_rows(known["vector"]), ids, k)))

    schema = "query long, row long, low double, high double, width int, query_block int, block int"
    found = left.groupBy(*key).cogroup(right.select("row", cells.alias("cells"), *key).groupBy(*key)).applyInArrow(
        lambda a, b: by_cells(a, b), schema
    ).checkpoint()
    crowded = found.where("row is null").select(F.col("query").alias("row"), *key)
    # New names for the same columns tell them from those of the other side.
    asked_again = left.join(crowded, ["row", *key], "left_semi").select(*[F.col(c).alias(c) for c in left.columns])
    again = asked_again.groupBy(*key).cogroup(
        right.join(crowded.select(*key).distinct(), key, "left_semi").groupBy(*key)
    ).applyInArrow(lambda a, b: by_vectors(a, b), schema)
    found = found.where("row is not null")
    if not crowded.isEmpty():
        found = found.unionByName(again)
    query = Window.partitionBy("query")
    ranked = found.withColumn("place", F.row_number().over(query.orderBy(F.desc("low"))))
    certain = F.min(F.when(F.col("place") <= k, F.col("low"))).over(query)
    return ranked.withColumn("certain", certain).where("high >= certain").select("query", "row").distinct()


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers, and
    every query is also a row of ``vectors``, which it doesn't find; equal rows
    find one another. NULL vectors take no part, and vectors of different length
    don't meet. Ties go to the smaller ``vec_id``, NULL last. Scores must fit 64 bits.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0)
    vectors, queries = vectors.where(usable).select("vec_id", "vector"), queries.where(usable).select("vec_id", "vector")
    rows, low, high = vectors.agg(F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = low or 0, high or 0
    whole = next(name for name, size in (("smallint", 15), ("int", 31), ("bigint", 63)) if -(2**size) <= low and high < 2**size)
    # Rows that are equal in both columns have the same number.
    numbered = lambda df: df.select(
        "vec_id", F.xxhash64("vec_id", "vector").alias("row"), F.size("vector").alias("width"), F.col("vector").cast(f"array<{whole}>").alias("vector")
    )
    vectors = numbered(vectors)
    asked = numbered(queries).groupBy("vec_id", "row", "width", "vector").agg(F.count("*").alias("copies"))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS)), max(1, math.ceil(rows / ROWS))
    pairs = open_pairs(asked, vectors, *grid(low, high), blocks, k + 1)

    products = F.zip_with("vector", "asked", lambda x, y: x.cast("long") * y)
    scored = pairs.join(vectors.select("row", "vec_id", "vector"), "row").join(
        asked.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "copies"), "query"
    ).select("query", "query_id", "copies", "row", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))
    query = Window.partitionBy("query")
    order = query.orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    own = F.coalesce(F.min(F.when(F.col("row") == F.col("query"), F.col("place"))).over(query), F.lit(k + 1))
    return (
        best.withColumn("own", own).where("place <> own")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("query_id", (F.col("place") - (F.col("place") > F.col("own")).cast("int")).alias("rank"), "vec_id", "score")
    )
