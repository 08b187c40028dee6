"""A keyed pseudorandom permutation of ``0 .. size - 1`` as a column expression.

A Feistel network over a grid slightly larger than ``size`` scatters the
numbers; a result outside the range is sent through the network again until it
falls inside (cycle walking), so every number is hit exactly once. No row needs
to know any other row, which is what makes a global shuffle computable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def permuted(index: Column, size: Column, *key: Column | int | str) -> Column:
    """Where the permutation chosen by ``key`` sends ``index`` (both below ``size``, at least 1)."""
    width = F.ceil(F.sqrt(size.cast("double"))).cast("long")
    height = F.ceil(size / width).cast("long")
    keys = [k if isinstance(k, Column) else F.lit(k) for k in key]

    def network(value: Column) -> Column:
        def one_round(s: Column, j: Column) -> Column:
            return F.when(
                j % 2 == 0,
                F.struct(F.pmod(s["x"] + F.pmod(F.xxhash64(*keys, j, s["y"]), width), width).alias("x"), s["y"].alias("y")),
            ).otherwise(
                F.struct(s["x"].alias("x"), F.pmod(s["y"] + F.pmod(F.xxhash64(*keys, j, s["x"]), height), height).alias("y"))
            )

        start = F.struct((value % width).alias("x"), F.floor(value / width).cast("long").alias("y"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round, lambda s: s["y"] * width + s["x"])

    # The grid has width * height - size numbers too many, and a walk visits each of them at most once.
    spare = F.sequence(F.lit(1).cast("long"), F.greatest(width * height - size, F.lit(1).cast("long")))
    return F.aggregate(
        F.array(network(index)), F.lit(-1).cast("long"),
        lambda _, first: F.when(first < size, first).otherwise(
            F.aggregate(spare, first, lambda at, _step: F.when(at < size, at).otherwise(network(at)))
        ),
    )
