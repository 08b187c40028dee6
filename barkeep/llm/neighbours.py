"""Give every row the value of the next row in the order of a key, without one task that sorts them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cuts(rows: DataFrame, key: str, parts: int) -> list[int]:
    shares = [(i + 1) / parts for i in range(parts)]
    found = rows.agg(F.percentile_approx(key, shares, 10 * parts).alias("at"), F.max(key).alias("last")).first()
    return sorted({*(found["at"] or []), found["last"]} - {None})


def with_next(rows: DataFrame, key: str, value: str, name: str, prepare=lambda df: df) -> DataFrame:
    """Add ``name``: ``value`` of the row that follows by descending whole-number ``key``; after the last comes the first.

    NULL keys come last and equal keys follow their ``value``. Rows are dealt
    into ranges of the key. The first row of a range also goes to the range
    before it, as a guest that only serves to be read. ``prepare`` adds columns
    between the shuffle and the sort, so what it computes isn't shuffled.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(rows.select(key), key, parts)
    if not cuts:
        cuts = [0]
    edges = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) < F.col(key), at + step).otherwise(at))
    edge = F.array_contains(edges, F.col(key))
    places = F.when(edge, F.array(part, (part + 1) % len(cuts))).otherwise(F.array(part))
    only_nulls = F.lit(cuts == [0]) & F.col(key).isNull()
    dealt = prepare(
        rows.select("*", F.posexplode(F.when(only_nulls, F.array(F.lit(0), F.lit(0))).otherwise(places)).alias("_guest", "_part"))
        .repartition("_part")
    )
    order = Window.partitionBy("_part").orderBy("_guest", F.col(key).desc_nulls_last(), value)
    return dealt.withColumn(name, F.lead(value).over(order)).where(F.col("_guest") == 0).drop("_guest", "_part")
