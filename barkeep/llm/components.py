"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node in the edges ``a``, ``b``.

    Each round first links a node's larger neighbours, then its smaller ones, to
    the least of them. Trees flatten to stars in about as many rounds as the
    logarithm of their depth; each round is checkpointed. Repeated edges do no
    harm; nodes that have an edge only to themselves are left out.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).where("node <> to")
        flat = smaller.union(least).distinct().checkpoint()
        if flat.exceptAll(links).isEmpty() and links.exceptAll(flat).isEmpty():
            return flat.select("node", F.col("to").alias("component")).union(flat.select("to", "to").distinct())
        links = flat
