"""Mix sources to target weights, in fixed-length blocks of words.

The documents of a source, laid end to end, are cut into blocks of equal length.
The mix is a series of output shards of equal size. How many blocks each source
gives to each shard is a multinomial draw, conditioned on the totals that the
targets ask for: a permutation deals all draws over all shards. The draws of a
source then walk through a pseudorandom permutation of its block numbers, pass
after pass, so no block comes up a third time before each has come up twice.
Draws and blocks meet in a join on the block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.permutation import permuted

WEIGHTS = (5, 2, 1)
BUCKETS = 1024
DRAWS_PER_CHUNK = 1 << 14


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source: ``source_no``, ``source``, ``source_size`` and its ``target`` in words.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    is left over goes to the others by weight. The windows span one row per
    source, not per document.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    shares = (
        numbered.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weights", F.sum("weight").over(everything))
    )
    # Sources reach their caps in the order of cap / weight; each looks at what those before it leave over.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left_weight = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    capped = shares.withColumn("capped", left * F.col("weight") >= F.col("cap") * left_weight)
    free = F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", free * F.col("weight") / free_weight))
    return capped.withColumn("target", target).select("source_no", "source", "source_size", "target")


def word_positions(documents: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source before the document, and ``bucket`` and ``place``, its key there.

    Running totals inside hash buckets, moved by the totals of the buckets
    before, keep a source with a third of all rows out of a single task.
    """
    bucketed = documents.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS)).cast("int"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("doc_id", "size")
    placed = bucketed.withColumn("place", F.row_number().over(in_bucket)).withColumn(
        "start", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    )
    both = F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))
    return placed.join(offsets, both).withColumn("start", F.col("start") + F.col("offset")).drop("_source", "_bucket", "offset")


def draws(targets: DataFrame, block: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """One row per block of the mix: ``shard``, ``slot``, ``source_no`` and the ``block`` number to read."""
    blocks = F.ceil(F.col("source_size") / block).cast("long")
    number = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = (
        targets.where(F.col("source_size") > 0)
        .select("source_no", blocks.alias("blocks"), number.alias("n"))
        .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("all", F.sum("n").over(everything))
        .where(F.col("n") > 0)
    )
    chunks = counts.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(DRAWS_PER_CHUNK).cast("long"))))
    # A fixed number of tasks: the chunks are few rows, but each becomes many.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = chunks.repartition(tasks, "source_no", "chunk").withColumn(
        "draw", F.explode(F.sequence("chunk", F.least(F.col("chunk") + DRAWS_PER_CHUNK, F.col("n")) - 1))
    )
    turn = F.floor(F.col("draw") / F.col("blocks"))
    place = permuted(F.col("first") + F.col("draw"), F.col("all"), seed)
    return drawn.withColumn("place", place).select(
        F.floor(F.col("place") / blocks_per_shard).alias("shard"), (F.col("place") % blocks_per_shard).alias("slot"), "source_no",
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), seed, F.col("source_no"), turn).alias("block"),
    )


def mix(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
    block: int = 64, blocks_per_shard: int = 4096, seed: int = 0, passes: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents`` (``doc_id``, ``source``, ``size`` in words): its documents and its parts.

    The first table has every document with ``source_size``, ``target`` and
    ``taken``, the words that the mix reads from it, repeats counted. The second
    has the mix itself: ``shard``, ``slot``, and the ``doc_id`` with the
    ``first_word`` and number of ``words`` that lie there. The last block of a
    source may be short. A source without words gives nothing; a NULL source is
    a source of its own; repeated rows count as separate documents. If every
    source is read ``passes`` times anyway, the mix has only what the targets
    ask for beyond that: nothing from a source that is above its target.
    """
    documents = documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).checkpoint()
    beyond = F.greatest(F.col("target") - passes * F.col("source_size"), F.lit(0.0))
    targets = source_targets(documents, weights, share, most).withColumn("target", beyond)
    placed = word_positions(documents)
    placed = placed.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("source", "_source")
    key = ["source_no", "bucket", "place"]
    end = F.col("start") + F.col("size")
    cut = placed.where(F.col("size") > 0).select(
        *key, "doc_id", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"),
    )
    first, last = F.greatest("start", F.col("block") * block), F.least("end", (F.col("block") + 1) * block)
    pieces = cut.select(*key, "doc_id", "block", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))
    # The draws grow with the documents, though what they are made from looks small enough to broadcast.
    parts = pieces.join(draws(targets, block, blocks_per_shard, seed).hint("merge"), ["source_no", "block"])
    taken = parts.groupBy(*key).agg(F.sum("words").alias("taken"))
    result = placed.join(taken, key, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return result, parts.select("shard", "slot", "doc_id", "first_word", "words")
