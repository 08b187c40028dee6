"""Find documents that share most of their word shingles: an exact Jaccard join.

Documents with equal shingle sets are one from the start. Two sets that are
alike share many of their lowest hashes, so only a prefix of each sorted set goes
through the shuffle. Of the hashes that several prefixes hold, a set keeps its
rarest: those it can't miss with a set that is alike. Sets that meet at a kept
hash form a candidate group; common passages alone don't bring sets together.

Each group is searched as a T-occurrence problem with DivideSkip. A set's
inverted lists are divided: the short ones are merged and counted, the long ones
are only probed, by binary search, for sets that can still reach the overlap. A
set leaves the lists once it is linked, since only components are asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.components import components
from barkeep.llm.words import blocks, grouped, scatter

SHINGLE = 5
ALIKE = 80  # percent of the union that two sets must share
TASK_SHINGLES = 1 << 21
_MULTIPLIERS = scatter(np.arange(1000, 1000 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def _sets(texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, rows, words in blocks(texts):
        n = len(words.hash)
        shingles = np.zeros(max(n - SHINGLE + 1, 0), np.uint64)
        for i, multiplier in enumerate(_MULTIPLIERS):
            shingles += words.hash[i : i + len(shingles)] * multiplier
        shingles = scatter(shingles)
        ends = np.cumsum(np.bincount(words.text, minlength=rows))
        for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
            if end - start < SHINGLE:
                few = words.hash[start:end] * _MULTIPLIERS[: end - start]
                yield scatter(few.sum(keepdims=True) + np.uint64(end - start)) if end > start else few
            else:
                found = np.sort(shingles[start : end - SHINGLE + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]


def _digest(found: np.ndarray) -> int:
    """One number for a set; 0 for the empty one."""
    return int(scatter(found ^ np.uint64(0x5DEECE66D)).sum().view(np.int64)) if len(found) else 0


def least_overlap(n: int) -> int:
    """How many shingles a set of ``n`` shares with any set that is alike."""
    return -(-ALIKE * n // 100)


def prefix_length(n: int) -> int:
    """How many of its lowest hashes a set sends: enough to share a tenth of its size, and one, with any that is alike."""
    return n - least_overlap(n) + n // 10 + 1 if n else 0


def _lists(sizes: np.ndarray, shingles: np.ndarray):
    """Inverted lists: the list number of every shingle, and all entries in order as list number * sets + set."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    lists = grouped(shingles)[2]
    return lists, np.sort(lists * len(sizes) + owner)


def find_links(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """For each of several sets the number of the first set it is linked to, directly or through others.

    ``shingles`` holds the distinct shingles of all sets, one set after another.
    """
    n = len(sizes)
    lists, entries = _lists(sizes, shingles)
    begins = np.cumsum(sizes) - sizes
    edges = np.searchsorted(entries, np.arange(lists.max(initial=-1) + 2) * n)
    first, waiting, listed = np.full(n, -1), n, n
    for seed in range(n):
        if first[seed] >= 0:
            continue
        first[seed], queue, waiting = seed, [seed], waiting - 1
        while queue and waiting:
            if waiting < listed // 2:
                entries = entries[first[entries % n] < 0]
                edges, listed = np.searchsorted(entries, np.arange(len(edges)) * n), waiting
            x = queue.pop()
            found = _search(lists[begins[x] : begins[x] + sizes[x]], entries, edges, sizes, first < 0)
            first[found], waiting = seed, waiting - len(found)
            queue.extend(found)
    return first


def _search(own: np.ndarray, entries: np.ndarray, edges: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted sets that are alike to the one with the lists ``own``."""
    n, needed = len(sizes), least_overlap(len(own))
    length = edges[own + 1] - edges[own]
    order = np.argsort(length)
    n_long = needed // 2
    short, long = own[order[: len(own) - n_long]], own[order[len(own) - n_long :]]
    length = edges[short + 1] - edges[short]
    total = int(length.sum())
    if not total:
        return np.zeros(0, np.int64)
    at = np.repeat(edges[short] - (np.cumsum(length) - length), length) + np.arange(total)
    count = np.bincount(entries[at] % n, minlength=n)
    able = np.flatnonzero((count >= needed - n_long) & wanted)
    if not len(able):
        return able
    probes = (long[:, None] * n + able).ravel()
    place = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
    overlap = count[able] + (entries[place] == probes).reshape(len(long), len(able)).sum(axis=0)
    return able[100 * overlap >= ALIKE * (len(own) + sizes[able] - overlap)]


def _described(documents: DataFrame, with_prefix: bool) -> DataFrame:
    """``doc_id``, ``digest`` and ``n_shingles`` of every document, and the prefix of its set if asked for."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, prefixes = [], [], []
            for found in _sets(batch["text"]):
                digests.append(_digest(found))
                sizes.append(len(found))
                if with_prefix:
                    prefixes.append(found[: prefix_length(len(found))].view(np.int64))
            columns = {"doc_id": batch["doc_id"], "digest": pa.array(digests, pa.int64()), "n_shingles": pa.array(sizes, pa.int64())}
            if with_prefix:
                columns["prefix"] = pa.array(prefixes, pa.list_(pa.int64()))
            yield pa.record_batch(columns)

    schema = "doc_id long, digest long, n_shingles long" + ", prefix array<long>" * with_prefix
    return documents.select("doc_id", "text").mapInArrow(describe, schema)


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``digest`` and ``group`` of the sets that may be alike to another; sets have ``digest``, ``n_shingles`` and ``prefix``."""
    held = sets.select("digest", "n_shingles", F.explode("prefix").alias("hash"))
    held = held.join(held.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1"), "hash")
    own = Window.partitionBy("digest")
    # A partner has at least ALIKE percent of the size, and both share a tenth of the smaller size and one.
    shared = F.floor(F.col("n_shingles") * ALIKE / 1000) + 1
    kept = (
        held.withColumn("rank", F.row_number().over(own.orderBy("holders", "hash")))
        .withColumn("all", F.count("*").over(own)).where(F.col("rank") <= F.col("all") - shared + 1).select("digest", "hash")
    ).checkpoint()
    edges = kept.join(kept.groupBy("hash").agg(F.min("digest").alias("b")), "hash").select(F.col("digest").alias("a"), "b").where("a <> b")
    return components(edges).select(F.col("node").alias("digest"), F.col("component").alias("group"))


def _tasks(members: DataFrame) -> DataFrame:
    """Deal groups into tasks: small groups share one, and of large ones every pair of blocks gets its own."""
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("shingles")).checkpoint()
    together = max(1, math.ceil((sizes.agg(F.sum("shingles")).first()[0] or 0) / TASK_SHINGLES))
    split = F.ceil(F.col("shingles") * 2 / TASK_SHINGLES).cast("int")
    block = F.pmod("digest", F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("group", F.least(block, other), F.greatest(block, other)))
    return (
        members.join(sizes.select("group", "shingles", split.alias("blocks")), "group")
        .withColumn("task", F.explode(F.when(F.col("shingles") > TASK_SHINGLES, pairs).otherwise(F.array(F.pmod(F.xxhash64("group"), F.lit(together))))))
        .select("doc_id", "digest", "task")
    )


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document (``doc_id``, ``text``).

    Two documents are linked when they share at least ``ALIKE`` percent of all
    shingles of ``SHINGLE`` words that either has; a component is all that links
    reach, named by its least ``doc_id``. A shorter text is one shingle. A text
    that is NULL or has no words is linked with nothing. Repeated rows stay. A
    text that only rows with a NULL ``doc_id`` hold is linked with equal ones alone.
    """
    sets = (
        _described(documents, True).where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix"))
    ).checkpoint()
    groups = candidate_groups(sets)
    described = _described(documents, False).checkpoint()
    known = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    tasks = _tasks(known.join(groups, "digest"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in _sets(batch["text"])]
            # A doc_id may stand for several texts; only the one that was meant goes on.
            meant = pa.array([_digest(s.view(np.uint64)) == d for s, d in zip(found, batch["digest"].to_pylist(), strict=True)], pa.bool_())
            yield pa.record_batch({"task": batch["task"], "digest": batch["digest"], "shingles": pa.array(found, pa.list_(pa.int64()))}).filter(meant)

    def link(table: pa.Table) -> pa.Table:
        digests, shingles = np.asarray(table["digest"]), table["shingles"].combine_chunks()
        sizes = np.diff(np.asarray(shingles.offsets))
        first = find_links(sizes, np.asarray(shingles.flatten()))
        return pa.table({"a": digests, "b": digests[first]})

    texts = documents.select("doc_id", "text").join(tasks, "doc_id").select("text", "digest", "task")
    links = (
        texts.mapInArrow(read_sets, "task long, digest long, shingles array<long>")
        .groupBy("task").applyInArrow(lambda table: link(table), "a long, b long").where("a <> b")
    )
    linked = known.join(components(links), known["digest"] == F.col("node"), "left").select(
        "digest", "doc_id", F.coalesce("component", "digest").alias("component")
    )
    names = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.select("digest", "component").join(names, "component").select("digest", "component_id")
    return described.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
