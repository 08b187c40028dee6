"""Keep the documents that look like a target: importance resampling with hashed n-grams.

Two generative models are counts over hashed n-grams, one of texts that are
labelled good and one of all texts. A document's weight is the ratio of its
probabilities under both. Gumbel noise on the logarithm of the weight and a cut
at the k-th largest sum draw k documents without replacement, each in
proportion to its weight.

The n-grams are runs of three bytes and pairs of words. A pair is hashed by the
difference of its words, so a word that follows itself counts the same for all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.ordering import number_rows
from barkeep.llm.words import Words, blocks, scatter

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SAMPLE = 50_000
SMOOTHING = 0.5


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of every n-gram: first the byte runs, then the word pairs, in buckets of their own."""
    data = words.bytes.astype(np.uint32)
    runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    of_byte = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    same = of_byte[2:] == of_byte[:-2]
    yield runs[same].astype(np.int64), of_byte[2:][same]
    pairs = scatter(words.hash[1:] - words.hash[:-1]) >> np.uint64(64 - BUCKET_BITS)
    same = words.text[1:] == words.text[:-1]
    yield pairs[same].astype(np.int64) + BUCKETS, words.text[1:][same]


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Log ratio of target to raw probability for every bucket.

    ``labels`` has ``doc_id`` and ``good``. The target model learns from at most
    ``sample`` documents labelled good, the raw model from all documents.
    """
    chosen = labels.where("good").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("target", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            target = np.array([t is True for t in batch["target"].to_pylist()], bool)
            for first, rows, words in blocks(batch["text"]):
                for bucket, text in _features(words):
                    totals[0] += np.bincount(bucket, minlength=2 * BUCKETS)
                    totals[1] += np.bincount(bucket[target[first : first + rows][text]], minlength=2 * BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.record_batch({"bucket": seen, "raw": totals[0][seen], "target": totals[1][seen]})

    counts = marked.select("text", "target").mapInArrow(count, "bucket long, raw long, target long")
    totals = np.zeros((2, 2, BUCKETS))
    for bucket, raw, target in counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        totals[:, bucket // BUCKETS, bucket % BUCKETS] = raw, target
    share = (totals + SMOOTHING) / (totals + SMOOTHING).sum(axis=2, keepdims=True)
    return np.log(share[1] / share[0]).ravel()


def weigh(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``log_weight`` to documents with a ``text``; NULL and empty texts weigh 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for first, rows, words in blocks(batch["text"]):
                for bucket, text in _features(words):
                    total[first : first + rows] += np.bincount(text, model[bucket], rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], [*batch.schema.names, "log_weight"])

    documents = documents.drop("log_weight")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]
    return documents.mapInArrow(score, ", ".join([*fields, "log_weight double"]))


def count_good(weighed: DataFrame, labels: DataFrame) -> int:
    """How many documents weigh at least as much as the threshold that best separates the labelled good from the bad.

    Weights are compared in steps of about 1%, so that few rows reach the driver however many labels there are.
    """
    marks = labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    step = F.round(F.asinh("log_weight") * 100).cast("long").alias("step")
    count = lambda good: F.count_if(F.col("good") == good)
    steps = weighed.select("doc_id", step).join(marks, "doc_id", "left").groupBy("step").agg(F.count("*"), count(True), count(False))
    ordered = np.array(sorted(tuple(r) for r in steps.collect()), np.int64).reshape(-1, 4)
    n, good, bad = ordered[:, 1:].T
    # Errors of a cut before each step, and after the last: good documents below it and bad ones above.
    errors = np.append(0, np.cumsum(good)) + bad.sum() - np.append(0, np.cumsum(bad))
    return int(n[np.argmin(errors) :].sum())


def gumbel(*key: str | Column | int) -> Column:
    """Standard Gumbel noise that depends on ``key`` alone, so that a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*[F.lit(k) if isinstance(k, int) else k for k in key]), 11) + 0.5) / F.lit(2.0**53)
    return -F.log(-F.log(uniform))


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, sample: int = SAMPLE, seed: int = 0) -> DataFrame:
    """The documents drawn, with all their columns and ``log_weight``.

    ``share`` of all documents is drawn: by default as many as look good by
    their weight, and all if there are no labels. Ties go to the smaller
    ``doc_id``; rows that repeat one with its ``doc_id`` share its fate.
    """
    labels = labels.where(F.col("good").isNotNull() & F.col("doc_id").isNotNull())
    if share is None and labels.isEmpty():
        return documents.drop("log_weight").withColumn("log_weight", F.lit(0.0))
    weighed = weigh(documents, fit(documents, labels, sample))
    key = F.round(F.col("log_weight") + gumbel(F.col("doc_id"), seed), 6)
    order = F.struct((-key).alias("key"), F.col("doc_id"))
    ranked = number_rows(weighed.select(order.alias("at")), ["at"], name="place", as_int=False, split_ties=True)
    number = count_good(weighed, labels) if share is None else round(share * ranked.count())
    last = ranked.where(F.col("place") == max(number, 1)).first()
    if last is None:
        return weighed
    return weighed.where(order <= F.struct(F.lit(last["at"]["key"]).alias("key"), F.lit(last["at"]["doc_id"]).cast("long").alias("doc_id")))
