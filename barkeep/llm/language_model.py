"""Score texts by a byte model learnt from the corpus: context-tree weighting.

The model spells a text byte by byte, a byte as eight yes-or-no decisions. One
space follows each word, and one more ends the text. A decision is predicted
from the bytes before it, up to ``DEPTH`` and across spaces into earlier words.
For every context of every length, the empty one included, the corpus gives
counts, and from them a Krichevsky-Trofimov estimate. Context-tree weighting
mixes the estimates of all lengths, each weighted by how well it codes the
training texts compared with the longer contexts below it. The trees below each
pair of last bytes are computed side by side; only sums of a fixed size go up to
the node of the last byte, and from there to the root.

Texts are scored in parts of a few thousand documents. A part lists its distinct
words and contexts once, looks them up in the corpus by joins and returns to its
texts with the values, so no task ever holds the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.mixing import word_count
from barkeep.llm.words import IS_SPACE, Words, all_words, grouped

DEPTH = 5
END = 0x20  # ends a word; a second one ends the text
WORD = np.uint64(1 << 63)  # marks the codes of words; contexts have smaller ones
END_CODE = np.int64(-(1 << 63))
PART_ROWS = 8192
BATCH_ROWS = 512
MERGE_CODES = 1 << 19  # lists of codes are merged when so many, and twice what the last merge left, have come together


def _spelling(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, with the spaces that end words and texts: the code of its context and itself, and its text."""
    texts, length = len(words.offsets) - 1, words.end - words.start + 1
    size = np.bincount(words.text, length, texts).astype(np.int64) + 1
    # DEPTH spaces before each text are the context of its first byte.
    last = np.cumsum(size + DEPTH) - 1
    padding = ((last - size - DEPTH + 1)[:, None] + np.arange(DEPTH)).ravel()
    letter, counted = np.ones((2, (size + DEPTH).sum()), bool)
    letter[padding] = letter[last] = counted[padding] = False
    letter[np.cumsum(length) - 1 + DEPTH * (words.text + 1) + words.text] = False
    stream = np.full(len(letter), END, np.uint8)
    stream[letter] = words.bytes[~IS_SPACE[words.bytes]]
    code = np.zeros(max(len(stream) - DEPTH, 0), np.int64)
    for back in [*range(1, DEPTH + 1), 0]:
        code <<= 8
        code |= stream[DEPTH - back : len(stream) - back]
    return code[counted[DEPTH:]], np.repeat(np.arange(texts), size)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in no order, and for every code the number of its distinct one."""
    found = pa.array(codes.view(np.int64)).dictionary_encode()
    return np.asarray(found.dictionary), np.asarray(found.indices)


def _batches(table: pa.Table) -> Iterator[tuple[pa.Table, Words, np.ndarray, np.ndarray]]:
    """A few rows at a time with their words, and the codes and texts of their bytes."""
    for first in range(0, table.num_rows, BATCH_ROWS):
        some = table.slice(first, BATCH_ROWS)
        words = all_words(some["text"])
        yield some, words, *_spelling(words)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    distinct, _, number = grouped(np.concatenate(codes))
    return distinct, np.bincount(number, np.concatenate(counts), len(distinct)).astype(np.int64)


def _listed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and contexts in the texts, with their counts in the training texts."""
    codes, counts, kept = [np.array([END_CODE])], [np.array([np.asarray(table["train"]).sum()])], 0
    for some, words, context, text in _batches(table):
        train = np.asarray(some["train"])
        for code, of in ((words.hash | WORD, words.text), (context, text)):
            distinct, number = _distinct(code)
            codes.append(distinct)
            counts.append(np.bincount(number[train[of]], minlength=len(distinct)))
        if sum(map(len, codes)) > 2 * kept + MERGE_CODES:
            merged, n = _merged(codes, counts)
            codes, counts, kept = [merged], [n], len(merged)
    return _merged(codes, counts)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by 6; relative error under 1e-10 for x of 0.5 or more."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def _decide(keys: np.ndarray, n: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``step``-th decision of sorted keys (context and next byte) that occur ``n`` times.

    Returns each key's node (its context and the decisions before), how often
    each node occurs, the logarithm of its estimate, and what it predicts for each key.
    """
    node = np.cumsum(np.diff(keys >> 8 - step, prepend=-1) != 0) - 1
    bit = keys >> 7 - step & 1
    ones, both = np.bincount(node, n * bit), np.bincount(node, n)
    estimate = _log_gamma(ones + 0.5) + _log_gamma(both - ones + 0.5) - _log_gamma(both + 1) - math.log(math.pi)
    return node, both, estimate, (np.where(bit == 1, ones[node], (both - ones)[node]) + 0.5) / (both[node] + 1)


def _weigh(estimate: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the mixture of a node's estimate with that of its longer contexts, and the estimate's share in it."""
    weighted = np.logaddexp(estimate, longer) - math.log(2)
    return weighted, np.exp(estimate - math.log(2) - weighted)


def _mix(seen: np.ndarray, stop: np.ndarray, predicted: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Predictions of a context and the longer ones; a longer one that training never saw has nothing to say."""
    return np.where(seen, stop * predicted + (1 - stop) * longer, predicted)


def _branches(codes: np.ndarray, counts: np.ndarray, shortest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every code's eight decisions, mixed over the lengths from ``shortest`` to ``DEPTH``, and what the node above needs.

    That is whether training has seen the context of length ``shortest``, and in 2 rows
    of 256 the count of each byte and the logarithm of each decision's mixture.
    """
    keys, _, up = grouped(codes)
    levels = [(keys, np.bincount(up, counts, len(keys)), up)]
    for _ in range(DEPTH - shortest):
        keys, _, up = grouped(keys >> 16 << 8 | keys & 0xFF)
        levels.append((keys, np.bincount(up, levels[-1][1], len(keys)), up))
    mixed, seen, sums = np.empty((8, len(codes))), np.empty((8, len(codes)), bool), np.zeros((2, 256))
    sums[0] = np.bincount(keys & 0xFF, levels[-1][1], 256)
    for step in range(8):
        below = None
        for keys, n, up in levels:
            node, both, estimate, predicted = _decide(keys, n, step)
            if below is None:
                at, weighted = up, estimate
                mixed[step] = predicted[at]
            else:
                at, parent = up[at], np.empty(len(weighted), np.int64)
                parent[below] = node[up]
                weighted, stop = _weigh(estimate, np.bincount(parent, weighted, len(estimate)))
                mixed[step] = _mix(seen[step], stop[node][at], predicted[at], mixed[step])
            seen[step], below = (both[node] > 0)[at], node
        decision = np.empty(len(weighted), np.int64)
        decision[below] = 1 << step | (keys & 0xFF) >> 8 - step
        sums[1] += np.bincount(decision, weighted, 256)
    return mixed, seen, sums


def _above(sums: np.ndarray) -> np.ndarray:
    """What a node passes on to the one above it, from the ``sums`` of all branches below it."""
    passed = np.array([sums[0], np.zeros(256)])
    for step in range(8):
        seen = np.flatnonzero(sums[0])
        node, _, estimate, _ = _decide(np.arange(256), sums[0], step)
        weighted = _weigh(estimate, sums[1][1 << step : 2 << step])[0]
        # Only decisions that some code takes have been counted below.
        taken = np.unique(node[seen]) if len(seen) else seen
        passed[1][(1 << step) + taken] = weighted[taken]
    return passed


def _tree(codes: np.ndarray, counts: np.ndarray, above: list[np.ndarray] | None = None) -> np.ndarray:
    """log10 probability of the last byte of every code after its context, mixed over all context lengths.

    If these are not all codes of the corpus, ``above`` has the sums over all
    branches of each node that they share with others, from the longest context to the root.
    """
    mixed, seen, sums = _branches(codes, counts, len(above or [0]))
    for n, longer in above or [sums]:
        for step in range(8):
            node, both, estimate, predicted = _decide(np.arange(256), n, step)
            stop = _weigh(estimate, longer[1 << step : 2 << step])[1][node]
            mixed[step] = _mix(seen[step], stop[codes & 0xFF], predicted[codes & 0xFF], mixed[step])
            seen[step] = (both[node] > 0)[codes & 0xFF]
    return np.log10(mixed).sum(axis=0)


def context_model(totals: DataFrame) -> DataFrame:
    """``code`` and ``log_p`` of every context and next byte, from each ``code`` and its count ``n`` in training."""

    def branch(table: pa.Table) -> pa.Table:
        sums = _branches(np.asarray(table["code"]), np.asarray(table["n"]), 2)[2]
        return pa.table({"pair": table["pair"][:1], "sums": [sums.ravel()]})

    def added(table: pa.Table) -> np.ndarray:
        # In a fixed order, so that a task that is run again gives the same sums.
        return np.sum(table.sort_by("pair")["sums"].to_pylist(), axis=0)

    def last_byte(table: pa.Table) -> pa.Table:
        return pa.table({"pair": table["pair"], "sums": [added(table)] * table.num_rows})

    def node(table: pa.Table) -> pa.Table:
        return pa.table({"pair": table["pair"][:1], "sums": [_above(np.reshape(table["sums"][0].as_py(), (2, 256))).ravel()]})

    def tree(table: pa.Table, above: pa.Table) -> pa.Table:
        codes, n = np.asarray(table["code"]), np.asarray(table["n"])
        sums = [np.reshape(above[c][0].as_py(), (2, 256)) for c in ("sums", "root")]
        return pa.table({"code": codes, "log_p": _tree(codes, n, sums)})

    def rooted(table: pa.Table) -> pa.Table:
        return pa.table({"byte": pa.array(np.asarray(table["pair"]) >> 8), "root": [added(table)] * table.num_rows})

    by_pair = totals.select("code", "n", F.shiftright("code", 8 * (DEPTH - 1)).alias("pair")).groupBy("pair")
    schema, byte = "pair long, sums array<double>", F.shiftright("pair", 8)
    # At most 256 pairs for each last byte, and then one row for each last byte.
    nodes = by_pair.applyInArrow(lambda table: branch(table), schema).groupBy(byte).applyInArrow(lambda table: last_byte(table), schema)
    passed = nodes.groupBy(byte.alias("byte")).agg(F.min_by("sums", "pair").alias("sums"), F.min("pair").alias("pair"))
    root = passed.select("pair", "sums").groupBy("pair").applyInArrow(lambda table: node(table), schema).groupBy().applyInArrow(
        lambda table: rooted(table), "byte long, root array<double>"
    )
    above = nodes.withColumn("byte", byte).join(root, "byte").select("pair", "sums", "root")
    return by_pair.cogroup(above.groupBy("pair")).applyInArrow(lambda a, b: tree(a, b), "code long, log_p double")


def _part_numbers(spark: SparkSession, parts: int) -> list[int]:
    """Numbers for ``parts`` parts that Spark deals to as many partitions, one to each.

    Consecutive numbers would share partitions at random, and a task sorts all it gets at once.
    """
    number = F.col("id").cast("int")
    # So many candidates that no partition stays without one.
    each = spark.range(32 * parts).groupBy(F.pmod(F.hash(number), F.lit(parts))).agg(F.min(number).alias("number"))
    return sorted(r["number"] for r in each.collect())


def score(documents: DataFrame) -> DataFrame:
    """Score documents (``doc_id``, ``text``, ``train``) by models of those with ``train``.

    Returns ``doc_id``, ``train``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (word counts
    with 0.1 added), ``score`` (the byte model's log10 probability of all
    tokens) and ``bits_per_byte``. NULL texts are empty: they have only an end.
    Repeated rows are scored, and learnt from, each on its own.
    """
    documents = documents.select("doc_id", "text", "train")
    length = word_count(F.col("text")) + 1
    rows, trained = documents.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("train"), length)), F.lit(0))).first()
    numbers = _part_numbers(documents.sparkSession, max(1, math.ceil(rows / PART_ROWS)))
    parts = len(numbers)
    dealt = documents.withColumn("part", F.get(F.lit(numbers), F.pmod(F.xxhash64("doc_id"), F.lit(parts)))).repartition(parts, "part")

    def listed(table: pa.Table) -> pa.Table:
        codes, counts = _listed(table)
        return pa.table({"part": np.full(len(codes), table["part"][0].as_py(), np.int32), "code": codes, "n": counts})

    def scored(table: pa.Table, values: pa.Table) -> pa.Table:
        codes, value, new = (np.asarray(values[c]) for c in ("code", "value", "new"))
        order = np.argsort(codes)
        codes, value = codes[order], value[order]
        at = lambda wanted: value[np.searchsorted(codes, wanted)]
        ends, found = at(np.array([END_CODE]))[0], []
        for some, words, context, text in _batches(table):
            n = some.num_rows
            distinct, number = _distinct(words.hash | WORD)
            count = at(distinct)
            total = lambda x: np.bincount(words.text, x[number], n)
            known = total(count > 0).astype(np.int64) + int(ends > 0)
            base = total(np.log10(count + 0.1)) + math.log10(ends + 0.1)
            distinct, spelt = _distinct(context)
            model = np.bincount(text, at(distinct)[spelt], n)
            found.append((np.bincount(words.text, minlength=n) + 1, known, base, model, np.bincount(text, minlength=n)))
        tokens, known, base, model, size = (np.concatenate(x) for x in zip(*found, strict=True))
        first_seen = np.zeros(table.num_rows, np.int64)
        first_seen[0] = new.sum()
        return pa.table({
            "doc_id": table["doc_id"], "train": table["train"], "n_tokens": tokens, "n_known": known, "known_words": first_seen,
            "base": base, "score": model, "size": size,
        })

    by_code = Window.partitionBy("code").orderBy("part")
    everywhere = by_code.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    codes = dealt.groupBy("part").applyInArrow(lambda table: listed(table), "part int, code long, n long").select(
        "part", "code", F.sum("n").over(everywhere).alias("total"), F.row_number().over(by_code).alias("place")
    )
    # The condition on the code waits for the window, so that both uses of the list share one shuffle.
    contexts = codes.where(F.when(F.col("place") == 1, F.col("code") >= 0)).select("code", F.col("total").alias("n"))
    values = codes.join(context_model(contexts), "code", "left").select(
        "part", "code", F.coalesce("log_p", F.col("total").cast("double")).alias("value"),
        ((F.col("code") < 0) & (F.col("total") > 0) & (F.col("place") == 1)).alias("new"),
    )
    schema = "doc_id long, train boolean, n_tokens long, n_known long, known_words long, base double, score double, size long"
    rows = dealt.groupBy("part").cogroup(values.repartition(parts, "part").groupBy("part")).applyInArrow(lambda a, b: scored(a, b), schema).checkpoint()
    vocabulary = rows.agg(F.coalesce(F.sum("known_words"), F.lit(0))).first()[0]
    everything = math.log10(trained + 0.1 * (vocabulary + 1))
    return rows.select(
        "doc_id", "train", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * everything).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("size")).alias("bits_per_byte"),
    )
