"""Align the tokens of two tokenizers over the same texts, and count which ids go together in the corpus.

Each tokenizer gives an incidence matrix of tokens by bytes, held as compressed
rows. The product of one with the other's transpose, worked out row by row, has
an entry for each pair of tokens that share bytes: a link. Where tokens of both
end at one byte, the text falls into groups, and products of the tokens'
incidence with groups count what each group links.

Documents are handled in parts of a few megabytes. A part lists its distinct id
pairs once, and Spark adds up in how many documents each pair is linked. Few
pairs make up most links: every task gets the sums of the ``COMMON`` commonest
and adds them up where the links are stored. Only links of rarer pairs go
through a shuffle, to meet their sums part by part. No task ever holds the pairs
of the corpus, and a part is stored in pieces, so that no row is large.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.vocabularies import byte_bpe, byte_bpe_tokens, piece_bytes, vocabulary_folder
from barkeep.session import work_folder

PIECES = "piece_bpe_32k.model"
PRODUCT_BYTES = 1 << 18  # texts whose links are worked out in one product
PART_BYTES = 1 << 22  # texts whose id pairs are listed together
ROW_GROUP_BYTES = 1 << 24
COMMON = 1 << 17  # id pairs whose sums every task holds: 2 MB, however large the corpus
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
SUMS = {"n_best": "best", "count_sum": "n"}  # by document, of what is known of each linked pair


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has the columns ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def spans(lengths: np.ndarray) -> Rows:
    """Tokens by bytes: tokens that follow one another, each covering ``lengths`` bytes."""
    starts = np.append(0, np.cumsum(lengths))
    return Rows(starts, np.arange(starts[-1]))


def transposed(matrix: Rows, n_columns: int) -> Rows:
    """Columns as rows, the rows of each in order."""
    row = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    return Rows(np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=n_columns))), row[np.argsort(matrix.columns, kind="stable")])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of ``left`` times ``right``: each row gathers the right rows that its columns name."""
    sizes = np.diff(right.starts)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    ends = np.cumsum(sizes)
    column = right.columns[np.arange(len(row)) + np.repeat(right.starts[left.columns] - (ends - sizes), sizes)]
    if len(row) > 1 and not np.all((row[1:] > row[:-1]) | (column[1:] >= column[:-1])):
        by = np.lexsort((column, row))
        row, column = row[by], column[by]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[: len(row)])
    return row[new], column[new], np.diff(np.append(new, len(row)))


class Tokens(NamedTuple):
    """Ids of several texts in a row, how many each text has, and their lengths in bytes."""

    ids: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _group_texts(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, names: tuple[list, list]) -> list[str]:
    """The groups of every text, as ``a1,a2|b1;a3|b2,b3``."""
    # Groups follow one another over all texts; within one, the first tokenizer's ids come first.
    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    side = np.append(np.zeros(len(group_a), bool), np.ones(len(group_b), bool))[order]
    group = np.concatenate([group_a, group_b])[order]
    mark = np.where(np.append(group[1:] != group[:-1], True)[: len(group)], 2, np.append(side[1:] != side[:-1], False)[: len(group)].astype(int))
    code = np.concatenate([a.ids, b.ids + len(names[0]) // 3])[order] * 3 + mark
    table = names[0] + names[1]
    ends = np.cumsum(a.counts + b.counts)
    written = [table[c] for c in code.tolist()]
    return ["".join(written[end - n : end])[:-1] for end, n in zip(ends.tolist(), (a.counts + b.counts).tolist())]


def link_texts(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The links of texts that both tokenizers cover: first and second token of each, both tokens' groups, and links within groups by text."""
    rows_a, rows_b = spans(a.lengths), spans(b.lengths)
    first, second, _ = product(rows_a, transposed(rows_b, len(rows_a.columns)))
    both_end = np.zeros(len(rows_a.columns) + 1, np.int64)
    both_end[np.intersect1d(rows_a.starts[1:], rows_b.starts[1:], assume_unique=True)] = 1
    before = np.cumsum(both_end)
    group_a, group_b = before[rows_a.starts[:-1]], before[rows_b.starts[:-1]]
    # Tokens by groups, times groups by tokens, times ones: how many tokens of the other side share a token's group.
    in_group = np.bincount(group_b, minlength=int(before[-1]) + 1)[group_a]
    text = np.repeat(np.arange(len(a.counts)), a.counts)
    return first, second, group_a, group_b, np.bincount(text, in_group, len(a.counts)).astype(np.int64)


class Aligner:
    """Both tokenizers, ready to encode, with the bytes and the name of every id."""

    def __init__(self, folder: str, digest: bool):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.encode_a, self.digest = byte_bpe(folder, markers=False), digest
        self.encode_b = lambda texts: pieces.encode(texts, num_threads=1)
        self.bytes_a = byte_bpe_tokens(folder)
        self.bytes_b = [piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
        self.lengths = tuple(np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.names = tuple([f"{i}{mark}" for i in range(len(tokens)) for mark in ",|;"] for tokens in (self.bytes_a, self.bytes_b))

    def _tokens(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens by both; none for a text that either doesn't give back byte for byte."""
        found = []
        for text, b in zip(texts, self.encode_b(texts), strict=True):
            spaced = " " + text
            whole = spaced.encode()
            a = self.encode_a(spaced) if text and b"".join(map(self.bytes_b.__getitem__, b)) == whole else []
            found.append((a, b) if a and b"".join(map(self.bytes_a.__getitem__, a)) == whole else ([], []))
        sides = []
        for lists, lengths in zip(zip(*found), self.lengths):
            ids = np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
            sides.append(Tokens(ids, np.array([len(ids) for ids in lists]), lengths[ids]))
        return tuple(sides)

    def align(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
        """Columns of results by text, and every text's distinct linked id pairs: text, pair and how often."""
        a, b = self._tokens(texts)
        first, second, group_a, group_b, in_groups = link_texts(a, b)
        text_of = np.repeat(np.arange(len(texts)), a.counts)
        groups = _group_texts(a, b, group_a, group_b, self.names)
        if self.digest:
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        new_group = np.append(True, group_a[1:] != group_a[:-1])[: len(group_a)]
        columns = {
            "n_a": a.counts, "n_b": b.counts, "n_groups": np.bincount(text_of[new_group], minlength=len(texts)),
            "n_links": np.bincount(text_of[first], minlength=len(texts)), "n_group_links": in_groups, "groups": groups,
        }
        # Ids stay below 2**16, so text and pair fit into one number.
        keys, times = np.unique(text_of[first] << 32 | a.ids[first] << 16 | b.ids[second], return_counts=True)
        return columns, keys >> 32, keys & 0xFFFFFFFF, times


def _pieces(texts: pa.Array, limit: int) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in lists of about ``limit`` bytes, and the number of each list's first."""
    held, size, first = [], 0, 0
    for number, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            held, size, first = [], 0, number + 1
    if held:
        yield first, held


def _linked_parts(documents: DataFrame, folder: str, digest: bool) -> DataFrame:
    """One row a piece of a part: the results of its documents so far, and the id pairs that each links.

    The part's distinct pairs stand in the first of its rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([
        "part long", f"doc_id array<{kind}>", *[f"{c} array<bigint>" for c in COUNTS], "groups array<string>",
        "n_pairs array<int>", "linked binary", "times binary", "pairs array<bigint>", "pair_documents array<int>",
    ])
    names = ["part", "doc_id", *COUNTS, "groups", "n_pairs", "linked", "times", "pairs", "pair_documents"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = Aligner(folder, digest), TaskContext.get().partitionId() << 33
        held, size = [], 0

        def close() -> Iterator[pa.RecordBatch]:
            distinct, uses = np.unique(np.concatenate([pairs for *_, pairs, _ in held]), return_counts=True)
            for number, (ids, results, texts, pairs, times) in enumerate(held):
                lists = [
                    ids, *[pa.array(results[c], pa.int64()) for c in COUNTS], pa.array(results["groups"], pa.string()),
                    pa.array(np.bincount(texts, minlength=len(ids)).astype(np.int32)),
                ]
                numbers = [pa.array([x.astype(np.uint32).tobytes()], pa.binary()) for x in (pairs, times)]
                listed = [pa.array(x if number == 0 else x[:0]) for x in (distinct, uses.astype(np.int32))]
                one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *map(one, lists), *numbers, *map(one, listed)], names)

        for batch in batches:
            for first, texts in _pieces(batch["text"], PRODUCT_BYTES):
                held.append((batch["doc_id"].slice(first, len(texts)), *aligner.align(texts)))
                size += sum(map(len, texts))
                if size >= PART_BYTES:
                    yield from close()
                    part, held, size = part + 1, [], 0
        if held:
            yield from close()

    return documents.select("doc_id", "text").mapInArrow(link, schema)


def _common_sums(common: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents with their sums over ``common`` pairs, and with the other pairs that they link."""
    # The last entry stands for every pair above the others.
    pairs = np.append(common["pairs"].to_numpy(), 1 << 32)
    values = {name: np.append(common[of].to_numpy(), 0) for name, of in SUMS.items()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)):
            found = {name: piece[name].flatten() for name in ("doc_id", *COUNTS, "groups")}
            n = len(found["doc_id"])
            linked, times = (np.frombuffer(piece[name][0].as_py(), np.uint32).astype(np.int64) for name in ("linked", "times"))
            document = np.repeat(np.arange(n), piece["n_pairs"].flatten())
            at = np.searchsorted(pairs, linked)
            rare = pairs[at] != linked
            for name, value in values.items():
                found[name] = pa.array(np.bincount(document, np.where(rare, 0, times * value[at]), n).astype(np.int64))
            starts = pa.array(np.append(0, np.cumsum(np.bincount(document[rare], minlength=n))), pa.int32())
            found["pairs"] = pa.ListArray.from_arrays(starts, linked[rare])
            found["times"] = pa.ListArray.from_arrays(starts, times[rare].astype(np.int32))
            names = ["doc_id", *COUNTS, *SUMS, "groups", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([pa.repeat(piece["part"][0], n), *[found[name] for name in names]], ["part", *names])

    return add_up


def _add_rare(documents: pa.Table, known: pa.Table) -> pa.Table:
    """A part's documents, with what is ``known`` of their remaining pairs added to their sums."""
    known, pairs = known.sort_by("pairs"), documents["pairs"].combine_chunks()
    document, times = np.asarray(pc.list_parent_indices(pairs)), np.asarray(documents["times"].combine_chunks().flatten())
    at = np.searchsorted(known["pairs"].to_numpy(), pairs.flatten())
    sums = {
        name: pc.add(documents[name], pa.array(np.bincount(document, times * known[of].to_numpy()[at], len(documents)).astype(np.int64)))
        for name, of in SUMS.items()
    }
    return pa.table({name: sums.get(name, documents[name]) for name in ("doc_id", *COUNTS, *SUMS, "groups")})


def align(documents: DataFrame, folder: str | None = None, digest: bool = False) -> DataFrame:
    """Align a byte-level and a piece tokenizer over every whole ``text``, one row a document.

    Both encode a space and the text; markers in texts are plain text. Returns
    ``doc_id``, tokens by each (``n_a``, ``n_b``), ``n_groups``, ``n_links``,
    ``n_group_links`` (token pairs that share a group), ``n_best`` (links whose id
    pair is linked in as many documents as any pair of its first id),
    ``count_sum`` (those document numbers, added up over links) and ``groups``,
    the ids of every group as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256.
    ``folder`` holds the vocabularies, by default what ``TOKENIZER_DIR`` names.

    A text that is NULL or empty, or that either tokenizer changes (other white
    space, for example), has no tokens: zeros and an empty ``groups``. Rows with
    repeated or NULL ids each count as a document; other columns are left out.
    """
    spark, path = documents.sparkSession, work_folder(documents.sparkSession, "alignment")
    # Readers take a row group's wide rows at once, so groups are small.
    _linked_parts(documents, vocabulary_folder(folder), digest).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    parts = spark.read.parquet(path)
    listed = parts.select("part", F.explode(F.arrays_zip("pairs", "pair_documents")).alias("entry")).select("part", "entry.*")
    # One id has at most as many partners as the other vocabulary has ids, so its window is bounded.
    partners = Window.partitionBy(F.shiftright("pairs", 16))
    known = listed.groupBy("pairs").agg(F.sum("pair_documents").alias("n")).withColumn("best", F.col("n") == F.max("n").over(partners)).checkpoint()
    common = known.orderBy(F.desc("n"), "pairs").limit(COMMON).toArrow().sort_by("pairs")
    rare = listed.join(F.broadcast(spark.createDataFrame(common.select(["pairs"]))), "pairs", "left_anti")
    found = rare.join(known, "pairs").select(F.col("part").alias("of"), "pairs", "n", "best")
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in [*COUNTS, *SUMS])
    settled = parts.drop("pairs", "pair_documents").mapInArrow(
        _common_sums(common), f"part long, doc_id {kind}, {counts}, groups string, pairs array<long>, times array<int>"
    )
    return settled.groupBy("part").cogroup(found.groupBy("of")).applyInArrow(_add_rare, f"doc_id {kind}, {counts}, groups string")
