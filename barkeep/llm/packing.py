"""Pack tokenised documents into sequences of fixed length by the sum-of-squares rule.

A piece goes where it leaves the squared counts of open sequences, per number of
free places, smallest. That keeps free spaces of many sizes at hand, so that
later pieces find one that fits. Spark deals the pieces into tasks, each task
packs its own, longest first, and leaves a few sequences open at most.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.vocabularies import byte_bpe, vocabulary_folder

LENGTH = 2048
END = 0


class SumOfSquares:
    """Open sequences by their free places; ``place`` says where the next piece goes."""

    def __init__(self, length: int):
        self.length = length
        self.open = np.zeros(length + 1, np.int64)
        self.sequences: dict[int, list[int]] = defaultdict(list)
        self.started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset of a piece of ``size`` tokens, 1 to ``length``."""
        before, after = self.open[size:-1], self.open[: self.length - size]
        # Half the change of the sum when one sequence moves from one count of free places to another.
        change = np.where(before > 0, after - before + 1.0, np.inf)
        change[:1] -= 0.5  # a full sequence is no longer open
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= self.open[self.length - size] + 0.5:
            free = best + size
            sequence = self.sequences[free].pop()
            self.open[free] -= 1
        else:
            free, sequence = self.length, self.started
            self.started += 1
        if free > size:
            self.open[free - size] += 1
            self.sequences[free - size].append(sequence)
        return sequence, self.length - free


def token_pieces(documents: DataFrame, folder: str | None = None, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those over ``length`` tokens; the first piece takes the odd length.

    ``folder`` holds the vocabulary, by default what ``TOKENIZER_DIR`` names.
    Every document ends with token 0, so a NULL or empty one is that token alone. The
    vocabulary's own end marker inside a text is one token.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.
    """
    folder = vocabulary_folder(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(folder, markers=True)
        for batch in batches:
            rows, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                tokens = encode(text.as_py() or "")
                tokens.append(END)
                tokens = np.array(tokens, "<u4")
                edges = [0, *range(len(tokens) % length or length, len(tokens) + 1, length)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens[start:end])))
                    if with_ids:
                        ids.append(tokens[start:end].astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if columns:
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, gapless from 0 in each sequence, to pieces with a ``length`` of 1 to ``length``.

    Sequence ids are unique, not consecutive. Columns of these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing, first = SumOfSquares(length), TaskContext.get().partitionId() << 33
        for batch in batches:
            placed = [packing.place(size) for size in batch["length"].to_pylist()]
            sequence, offset = (pa.array(x, pa.int64()) for x in (zip(*placed) if placed else ([], [])))
            sequence = pa.array(np.asarray(sequence) + first)
            yield pa.RecordBatch.from_arrays([*batch.columns, sequence, offset], [*batch.schema.names, "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]
    dealt = pieces.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return dealt.mapInArrow(assign, ", ".join([*fields, "sequence_id long", "offset long"]))
