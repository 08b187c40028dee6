"""Count a text's tokens without making them: byte-pair merging on a heap and a linked list.

A word starts as one symbol a byte. The heap holds its adjacent pairs that the
vocabulary merges, by rank, and the list its symbols. Each merge takes away one
symbol, so a word has as many tokens as it had symbols, less its merges. Words
repeat, so a task keeps the counts of those it has met, up to a fixed number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from barkeep.llm.vocabularies import vocabulary_folder

VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 1 << 19
KEPT_LENGTH = 64


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain when the lowest-ranked adjacent pair, the first of equals, is merged again and again."""
    n, rank_of = len(symbols), ranks.get
    heap = [(rank, at) for at, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
    if not heap:
        return n
    heapify(heap)
    symbols, left_of, right_of, remaining = [*symbols, ""], list(range(-1, n)), list(range(1, n + 2)), n
    while heap:
        rank, at = heappop(heap)
        taken = right_of[at]
        # A pair that a merge has changed since has another rank, or none.
        if rank_of((symbols[at], symbols[taken])) != rank:
            continue
        merged = symbols[at] = symbols[at] + symbols[taken]
        symbols[taken] = ""
        after = right_of[at] = right_of[taken]
        remaining -= 1
        if after < n:
            left_of[after] = at
            if (rank := rank_of((merged, symbols[after]))) is not None:
                heappush(heap, (rank, at))
        before = left_of[at]
        if before >= 0 and (rank := rank_of((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
    return remaining


class WordCounts(dict):
    """Tokens of a word without white space, worked out when first asked for."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"] or ""
        self.markers = [token["content"] for token in content["added_tokens"]]
        tokenizer = Tokenizer.from_file(vocabulary)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: bytes) -> int:
        text, count = word.decode(), 0
        # ASCII letters alone are one part, and stand for themselves in the vocabulary.
        parts = [text] if word.isalpha() else [part for part, _ in self.split(text)]
        for part in parts:
            count += merged_count([*part[:-1], part[-1] + self.end], self.ranks)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; each of the vocabulary's own markers in it is one."""
        for marker in self.markers:
            if marker in text:
                parts = text.split(marker)
                return len(parts) - 1 + sum(map(self.of_text, parts))
        plain = text.lower() if text.isascii() else self.normalize(text)
        return sum(map(self.__getitem__, plain.encode().split()))


def count_tokens(documents: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole ``text``, one row a document.

    ``folder`` holds the vocabulary, by default what ``TOKENIZER_DIR`` names. It
    must lower-case texts and drop white space, and mark the ends of words as
    its file says. A NULL or empty text has no bytes and no tokens. Repeated
    and NULL ids are kept as they are, and other columns are left out.
    """
    path = os.path.join(vocabulary_folder(folder), vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(path)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            columns = [batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([words.of_text(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
