"""Find stretches of text in which the same words come round again and again, and collapse them.

A run is a stretch of words that repeats with a period, at least twice, and that
no neighbouring word extends. Every run ends in a branching square: twice the
same words, then a word that breaks the period. Its two halves begin suffixes
that agree for exactly one period, so an enhanced suffix array shows them: where
two neighbouring parts of the array share ``depth`` words, each suffix of the
smaller part looks ``depth`` words ahead and back, and asks the inverse array
whether the suffix there lies in the other part. Squares are then rotated to the
left as far as the period holds, which gives the runs. No tree is built.

Texts are handled in blocks. Words count as different letters in every text, so
one array serves a whole block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barkeep.llm.words import Words, blocks, scatter

LEAST_WORDS = 12
LOOKUPS = 1 << 20  # suffixes looked up at once
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixArray(NamedTuple):
    """Suffixes in ``order`` and their ``rank``; ``levels[k]`` ranks them by their first 2**k letters alone."""

    order: np.ndarray
    rank: np.ndarray
    levels: list[np.ndarray]


def _first_of_equals(values: np.ndarray) -> np.ndarray:
    """For sorted values, where the stretch of equal ones around each begins."""
    new = np.append(True, values[1:] != values[:-1])
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def suffix_array(letters: np.ndarray) -> SuffixArray:
    """Sort all suffixes by doubling the length compared; those that are told apart drop out."""
    n, width = len(letters), 1
    active = np.argsort(letters, kind="stable")
    first = _first_of_equals(letters[active])
    rank = np.empty(n, np.int64)
    rank[active] = first
    levels = [np.append(rank, -1).astype(np.int32)]
    while True:
        # A suffix still has equals if the next one in order shares its first, or it shares that of the one before.
        tied = np.append(first[1:] == first[:-1], False)
        active = active[tied | np.append(False, tied[:-1])]
        if not len(active):
            break
        after = active + width
        key = rank[active] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        old, first = rank[active], _first_of_equals(key)
        rank[active] = old + first - _first_of_equals(old)
        levels.append(np.append(rank, -1).astype(np.int32))
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return SuffixArray(order, rank, levels)


def shared_depths(suffixes: SuffixArray) -> np.ndarray:
    """How many letters each suffix in order shares with the one before; -1 before the first and after the last."""
    a, b = suffixes.order[:-1].copy(), suffixes.order[1:].copy()
    for k in reversed(range(len(suffixes.levels) - 1)):
        same = suffixes.levels[k][a] == suffixes.levels[k][b]
        a[same] += 1 << k
        b[same] += 1 << k
    return np.concatenate([[-1], a - suffixes.order[:-1], [-1]])


def _parts(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every boundary, the one before it with a smaller depth and the next whose depth is no larger."""
    before, after, open_ = [0] * len(depths), [len(depths) - 1] * len(depths), [0]
    for at in range(1, len(depths) - 1):
        depth = depths[at]
        while depths[open_[-1]] >= depth:
            after[open_.pop()] = at
        before[at] = open_[-1]
        open_.append(at)
    return np.array(before), np.array(after)


def _branching_squares(suffixes: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of all squares whose next letter breaks the period."""
    depths, n = shared_depths(suffixes), len(suffixes.order)
    before, after = _parts(depths.tolist())
    at = np.flatnonzero(depths > 0)
    if not len(at):
        return
    below = at - before[at] <= after[at] - at
    small, large = np.where(below, before[at], at), np.where(below, at, before[at])
    small_end, large_end = np.where(below, at, after[at]), np.where(below, after[at], at)
    sizes, depth = small_end - small, depths[at]
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(LOOKUPS, ends[-1] + LOOKUPS, LOOKUPS), "left") + 1
    for low, high in zip([0, *cuts], [*cuts, len(at)]):
        number = np.repeat(np.arange(low, min(high, len(at))), sizes[low:high])
        if not len(number):
            continue
        member = small[number] + np.arange(len(number)) - (ends - sizes)[number] + (ends - sizes)[low]
        here = suffixes.order[member]
        for there in (here + depth[number], here - depth[number]):
            rank = suffixes.rank[np.clip(there, 0, n - 1)]
            hit = (there >= 0) & (there < n) & (rank >= large[number]) & (rank < large_end[number])
            yield np.minimum(here, there)[hit], depth[number][hit]


def find_runs(letters: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` letters and two periods, by start, then period."""
    suffixes = suffix_array(letters) if len(letters) else None
    found = list(_branching_squares(suffixes)) if suffixes else []
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, period = (np.concatenate(x) for x in zip(*found))
    end = start + 2 * period
    for k in reversed(range(len(suffixes.levels) - 1)):
        back = start - (1 << k)
        same = (back >= 0) & (suffixes.levels[k][np.maximum(back, 0)] == suffixes.levels[k][np.maximum(back, 0) + period])
        start = np.where(same, back, start)
    enough = end - start >= least
    start, end, period = start[enough], end[enough], period[enough]
    # A run also shows as squares of several periods each; the smallest counts.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    first = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def _may_repeat(letters: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Whether a letter's text has any ``width`` letters twice, as every text with a run of twice as many does."""
    n = len(letters) - width + 1
    if n < 2:
        return np.zeros(len(letters), bool)
    window = np.zeros(n, np.uint64)
    for i in range(width):
        window = scatter(window + letters[i : i + n])
    window = np.where(text[:n] == text[width - 1 :], window, np.arange(n, dtype=np.uint64))
    by = np.argsort(window)
    twice = window[by[1:]] == window[by[:-1]]
    return np.isin(text, text[by[1:][twice]])


def _joined(words: Words, kept: np.ndarray, n_texts: int) -> pa.Array:
    """The kept words of every text with one space between them."""
    start, size, text = words.start[kept], (words.end - words.start)[kept], words.text[kept]
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    room = size + ~last
    ends = np.cumsum(room)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - room), room)
    data = words.bytes[np.minimum(source, len(words.bytes) - 1)] if len(source) else np.zeros(0, np.uint8)
    data[ends[~last] - 1] = 0x20
    offsets = np.append(0, np.cumsum(np.bincount(text, room, n_texts))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _block(words: Words, n_texts: int, least: int) -> tuple[pa.Array, pa.Array]:
    letters = scatter(words.hash ^ scatter(words.text.astype(np.uint64) + np.uint64(1)))
    chosen = np.flatnonzero(_may_repeat(letters, words.text, least // 2))
    start, length, period = find_runs(letters[chosen], least)
    # Chosen texts are whole, so a run's words are neighbours in the block too.
    start = chosen[start]
    edges = np.zeros(len(letters) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    text = words.text[start]
    number = start - np.searchsorted(words.text, text)
    offsets = np.append(0, np.cumsum(np.bincount(text, minlength=n_texts))).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (number, length, period)], fields=list(RUN))
    return pa.ListArray.from_arrays(pa.array(offsets), runs), _joined(words, np.cumsum(edges[:-1]) == 0, n_texts)


def collapse_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every whole ``text`` and drop their repeats, one row a document.

    Returns ``doc_id``, ``runs`` (start as a word number from 0, length and
    smallest period in words, by start, then period) and ``collapsed``, the text
    with one space between words and without the words that any run holds after
    its first period. Words are parted by ASCII white space, and case matters. A
    run has at least ``least`` words and two periods. NULL and empty texts have
    no runs and collapse to the empty text. Repeated and NULL ids are kept as
    they are, and other columns are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_texts, words in blocks(batch["text"], fold=False):
                columns = [batch["doc_id"].slice(first, n_texts), *_block(words, n_texts, least)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(collapse, schema)
