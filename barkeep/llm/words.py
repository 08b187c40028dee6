"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Used inside Arrow functions, where Spark has already dealt out the rows. A word
is a run without ASCII white space; unless told otherwise, A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Words(NamedTuple):
    """The words of a block of texts: ``text`` is the number of the text that holds each, ``offsets`` where texts begin."""

    bytes: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def scatter(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUE = scatter(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of every ``data[start:end]``, from running sums over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * _powers(BASE, len(data)), out=sums[1:])
    return scatter((sums[end] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), len(data))[start])


def blocks(texts: pa.Array | pa.ChunkedArray, fold: bool = True) -> Iterator[tuple[int, int, Words]]:
    """Whole texts in blocks of about ``BLOCK_BYTES``: the first text's number, how many there are, and their words.

    NULL counts as empty. ``Words.text`` starts at 0 in every block. Without ``fold``, case matters.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        part = data[offsets[first] : offsets[last]]
        yield first, last - first, _words(LOWER[part] if fold else part, offsets[first : last + 1] - offsets[first])
        first = last


def all_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The words of all texts in one."""
    found, at = [], 0
    for first, _, words in blocks(texts):
        found.append(Words(words.bytes, words.offsets[:-1] + at, words.start + at, words.end + at, words.text + first, words.hash))
        at += len(words.bytes)
    empty = Words(np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 4, np.zeros(0, np.uint64))
    joined = Words(*[np.concatenate(x) for x in zip(*found, strict=True)]) if found else empty
    return joined._replace(offsets=np.append(joined.offsets, at))


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, end, text, _hashed(data, start, end))


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, the place of one occurrence of each, and for every value the number of its distinct one."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number
