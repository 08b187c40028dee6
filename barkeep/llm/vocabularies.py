"""Public vocabularies read from a folder: encoders that run inside tasks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

BYTE_BPE = "byte_bpe_50k"
# How the texts of the byte-level vocabulary are split before merging.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = ("<|endoftext|>", 50256)
# White space as long as this overflows the stack of tiktoken's matcher.
LONG_SPACE = 50_000


def vocabulary_folder(folder: str | None) -> str:
    """``folder``, or by default what ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


def byte_bpe(folder: str, markers: bool) -> Callable[[str], list[int]]:
    """An encoder for the byte-level vocabulary: the ids that its JSON file gives with tokenizers.

    With ``markers`` the vocabulary's own marker in a text becomes its one
    token; without, it is split like any other text. Ranks with tiktoken are
    several times as fast; only texts with very long white space, which it
    can't split, take the JSON file.
    """
    import tiktoken

    with open(os.path.join(folder, f"{BYTE_BPE}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(BYTE_BPE, pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=dict([MARKER]))
    long_space, slow = re.compile(r"\s{%d}" % LONG_SPACE), []

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and long_space.search(text):
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_file(os.path.join(folder, f"{BYTE_BPE}.json")))
                slow[0].encode_special_tokens = not markers
            return slow[0].encode(text, add_special_tokens=False).ids
        if markers and MARKER[0] in text:
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def byte_bpe_tokens(folder: str) -> list[bytes]:
    """What every id of the byte-level vocabulary stands for; its marker stands for its own letters."""
    with open(os.path.join(folder, f"{BYTE_BPE}.tiktoken"), "rb") as lines:
        by_id = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [by_id.get(i, MARKER[0].encode()) for i in range(MARKER[1] + 1)]


def piece_bytes(piece: str) -> bytes:
    """What a piece of a sentencepiece vocabulary stands for: ``<0xHH>`` is one byte, U+2581 a space."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()
