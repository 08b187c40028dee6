"""Token counts, alignment and packing against the tokenizers' own results."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barkeep.llm import alignment, packing, token_counts, vocabularies

ODD = [
    None, "", " ", "a  b", " lead", "trail ", "x\ny\tz\x1c\x0b\x85q", "<|endoftext|> <s> </s> <unk>", "a<|startoftext|><|endoftext|>b <|ENDOFTEXT|>",
    "日本語 🙂 é ﬁ ½", "ΣΑΣ İstanbul don't IT'LL é", "aaaaaaa" * 50, "▁x", "x" * 3000, " " * 5000 + "q", "the same", "the same",
]


@pytest.fixture(scope="module")
def rows(texts):
    draw = random.Random(5)
    mixed = ["".join(draw.choice("aeinst '.<|>1İΣσé́\n\t日endoftext") for _ in range(60)) for _ in range(200)]
    return [(i, t) for i, t in texts if len(t or "") < 50_000] + [(None, "no id"), *((1000 + i, t) for i, t in enumerate(ODD + mixed))]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n_tokens string, part int").repartition(3)


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_tokenizer(table, rows):
    whole = tokenizer(token_counts.VOCABULARY)
    want = Counter((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter(tuple(r) for r in token_counts.count_tokens(table).collect()) == want


def test_counts_stay_right_when_kept_words_are_dropped(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 3)
    words = token_counts.WordCounts(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    text = "one two three four five, one two " * 3
    assert words.of_text(text) == len(tokenizer(token_counts.VOCABULARY).encode(text, add_special_tokens=False).ids) and len(words) <= 3


@pytest.mark.parametrize("markers", [True, False])
def test_byte_level_ids_equal_the_tokenizer(rows, markers):
    whole, encode = tokenizer("byte_bpe_50k.json"), vocabularies.byte_bpe(os.environ["TOKENIZER_DIR"], markers)
    whole.encode_special_tokens = not markers
    for text in [t or "" for _, t in rows] + ["a" + " " * 1_000_000 + "<|endoftext|>b"]:
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_long_white_space_and_markers_are_packed(spark):
    text = "a<|endoftext|>" + "\n" * 300_000
    got = packing.pack(packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), with_ids=True)).orderBy("piece").collect()
    assert [i for r in got for i in r["ids"]] == [*tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 0]


def spans(ids, tokens):
    ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def test_alignment_equals_brute_force(table, rows, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(alignment, "PART_BYTES", 20_000)
    monkeypatch.setattr(alignment, "PRODUCT_BYTES", 3_000)
    folder = os.environ["TOKENIZER_DIR"]
    first, second = tokenizer("byte_bpe_50k.json"), SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    first.encode_special_tokens = True
    names = vocabularies.byte_bpe_tokens(folder), [vocabularies.piece_bytes(second.id_to_piece(i)) for i in range(second.get_piece_size())]
    documents = []
    for doc_id, text in rows:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or any(b"".join(n[i] for i in side) != (" " + text).encode() for side, n in zip(ids, names)):
            ids = [], []
        a, b = (spans(side, n) for side, n in zip(ids, names))
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        inside = [[[i for s, _, i in side if low <= s < high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        documents.append((doc_id, a, b, inside, links))
    in_documents = Counter(pair for *_, links in documents for pair in set(links))
    highest = {}
    for (i, _), n in in_documents.items():
        highest[i] = max(highest.get(i, 0), n)
    want = Counter(
        (doc_id, len(a), len(b), len(inside), len(links), sum(len(x) * len(y) for x, y in inside), sum(in_documents[p] == highest[p[0]] for p in links),
         sum(in_documents[p] for p in links), ";".join("|".join(",".join(map(str, side)) for side in group) for group in inside))
        for doc_id, a, b, inside, links in documents
    )
    assert Counter(tuple(r) for r in alignment.align(table).collect()) == want


@pytest.mark.parametrize("common", [1, 300])
def test_rare_and_common_pairs_add_up_alike(table, monkeypatch, common):
    monkeypatch.setattr(alignment, "PART_BYTES", 20_000)
    monkeypatch.setattr(alignment, "PRODUCT_BYTES", 3_000)
    want = Counter(tuple(r) for r in alignment.align(table, digest=True).collect())
    monkeypatch.setattr(alignment, "COMMON", common)
    assert Counter(tuple(r) for r in alignment.align(table, digest=True).collect()) == want


def test_links_of_common_pairs_are_added_up_where_they_are_stored(spark):
    rows = [(1, "wind over stone " * 9), (None, None), (1, ""), (2, "wind over water"), (2, "wind over water")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = alignment._linked_parts(documents, vocabularies.vocabulary_folder(None), True).toArrow()
    pairs = pieces["pairs"].combine_chunks().flatten()
    common = pa.table({"pairs": pairs, "n": [3] * len(pairs), "best": [True] * len(pairs)})
    found = pa.Table.from_batches(alignment._common_sums(common)(pieces.to_batches())).to_pylist()
    assert [r["doc_id"] for r in found] == [i for i, _ in rows] and sum(r["n_links"] > 0 for r in found) == 3
    assert all(r["pairs"] == r["times"] == [] and r["n_best"] == r["n_links"] and r["count_sum"] == 3 * r["n_links"] for r in found)


def test_no_documents_give_no_rows(table):
    assert alignment.align(table.limit(0)).count() == token_counts.count_tokens(table.limit(0)).count() == 0


def test_alignment_keeps_its_rows_small(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCT_BYTES", 3_000)
    table = spark.createDataFrame([(i, "" if i < 2 else "wind over stone " * 60) for i in range(40)], "doc_id long, text string").coalesce(1)
    rows = alignment._linked_parts(table, vocabularies.vocabulary_folder(None), True).collect()
    assert len({r["part"] for r in rows}) == 1 and sum(len(r["doc_id"]) for r in rows) == 40
    assert max(len(r["doc_id"]) for r in rows) <= 6
    assert sum(len(r["pairs"]) > 0 for r in rows) == 1
