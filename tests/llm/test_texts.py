"""Operators on texts against brute force in plain Python."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barkeep.llm import credentials, fingerprints, language_model, neighbours, packing, resampling, set_join


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_copies_equal_all_pairs(documents, texts):
    sets, parent = [shingles(t) for _, t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = parent[i], parent[j]
                parent = [new if p == old else p for p in parent]
    least = defaultdict(list)
    for (doc_id, _), p in zip(texts, parent):
        least[p].append(doc_id)
    want = Counter((i, len(s), min((x for x in least[p] if x is not None), default=None)) for (i, _), s, p in zip(texts, sets, parent))
    assert Counter(tuple(r) for r in set_join.near_copies(documents).collect()) == want


def test_links_in_blocks_find_every_chain():
    draw = np.random.default_rng(0)
    base, sets = draw.permutation(100000)[:400], []
    for i in range(60):  # each differs a little from the one before it, so the ends of a chain have little in common
        base = base.copy()
        base[draw.integers(0, 400, 12)] = 200000 + 1000 * i + np.arange(12)
        sets.append(np.unique(base))
    sets += [np.arange(5), np.arange(4), np.arange(1000, 1001)]
    first = set_join.find_links(np.array([len(s) for s in sets]), np.concatenate(sets))
    assert set(first[:60]) == {0} and first[60] == first[61] == 60 and first[62] == 62


def test_secrets_by_form_and_by_randomness(spark):
    # Made-up credentials.
    rows = [
        (1, "my Password: 'hunter2hunter2' and AKIA" + "Q7" * 10), (2, None), (3, ""), (4, "secret=token = abcdefgh"),
        (5, "x" * 50 + " internationalisationally/and/so/forth " + "0123456789abcdef" * 2), (6, "𝄞 token=abcdef"),
    ]
    draw = np.random.default_rng(1)
    letters = np.array(list(credentials.ALPHABETS["base64"][:62]))
    rows += [(10 + i, "key " + "".join(draw.choice(letters, 40)) + " kept") for i in range(40)]
    found = {r["doc_id"]: r["s"] for r in credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", credentials.spans_text(F.col("secrets")).alias("s")).collect()}
    assert found[1] == "assign:3:28,access:34:58" and found[2] == found[3] == found[4] == ""
    assert found[5] == f"hex:{rows[4][1].index('0123')}:{len(rows[4][1])}" and found[6] == "assign:2:14"
    assert sum(found[10 + i] == "random:4:44" for i in range(40)) >= 30


def test_spans_by_form_equal_plain_matching(spark, monkeypatch):
    monkeypatch.setattr(credentials, "GROUP", 3)
    draw = np.random.default_rng(5)
    # Made-up credentials and parts of them.
    parts = ["token", "Secret=", "api_key: '", "APIKEY", "=", ": ", '"', " ", "𝄞", "hunter2", "abc", "AKIA", "AKIA" + "Z9" * 9, "0af3" * 7, "F" * 9, ".", "\n", "passwd"]
    rows = [(i, "".join(draw.choice(parts, draw.integers(0, 60)))) for i in range(400)]
    want = {}
    for i, text in rows:
        spans = []
        for rank, (kind, pattern, group, least) in enumerate(credentials.FORMS):
            spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        want[i] = sorted(spans)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", credentials.formed(F.col("text")))
    assert {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in df.collect()} == want
    for i, masked in df.select("doc_id", credentials.redacted(F.col("text"), F.col("secrets"))).collect():
        text, at, done = dict(rows)[i], 0, ""
        for start, _, end, _ in want[i]:
            done += text[at:start] + "[SECRET]" if start >= at else ""
            at = max(at, end)
        assert masked == done + text[at:]


def test_a_lone_key_is_found_among_ordinary_strings(spark):
    draw, found, ordinary = np.random.default_rng(1), 0, 0
    letters = list(credentials.ALPHABETS["base64"][:62])
    names = ["internationalisation", "river", "stone", "configuration", "path", "main", "user", "guide", "quality", "index", "network", "module"]
    for _ in range(20):
        # A made-up key and made-up paths.
        rows = [(i, "see " + "/".join(draw.choice(names, 5))) for i in range(300)] + [(300, "key " + "".join(draw.choice(letters, 44)))]
        secrets = credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("secrets") > 0).select("doc_id").collect()
        found += (300,) in {tuple(r) for r in secrets}
        ordinary += len(secrets) - ((300,) in {tuple(r) for r in secrets})
    assert found >= 18 and ordinary <= 0.05 * 20 * 300


def test_redaction_joins_overlapping_spans(spark):
    df = spark.createDataFrame([("token=" + "ab12" * 8 + " stays",), (None,), ("clean",)], "text string")
    got = credentials.find_secrets(df).select(credentials.redacted(F.col("text"), F.col("secrets"))).collect()
    assert [r[0] for r in got] == ["[SECRET] stays", None, "clean"]


def test_sketches_estimate_and_merge(spark):
    left, right = " ".join(f"w{i}" for i in range(1000)), " ".join(f"w{i}" for i in range(500, 1500))
    a, b = (fingerprints.sketch(F.lit(t)) for t in (left, right))
    half = fingerprints.sketch(F.lit(" ".join(f"w{i}" for i in range(504))))
    rest = fingerprints.sketch(F.lit(" ".join(f"w{i}" for i in range(500, 1000))))
    row = spark.range(1).select(
        fingerprints.resemblance(a, b), fingerprints.containment(half, a), fingerprints.distinct_shingles(a),
        fingerprints.merged(half, rest) == a, fingerprints.resemblance(a, a), fingerprints.resemblance(a, fingerprints.sketch(F.lit(None).cast("string"))),
    ).first()
    assert abs(row[0] - 496 / 1496) < 0.15 and row[1] > 0.75 and abs(row[2] / 996 - 1) < 0.3
    assert row[3] and row[4] == 1.0 and row[5] == 0.0


@pytest.mark.parametrize("ids", [[5], [None, None], [3, 1, None, 2, 3, 9, 0, -4] * 3, []])
def test_next_row_wraps_around(spark, ids):
    rows = spark.createDataFrame([(i, f"{n:03d}") for n, i in enumerate(ids)], "k long, v string")
    order = sorted(((i is None, -(i or 0), f"{n:03d}") for n, i in enumerate(ids)))
    want = {a[2]: b[2] for a, b in zip(order, order[1:] + order[:1])}
    assert {r["v"]: r["n"] for r in neighbours.with_next(rows, "k", "v", "n").collect()} == want


def test_scores_follow_word_counts(documents, texts):
    train = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    got = language_model.score(documents.withColumn("train", train)).collect()
    seen = Counter(w for i, t in texts if i is None or i % 5 for w in [*words(t), None])
    total = sum(seen.values())
    log_p = lambda w: math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1)))
    want = sorted((i or -1, len(words(t)) + 1, round(sum(log_p(w) for w in [*words(t), None]), 5)) for i, t in texts)
    assert sorted((r["doc_id"] or -1, r["n_tokens"], round(r["base_score"], 5)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)


def test_byte_model_is_a_distribution():
    contexts = np.array([(0x20 << 32 | b) << 8 | n for b in (1, 2) for n in range(256)])
    p = 10 ** language_model._tree(contexts, np.random.default_rng(0).integers(0, 9, 512))
    assert np.allclose(p.reshape(2, 256).sum(axis=1), 1)


def by_recursion(codes, counts, code):
    """log10 probability of a code's last byte, by walking down one path of the tree and adding up whole subtrees."""
    letters = [(tuple(int(c) >> 8 * (language_model.DEPTH - i) & 0xFF for i in range(language_model.DEPTH)), int(c) & 0xFF, int(n)) for c, n in zip(codes, counts)]
    lg = math.lgamma

    def decisions(context, step, value):
        bits = [(b >> 7 - step & 1, n) for c, b, n in letters if c[: len(context)] == context and b >> 8 - step == value]
        ones, both = sum(n for bit, n in bits if bit), sum(n for _, n in bits)
        return ones, both, lg(ones + 0.5) + lg(both - ones + 0.5) - lg(both + 1) - math.log(math.pi), len(bits) > 0

    def weight(context, step, value):
        own = decisions(context, step, value)[2]
        if len(context) == language_model.DEPTH:
            return own
        below = {c[: len(context) + 1] for c, b, _ in letters if c[: len(context)] == context and b >> 8 - step == value}
        return np.logaddexp(own, sum(weight(c, step, value) for c in below)) - math.log(2)

    path, last = tuple(int(code) >> 8 * (language_model.DEPTH - i) & 0xFF for i in range(language_model.DEPTH)), int(code) & 0xFF
    total = 0
    for step in range(8):
        value, bit, mixed = last >> 8 - step, last >> 7 - step & 1, None
        for size in reversed(range(language_model.DEPTH + 1)):
            ones, both, own, _ = decisions(path[:size], step, value)
            predicted = ((ones if bit else both - ones) + 0.5) / (both + 1)
            if mixed is None or not decisions(path[: size + 1], step, value)[1]:
                mixed = predicted
            else:
                stop = math.exp(own - math.log(2) - weight(path[:size], step, value))
                mixed = stop * predicted + (1 - stop) * mixed
        total += math.log10(mixed)
    return total


def test_trees_side_by_side_equal_a_recursive_one(spark):
    draw = np.random.default_rng(3)
    codes = np.unique(draw.integers(0x61, 0x64, (150, 6)) @ (1 << 8 * np.arange(6)))
    counts = draw.integers(0, 5, len(codes))
    whole = language_model._tree(codes, counts)
    assert np.allclose(whole[:40], [by_recursion(codes, counts, c) for c in codes[:40]])
    totals = spark.createDataFrame([(int(c), int(n)) for c, n in zip(codes, counts)], "code long, n long").repartition(3)
    got = {r["code"]: r["log_p"] for r in language_model.context_model(totals).collect()}
    assert len(got) == len(codes) and np.allclose([got[int(c)] for c in codes], whole)


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "red fox ran far " * 20, True) for i in range(20)]
    rows += [(100, "red fox ran far red fox ran far", False), (101, "fox red far ran fox red far ran", False)]
    got = {r["doc_id"]: r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    assert abs(got[100]["base_score"] - got[101]["base_score"]) < 1e-6 and got[100]["score"] > got[101]["score"] + 3


def test_each_part_is_scored_by_a_task_of_its_own_with_the_same_results(spark, monkeypatch):
    rows = [(i, f"red fox {i % 7} ran far {i % 3}", i % 4 > 0) for i in range(60)]
    rows += [(None, "red fox", True), (None, None, False), (5, "red fox 5 ran far 2", True), (61, "", True), (62, None, True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    whole = language_model.score(documents).collect()
    monkeypatch.setattr(language_model, "PART_ROWS", 6)
    parts = math.ceil(len(rows) / 6)
    found = language_model.score(documents)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    tasks = found.groupBy(F.spark_partition_id()).agg(F.count_distinct(part).alias("parts")).collect()
    assert len(tasks) == parts and all(t["parts"] == 1 for t in tasks)


def test_pieces_give_the_tokens_back_and_fill_sequences(documents, texts):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(documents, with_ids=True, length=64), 64).collect()
    whole = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        if r["doc_id"] not in (8,):
            assert r["start"] == len(whole[r["doc_id"]])
            whole[r["doc_id"]] += r["ids"]
    assert all(whole[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts if i != 8)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))] and sum(n for _, n in placed) <= 64
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 64 + 8


def test_resampling_tells_held_out_junk_from_prose(spark):
    draw = np.random.default_rng(2)
    text = lambda junk: " ".join("".join(draw.choice(list("etaoins"), 5)) + ("###" if junk else "") for _ in range(40))
    rows = [(i, text(i % 4 == 0), "x") for i in range(400)] + [(1000, None, "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_weight string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(200)] + [(None, True), (7, None)], "doc_id long, good boolean")
    kept = {r["doc_id"] for r in resampling.resample(docs, labels).collect()}
    held_out = range(200, 400)
    assert np.mean([(i in kept) == (i % 4 != 0) for i in held_out]) > 0.95
    assert resampling.resample(docs, labels.limit(0)).count() == len(rows)


def test_resampling_keeps_clean_documents_where_only_labelled_ones_hold_junk(spark):
    draw = np.random.default_rng(4)
    text = lambda junk: " ".join("".join(draw.choice(list("etaoins"), 5)) + ("###" if junk else "") for _ in range(40))
    docs = spark.createDataFrame([(i, text(i < 100)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i >= 100) for i in range(200)], "doc_id long, good boolean")
    kept = {r["doc_id"] for r in resampling.resample(docs, labels).collect()}
    assert len(kept & set(range(100, 600))) >= 490 and len(kept & set(range(100))) <= 10
