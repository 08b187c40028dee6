"""Mixing, sharding, URL filter and vector search, and all operators on empty tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barkeep.llm import credentials, language_model, mixing, packing, resampling, set_join, sharding, url_filter, vector_search


def test_mix_meets_targets_without_overuse(spark):
    rows = [(i, [None, "a", "b", "c", "d"][min(i % 9, 4)], (i * 37) % 400) for i in range(900)] + [(5000, "tiny", 0), (5001, "a", None)]
    result, parts = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    got, source = result.collect(), {r[0]: r[1] for r in rows}
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 128 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r[2] or 0 for r in rows)) < 1
    assert parts.agg(F.sum("words")).first()[0] == sum(taken.values())
    assert parts.select("shard", "slot", "doc_id", "first_word").distinct().count() == parts.count()


def test_only_sources_below_their_target_are_repeated(spark):
    sizes = {"a": 300, "b": 200, "c": 300}  # weights 5, 2 and 1: a and b may double, c is above its target
    rows = [(i, "word " * 64, "en", s, 320) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in got} == {"a": 600, "b": 400, "c": 300}


def test_shards_are_even_gapless_and_repeatable(documents):
    place = lambda: sorted((r["doc_id"] or -1, r["shard"], r["slot"]) for r in sharding.place_in_shards(documents, 7, ["doc_id", "text"]).collect())
    placed = place()
    sizes = Counter(shard for _, shard, _ in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and placed == place()
    assert sorted((s, k) for _, s, k in placed) == sorted((s, k) for s, n in sizes.items() for k in range(n))


def test_url_rules_and_reputation(spark):
    urls = [
        "HTTP://Sub.Example.ORG/es/1", "https://example.org/en/12?x", "https://other.org", "https://x.com/fr/#a", "https://notcom/fr/",
        None, "no scheme", "", *[f"https://bad.com/de/{i}" for i in range(60)], "https://bad.com/it/1",
    ]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("sub.example.org", "/es/1", "example.org/es/", "block") and got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][:3] == ("other.org", "", None) and got[3] == ("x.com", "/fr/", "com/fr/", "allow") and got[4][2] is None
    assert got[5][:3] == got[6][:3] == got[7][:3] == ("", "", None)
    assert got[len(urls) - 1][2:] == (None, "block")


def test_public_suffixes_group_hosts(spark):
    suffixes = spark.createDataFrame([(x,) for x in ("jp", "or.jp", "*.ck", "!www.ck", "UK", "co.uk", "co.uk", None)], "suffix string")
    want = {
        "a.b.or.jp": ("b.or.jp", "or.jp"), "x.jp": ("x.jp", "jp"), "or.jp": ("or.jp", "or.jp"), "a.b.c.ck": ("b.c.ck", "c.ck"), "w.www.ck": ("www.ck", "ck"),
        "ck": ("ck", "ck"), "deep.shop.co.uk": ("shop.co.uk", "co.uk"), "a.b.unlisted": ("b.unlisted", "unlisted"), "": ("", ""), "localhost": ("localhost", "localhost"),
    }
    hosts = spark.createDataFrame([(h, 1) for h in want], "host string, good int")
    got = {r["host"]: (r["domain"], r["suffix"]) for r in url_filter.with_domains(hosts, suffixes).collect()}
    assert got == want
    short = {r["host"]: (r["domain"], r["suffix"]) for r in url_filter.with_domains(hosts).collect()}
    assert all(short[h] == want[h] for h in ("a.b.or.jp", "x.jp", "deep.shop.co.uk", "a.b.unlisted", "", "localhost"))


def test_reputation_equals_plain_python(spark):
    draw = np.random.default_rng(4)
    rows = [(f"h{i}.d{i // 3}.{'xyz'[i // 20]}", f"d{i // 3}.{'xyz'[i // 20]}", "xyz"[i // 20], int(draw.integers(0, 9)), int(draw.integers(0, 9) * (i % 3))) for i in range(60)]
    mean, posterior = (sum(r[3] for r in rows) + 1) / (sum(r[3] + r[4] for r in rows) + 2), {}
    prior = {r[0]: mean for r in rows}
    for level in (2, 1, 0):
        groups = {}
        for r in rows:
            good, bad, _ = groups.get(r[level], (0, 0, 0))
            groups[r[level]] = good + r[3], bad + r[4], prior[r[0]]
        beyond = sum((g - (g + b) * p) ** 2 - (g + b) * p * (1 - p) for g, b, p in groups.values())
        within = beyond / sum((g + b) * (g + b - 1) * p * (1 - p) for g, b, p in groups.values())
        strength = min(max(1 / within - 1, 1), 1000) if within > 0 else 1000
        posterior = {name: (p * strength + g, (1 - p) * strength + b) for name, (g, b, p) in groups.items()}
        prior = {r[0]: posterior[r[level]][0] / sum(posterior[r[level]]) for r in rows}
    got = url_filter.reputation(spark.createDataFrame(rows, "host string, domain string, suffix string, good long, bad long")).collect()
    assert len(got) == 60 and all(np.allclose((r["a"], r["b"]), posterior[r["host"]]) for r in got)


def test_nearest_vectors_equal_a_full_sort(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (0, vectors[0][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, [1.0, 2.0]), (305, [])]
    df = spark.createDataFrame(vectors, "vec_id long, x array<double>").select("vec_id", vector_search.whole_numbers(F.col("x")).alias("vector"))
    got = Counter(tuple(r) for r in vector_search.nearest(df.where("vec_id % 50 = 0"), df, 5).collect())
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors[:302]]
    want = Counter()
    for n, (i, q) in enumerate(usable):
        if i % 50 == 0:
            others = sorted((-int(q @ v), j) for m, (j, v) in enumerate(usable) if m != n)[:5]
            want.update((i, rank, j, -s) for rank, (s, j) in enumerate(others, 1))
    assert got == want


def test_one_very_common_vector(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-256, 256, (600, 8))
    vectors[::3] = vectors[0]
    vectors[::6, 0] ^= 1  # near copies lie in the same cells
    vectors[50] = 0  # has the same product with all
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    queries = df.where("vec_id % 50 = 0").select("vec_id", "vector", F.xxhash64("vec_id", "vector").alias("row"), F.lit(8).alias("width"))
    every = df.select("vec_id", "vector", F.xxhash64("vec_id", "vector").alias("row"), F.lit(8).alias("width"))
    assert vector_search.open_pairs(queries, every, *vector_search.grid(-256, 255), (1, 1), 6).count() < 12 * 12
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.nearest(df.where("vec_id % 50 = 0"), df, 5).collect()}
    for q in range(0, 600, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, rank] for rank in range(1, 6)] == [(i, -score) for score, i in best]


@pytest.mark.parametrize("largest", [100, 5_000, 10**6, 10**8])
def test_cells_leave_few_rows_open_and_lose_none(largest):
    draw = np.random.default_rng(largest)
    vectors = draw.integers(-largest, largest, (2000, 16), endpoint=True)
    bits, middle = vector_search.grid(-largest, largest)
    cells = ((vectors >> bits) - middle).astype(np.int8)
    scores, opened = 2 * vectors[:200] @ vectors.T, set()
    for query, row, low, high in vector_search.within_reach(vectors[:200], cells, bits, middle, 5):
        assert (low <= scores[query, row]).all() and (scores[query, row] <= high).all()
        opened |= set(zip(query.tolist(), row.tolist()))
    best = np.argsort(-scores, axis=1)[:, :5]
    assert opened >= {(q, r) for q in range(200) for r in best[q].tolist()}
    assert len(opened) < 2 * best.size


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    pages, vectors = spark.createDataFrame([], "url string"), spark.createDataFrame([], "vec_id long, vector array<long>")
    results = [
        credentials.find_secrets(none), set_join.near_copies(none), language_model.score(none.withColumn("train", F.lit(True))),
        packing.pack(packing.token_pieces(none)), resampling.resample(none, labels), sharding.place_in_shards(none, 3, ["doc_id"]),
        url_filter.judge(pages), vector_search.nearest(vectors, vectors, 5), *mixing.mix(none.withColumn("size", F.lit(1).cast("long"))),
    ]
    assert [df.count() for df in results] == [0] * len(results)
