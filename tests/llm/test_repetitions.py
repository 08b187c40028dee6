"""Runs of repeated words against brute force."""

import random
import re

import pytest

from barkeep.llm import repetitions


def expected(text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    runs = sorted((start, period, length) for (start, length), period in found.items())
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [(start, length, period) for start, period, length in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("least,lookups", [(12, 1 << 20), (2, 50), (5, 7)])
def test_runs_equal_brute_force(spark, least, lookups, monkeypatch):
    monkeypatch.setattr(repetitions, "LOOKUPS", lookups)
    draw, texts = random.Random(least), [None, "", " \n", "a", "A a " * 9, "é É " * 9, "x " * 3000, " ".join(map(str, range(500))) * 3]
    for _ in range(500):
        words = [draw.choice("abcde"[: draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(60))]
        at, period = draw.randrange(len(words) + 1), draw.randrange(1, 8)
        texts.append(draw.choice([" ", "  ", "\n"]).join(words[:at] + (words[at : at + period] * 9)[: draw.randrange(50)] + words[at:]))
    rows = [(i or None, t, "x") for i, t in enumerate(texts)]
    got = repetitions.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), least).collect()
    assert {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in got} == {i: expected(t, least) for i, t, _ in rows}


def test_tables_without_rows_or_words(spark):
    rows = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert repetitions.collapse_runs(rows.limit(0)).count() == 0
    assert [tuple(r) for r in repetitions.collapse_runs(rows).collect()] == [(1, [], "")]
