"""The stages of the corpus pipeline one by one, and all of them on small tables."""

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "ab"[n % 2], None if t is None else len(t)) for n, (i, t) in enumerate(rows)], DOCUMENTS)


def test_one_of_every_group_of_copies_stays(spark):
    one, two = prose(1, 300), prose(2, 300)
    rows = [
        (7, one), (3, one + " end"), (None, one), (9, prose(3, 300)), (9, prose(3, 300)),
        (None, two), (None, two), (None, two + " end"), (11, None), (12, ""), (13, " "), (None, None), (None, None),
    ]
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, table(spark, rows), "").collect()]
    assert sorted(i for i, _ in kept if i is not None) == [3, 9, 11, 12, 13]
    assert sum(i is None for i, _ in kept) == sum(i is None for i, _ in rows)


def test_secrets_are_masked_and_no_document_is_lost(spark):
    # Credentials made up for the test.
    rows = [(1, "before password = hunter2hunter2 after"), (2, None), (3, ""), (4, "plain words stay"), (4, "plain words stay")]
    got = [(r["doc_id"], r["text"], r["n_chars"]) for r in corpus_pipeline.mask_secrets(spark, table(spark, rows), "").collect()]
    texts = dict((i, t) for i, t, _ in got)
    assert len(got) == 5 and "hunter2" not in texts[1] and texts[1].startswith("before ") and texts[1].endswith(" after")
    assert texts[4] == "plain words stay" and all(n == (None if t is None else len(t)) for _, t, n in got if t)


@pytest.mark.parametrize("rows", [[], [(i, prose(i, 120)) for i in range(40)] + [(50 + i, "zq9 xk7 " * 60 + str(i)) for i in range(20)]])
def test_all_stages_on_small_tables(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 50)) for i, _ in rows if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {i for i, _ in rows if i < 50}  # prose stays, and junk goes
    places = {}
    for r in pieces:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
