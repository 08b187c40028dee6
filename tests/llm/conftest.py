"""Small document tables with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, target int, shard string"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "Light", "wind", "über", "salt", "moon"]) + str(draw.randint(0, 400)) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """NULL, empty and blank texts, few words, copies, near copies, a very long text, a repeated row and a NULL id."""
    long = prose(1, 300)
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (6, "a b c d"), (7, long), (8, long), (8, long),
        (9, long + " end"), (10, "start " + long + " end"), (11, prose(2, 200)), (12, prose(3, 20000)), (13, "𝄞 ünï " + prose(4, 30)),
        (None, prose(5, 40)),
    ]
    return rows + [(100 + i, prose(100 + i, 60)) for i in range(25)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with sources, one of them NULL, and columns whose names the operators also use."""
    rows = [(i, t, "en", [None, "a", "b", "c"][n % 4], None, "extra", 1, "extra") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
