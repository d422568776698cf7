import random

import pytest

SCHEMA = "doc_id long, text string, source string, part int, packed string, key long, n long, score double, block long"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, short, long, repeated and near copies."""
    rng = random.Random(5)
    base = sentence(rng, 120)
    words = base.split()
    texts = [None, "", " \n ", "one", "One two.", base, base, " ".join(["changed", *words[1:]]), " ".join(words[:60]),
             sentence(rng, 6000), "x" * 20_000, "ab cd " * 300, "é 東京 👍🏽\x00  end", base.upper(), sentence(rng, 40) + "\n" + sentence(rng, 40)]
    rows = [(i, t, None if i % 3 else "host", 1, "p", 2, 3, 0.5, 4) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, base, None, 1, "p", 2, 3, 0.5, 4)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
