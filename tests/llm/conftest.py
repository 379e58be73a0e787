"""Small documents, odd ones included, that every corpus operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light under seven mountain bird calls over green field while rain falls slow".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "s"]) for _ in range(words))


# doc_id, text, source, and columns whose names operators also use for their own.
ODD_ROWS = [
    (1, prose(1, 60), "a", 0.5, 1), (2, None, "a", None, None), (3, "", "b", 0.1, 2), (4, "  \n\t ", None, 0.2, 3),
    (5, prose(1, 60), "b", 0.5, 1), (6, prose(6, 90), None, 0.9, 4), (6, prose(6, 90), None, 0.9, 4),
    (None, prose(8, 40), "a", 0.3, 5), (9, "word " * 30_000, "b", 0.4, 6), (10, "x" * 50_000, "a", 0.4, 7),
]
SCHEMA = "doc_id long, text string, source string, score double, block int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
