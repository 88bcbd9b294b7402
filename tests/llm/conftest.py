"""Rows that the tests of this folder share. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi ter sun ver da po ri nel gat hum".split()


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Copies, near copies, shared passages, repeated text, and null, blank and one-word texts."""
    base, passage = sentence(1, 120), sentence(2, 60)
    rows = [(i, sentence(100 + i, 40 + i)) for i in range(12)]
    rows += [(20, base), (21, base), (22, base.upper()), (23, base + " " + sentence(3, 6)), (24, base.replace("ka", "KA", 3))]
    rows += [(30 + i, f"{sentence(200 + i, 15)} {passage}\n{sentence(300 + i, 9)}") for i in range(4)]
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, "word"), (44, "word"), (45, "é " * 400), (46, passage + " " + passage)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    schema = "doc_id long, text string, source string, block int, component_id string, size string"
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y") for i, t in texts], schema)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
