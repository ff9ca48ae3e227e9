"""Small made-up documents with odd rows, for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, node string, _counts int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioubcdfgst", k=draw.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, near copies, repeated rows and odd characters.

    The extra columns have names that the operators use themselves."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    texts = [
        base, base, " ".join(near), None, "", " \n\t ", "one", "<|endoftext|> a\u0085b  'S café 日本 \U0001F600▁x",
        prose(2, 30_000), "x" * 50_000, *(prose(i, 80) for i in range(3, 30)),
    ]
    rows = [(i, text, "en", "n", 1) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
