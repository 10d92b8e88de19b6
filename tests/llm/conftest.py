"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture
def documents(spark):
    """Builds documents from texts: ids from 0, sources in turn, with the odd column names that operators must let pass."""
    def build(texts, sources=("a", "b", None), **columns):
        rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, DOCUMENTS)
        for name, value in columns.items():
            df = df.selectExpr("*", f"'{value}' AS {name}")
        return df
    return build
