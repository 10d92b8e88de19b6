"""Text components against a dense decomposition of the same matrix."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
import regex

from parcelscope.ml.term_components import term_components


def dense(texts):
    bags = [Counter(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", (t or "").lower()))) for t in texts]
    terms = sorted(set().union(*bags))
    weight = {t: math.log((len(texts) + 1) / (sum(t in b for b in bags) + 1)) for t in terms}
    return np.array([[b[t] * weight[t] for t in terms] for b in bags])


def test_squares_equal_squared_singular_values(spark):
    rng = random.Random(4)
    # Made-up comments: few frequent words, many rare ones.
    words = ["Entrega", "não", "não", "chegou", "ótimo", "10", "prazo"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(words[min(int(rng.expovariate(0.03)), 306)] for _ in range(rng.randint(0, 12))) + rng.choice(["", "!", " 😀", ", "]) for _ in range(700)]
    texts += [None, "", "  ", "?!"] * 20 + texts[:30] * 3
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = term_components(df, "text", k=20, block_texts=200).orderBy("id").collect()
    got = np.array([r["components"] for r in rows])
    a = dense(texts)
    values = np.linalg.svd(a, compute_uv=False)[:20] ** 2
    assert (got ** 2).sum(axis=0) == pytest.approx(values, rel=0.01)
    assert np.abs(got[[i for i, t in enumerate(texts) if not a[i].any()]]).max() == 0
    # Inner products between components vanish, as those of singular vectors do.
    assert np.abs(got.T @ got - np.diag((got ** 2).sum(axis=0))).max() < 1e-6 * values[0]


def test_fewer_terms_than_components(spark):
    df = spark.createDataFrame([("a b",), ("b A",), ("c",), (None,)], "text string")
    got = np.array([r["components"] for r in term_components(df, "text", k=5).collect()])
    assert got.shape == (4, 5) and np.abs(got[:, 2:]).max() == 0 and (np.abs(got).max(axis=1) > 0).sum() == 3
    assert [r["components"] for r in term_components(df.where("text IS NULL"), "text", k=2).collect()] == [[0.0, 0.0]]
