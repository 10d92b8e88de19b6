from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import hidden_markov as hmm
from tests.llm.conftest import sentence


def small_model(tokens=6, states=3, seed=4):
    rng = np.random.default_rng(seed)
    rows = lambda n: (lambda m: m / m.sum(axis=1, keepdims=True))(rng.uniform(0.1, 1, (n, states)))
    return hmm.Model(rows(2), rows(states), rng.uniform(0.2, 2, (tokens, states)).astype(np.float32))


def all_paths(model, tokens, start):
    """Every path of states with its share, one by one."""
    for path in itertools.product(range(len(model.move)), repeat=len(tokens)):
        p = start[path[0]] * model.tilt[tokens[0], path[0]]
        for a, b, t in zip(path, path[1:], tokens[1:]):
            p *= model.move[a, b] * model.tilt[t, b]
        yield path, float(p)


def test_factors_and_counts_equal_sums_over_all_paths():
    model, rng = small_model(), np.random.default_rng(1)
    texts = [rng.integers(0, 6, n) for n in (1, 6, 3, 5)]
    tokens, offsets = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    want = [math.log(sum(p for _, p in all_paths(model, t, model.start[0]))) for t in texts]
    for longest in (1, 2, 4, 100):
        assert hmm.log_factors(model, tokens, offsets, longest) == pytest.approx(want, abs=1e-5)
    sums = np.zeros((6 + 3 + 2, 3))
    for t in texts:
        whole = sum(p for _, p in all_paths(model, t, model.start[0]))
        for path, p in all_paths(model, t, model.start[0]):
            sums[-2, path[0]] += p / whole
            for token, state in zip(t, path):
                sums[token, state] += p / whole
            for a, b in zip(path, path[1:]):
                sums[6 + a, b] += p / whole
    assert hmm.expected_counts(model, tokens, offsets, together=3) == pytest.approx(sums, abs=1e-5)
    assert hmm.expected_counts(model, tokens, offsets, longest=2)[:6].sum() == pytest.approx(len(tokens), abs=1e-4)


def test_probabilities_of_all_one_word_texts_sum_to_one():
    vocab_weights = np.array([5.0, 9, 3, 1, 2])
    model = hmm.next_model(np.random.default_rng(2).uniform(0, 9, (5 + 3 + 2, 3)), vocab_weights)
    assert vocab_weights / vocab_weights.sum() @ model.tilt == pytest.approx(np.ones(3), abs=1e-6)


def test_counts_and_held_out_scores(spark, documents):
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(1, 60), "abcde" if i % 2 else "vwxyz") for i in range(400)]
    texts += [None, "", " \t\n", "UPPER upper É", "unseen-word", "a " * 30000]
    docs = documents(texts, row="clash", tokens="clash")
    is_held_out = F.col("doc_id") % 5 == 1
    found = hmm.score_texts(docs, is_held_out, ["doc_id", "row"], states=4, own_tilts=50, rounds=8).collect()
    got = {r["doc_id"]: r for r in found}
    words = [re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts) and found[0]["row"] == "clash"
    for i, ws in enumerate(words):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["held_out"]) == (len(ws), sum(w in counts for w in ws), total, i % 5 == 1)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), rel=1e-9)
    held_out = [r for r in found if r["held_out"]]
    # Two made-up languages: telling them apart is worth about a bit a word.
    gain = sum(r["score"] - r["base_score"] for r in held_out if r["n_tokens"] < 100)
    assert gain > 0.1 * sum(r["n_tokens"] for r in held_out if r["n_tokens"] < 100)


def test_nothing_to_learn_from(spark, documents):
    assert hmm.score_texts(documents([]), F.lit(False), ["doc_id"]).count() == 0
    rows = hmm.score_texts(documents(["a b", None]), F.lit(True), ["doc_id"], rounds=1).collect()
    assert [r["n_known"] for r in rows] == [0, 0] and all(math.isfinite(r["score"]) for r in rows)
