from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from parcelscope.llm.components import components
from parcelscope.llm.shingles import shingle_sets
from parcelscope.llm.similar_sets import group_similar, set_keys
from tests.llm.conftest import sentence


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected_groups(rows):
    """Smallest id reachable by links, by comparing all pairs."""
    root = {i: i for i, _ in rows}
    sets = [(i, shingles(t)) for i, t in rows]
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and root[i] > root[j]:
                    root[i] = root[j]
                    changed = True
    return root


def test_shingle_sets_match_python():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one TWO  three\vfour", "a b c d e", "A b c d E f a b c d e f", "Ünï çode ÄB a b ünï çode Äb a b",
             *(sentence(rng, n, "abAB") for n in range(1, 40))]
    assert [len(s) for s in shingle_sets(pa.array(texts))] == [len(shingles(t)) for t in texts]
    same = [s.tobytes() for s in shingle_sets(pa.array(["a b c d e f", "A  B\nC d e f"]))]
    assert same[0] == same[1]


@pytest.mark.parametrize("boundary", [3, 9, 30])
def test_linked_sets_share_a_key(boundary):
    rng = np.random.default_rng(boundary)
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for _ in range(3000):
        common = int(rng.integers(3, 60))
        more = int(rng.integers(1, common // 3 + 1))
        values = rng.choice(1 << 62, common + more, replace=False).astype(np.uint64)
        cut = common + int(rng.integers(0, more + 1))
        x, y = np.sort(values[:cut]), np.sort(np.concatenate([values[:common], values[cut:]]))
        often = np.sort(values[:4]) if rng.random() < 0.5 else nothing[0]
        weights = np.arange(len(often)) + 5
        if len(x) != len(y) or (x != y).any():
            assert np.intersect1d(set_keys(x, boundary, often, weights), set_keys(y, boundary, often, weights)).size


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(7)
    texts = [None, "", "word", "word", "Word ", "a b", "x y z u v w q", "x y z u v w q r"]
    for _ in range(12):
        base = sentence(rng, rng.choice([8, 20, 60, 200])).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 30))):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randint(0, 3))
            texts.append(" ".join(copy))
    docs = documents(texts, component_id="x", n_shingles="y", key="z")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(docs).collect()}
    want = expected_groups(list(enumerate(texts)))
    assert got == {i: (len(shingles(t)), want[i]) for i, t in enumerate(texts)}


def test_groups_of_odd_tables(spark, documents):
    docs = documents(["a b c d e f", None])
    assert group_similar(docs.limit(0)).count() == 0
    twice = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null AS bigint) AS doc_id", "text", "lang", "source", "n_chars"))
    rows = sorted(map(tuple, group_similar(twice).select("doc_id", "component_id").collect()), key=str)
    assert rows == [(0, 0), (0, 0), (1, 1), (1, 1), (None, None), (None, None)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
