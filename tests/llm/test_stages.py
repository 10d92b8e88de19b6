from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from parcelscope.llm import stages
from tests.llm.conftest import sentence


@pytest.mark.parametrize("label", [None, "und", "en"])
def test_texts_with_letters_stay_whatever_the_labels(spark, documents, label):
    docs = documents(["some words", None, "", "12 ?!", "ещё слова", "字"]).withColumn("lang", F.lit(label).cast("string"))
    kept = stages.keep_known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5]


def test_missing_languages_are_filled_and_unlikely_ones_rejected(spark, documents):
    rng = random.Random(3)
    letters = ["aeioustr", "бвгдежза"]
    docs = documents([sentence(rng, 30, letters[i % 2]) for i in range(80)] + [None, "12"])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 60, F.element_at(F.array(F.lit("one"), F.lit("two")), (F.col("doc_id") % 2 + 1).cast("int"))))
    kept = {r["doc_id"]: r["lang"] for r in stages.keep_known_language(spark, docs, "").collect()}
    assert kept == {i: ("one", "two")[i % 2] for i in range(80)}
    assert stages.keep_known_language(spark, docs, "", least=1.1).count() == 0


def test_one_of_similar_stays_whatever_the_ids(spark, documents):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(7, a), (7, a), (3, a + " end"), (None, b), (None, b), (None, c), (5, c), (9, d), (9, "another text under the same id"), (None, None), (None, None)]
    docs = documents([text for _, text in rows]).withColumn("doc_id", F.element_at(F.array(*[F.lit(i).cast("bigint") for i, _ in rows]), F.col("doc_id").cast("int") + 1))
    kept = stages.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(3, a + " end"), (None, b), (5, c), (9, d), (9, "another text under the same id"), (None, None), (None, None)]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(want, key=str)
    unique = documents([a, b, a])
    assert sorted(r["doc_id"] for r in stages.keep_one_of_similar(spark, unique, "").collect()) == [0, 1]


def test_shards_replace_columns_of_their_names(spark, documents):
    docs = documents(["a b", None, "", "a b"], shard="clash", slot="clash")
    dealt = stages.deal_shards(spark, docs, "")
    assert [c for c in dealt.columns if c in ("shard", "slot")] == ["shard", "slot"]
    rows = {r["doc_id"]: r["shard"] for r in dealt.collect()}
    assert len(rows) == 4 and rows[0] == rows[3] and set(rows.values()) <= set(range(8))
