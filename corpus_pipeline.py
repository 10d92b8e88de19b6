"""Prepare the ``documents`` table for training: the stages in order, and a function that runs them.

Each stage takes ``(spark, docs, data_dir)``, works on everything its
predecessor kept and returns a DataFrame, which is written as Parquet and read
again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm import stages
from parcelscope.llm.common import stored, table

STAGES = [
    ("language", stages.keep_known_language),
    ("similar", stages.keep_one_of_similar),
    ("benchmark", stages.drop_benchmark_leaks),
    ("mix", stages.mix_sources),
    ("shards", stages.deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
