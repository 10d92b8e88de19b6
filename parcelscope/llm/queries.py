"""Runnable jobs over the stored tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decontamination, hidden_markov, language_id, line_dedup, mixing, neighbour_graph, phrases, sharding, similar_sets, surrogates, url_rules, warc
from parcelscope.llm.common import table
from parcelscope.session import scratch_path

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by the given rules, else by association rules mined from what they decide."""
    return url_rules.filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def replace_personal_data(spark: SparkSession, data_dir: str, key: str = "parcelscope") -> DataFrame:
    """All documents with personal data replaced by surrogates; fails if two values of the corpus would get the same one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shared = surrogates.collisions(surrogates.replacements(docs, key)).take(1)
    if shared:
        raise ValueError(f"a surrogate stands for several values: {shared[0]}")
    return surrogates.replace_personal_data(docs, key).withColumnRenamed("__replaced", "replaced")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with few edits; one row per document and item."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read the archives back: what each record holds."""
    folder = scratch_path(spark, "warc")
    warc.write_archive(table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder, payloads=False).drop("payload", "url")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(language_id.held_out(F.col("doc_id")), F.lit(False)))
    model = language_id.fit_language_model(docs.where("NOT held_out"))
    return language_id.predict_language(docs, model, keep=["doc_id", "held_out"])


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles, directly or through others."""
    return similar_sets.group_similar(table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line has, verbatim or with one edit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).withColumnRenamed("__removed", "removed_lines")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to eight shards of near equal bytes, equal texts together."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    dealt = sharding.assign_shards(docs.withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))))
    return dealt.select("doc_id", F.col("__size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), F.col("__shard").alias("shard"),
                        F.col("__slot").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors, by inner product, of every vector whose id is divisible by twenty."""
    return neighbour_graph.nearest(table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted by source takes of every document."""
    return mixing.mixed_words(table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the two thousand phrases of two or three words that hold together best."""
    return phrases.mine_phrases(table(spark, data_dir, "documents")).withColumnRenamed("grp", "lang")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document's text by a hidden Markov model that never saw a held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return hidden_markov.score_texts(table(spark, data_dir, "documents"), held_out, keep=["doc_id"])
