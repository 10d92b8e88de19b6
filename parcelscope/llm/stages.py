"""Stages of the corpus pipeline: ``(spark, docs, data_dir) -> DataFrame``.

All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decontamination, language_id, mixing, sharding, similar_sets
from parcelscope.llm.common import stored, table

BROADCAST_IDS = 1_000_000


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str, least: float = 0.5) -> DataFrame:
    """Name the language of unlabelled documents and drop those in no language that the corpus knows.

    Dropped are null texts, texts without letters, and texts whose likeliest language has a
    probability below ``least``. Languages given in ``lang`` stay as they are. A corpus without
    labels teaches no language, so only the letters count and ``lang`` stays null.
    """
    model = language_id.fit_language_model(docs.where(F.col("lang") != language_id.UNKNOWN))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_language(docs, model, lang_name="__found", score_name="__found_score")
    known = found.where((F.col("__found") != language_id.UNKNOWN) & (F.col("__found_score") >= least))
    return known.withColumn("lang", F.coalesce("lang", "__found")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones, and all that resemble none.

    Rows without an id, or with one that others have too, are documents of
    their own: each is compared, and rows without an id come last.
    """
    columns, row = docs.columns, "doc_id"
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        docs, row = _numbered(docs), "__row"
    groups = similar_sets.group_similar(docs.select(F.col(row).alias("doc_id"), "text"))
    spare = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("__spare")), "spare-documents")
    spare = F.broadcast(spare) if spare.count() <= BROADCAST_IDS else spare
    return docs.join(spare, F.col(row) == F.col("__spare"), "left_anti").select(*columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``__row`` that grows with ``doc_id``; stored, so that every later read sees the same numbers."""
    # The first number only spreads rows with equal ids over the sorted partitions.
    placed = docs.withColumn("__place", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "__place")
    return stored(placed.drop("__place").withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or with few edits.

    Null and empty texts hold none and stay; so does everything if the benchmark is empty. Repeated rows
    are judged alike.
    """
    marked = decontamination.mark_leaks(docs, table(spark, data_dir, "benchmark"), name="__leaks_found")
    return marked.where(F.size("__leaks_found") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    Documents without words follow their source's draw, a null source is one of its own, repeated rows are
    taken or left together, and an empty table stays empty.
    """
    return mixing.mix_sources(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the training shard of every document and its place in it.

    Columns of docs that are named ``shard`` or ``slot`` already are replaced. Null texts are dealt like empty
    ones, repeated rows each count, and an empty table stays empty.
    """
    return (sharding.assign_shards(docs.drop("shard", "slot")).drop("__size")
            .withColumnsRenamed({"__shard": "shard", "__slot": "slot"}))
