"""Even shards by longest-processing-time scheduling.

Documents with equal texts form a group that must stay together. Groups are
dealt from the largest to the smallest, each to the shard with the least
bytes so far, which a heap finds.

The heap runs on the driver, so what it gets is bounded: groups above a
``1 / grain`` share of all bytes (at most ``grain`` of them) come singly, all
smaller groups come in ``grain`` hashed bundles. Each bundle is at most a few
thousandths of a shard, which keeps shard sizes near equal at any scale.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import stored

ROWS_PER_CHUNK = 20_000


def longest_first(sizes: dict, shards: int) -> dict:
    """Item -> shard: items from the largest on, each to the least-loaded shard; ties by item and shard number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, grain: int = 4096) -> DataFrame:
    """``docs`` with ``__size`` (UTF-8 bytes plus 1), ``__shard`` and ``__slot``.

    Needs ``doc_id`` and ``text``; other columns pass through. Null texts
    have no bytes and form one group; empty texts another. Slots number the
    rows of a shard from 0 without gaps, in an order that reruns repeat. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    # A clash of two hashes only keeps two different texts together.
    rows = (docs.withColumn("__group", F.xxhash64("text"))
            .withColumn("__size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1)
            .withColumn("__bundle", F.pmod(F.xxhash64(F.lit(1), "__group"), F.lit(grain)).cast("int")))
    groups = stored(rows.groupBy("__group", "__bundle").agg(F.sum("__size").alias("bytes"), F.count(F.lit(1)).alias("n")), "shard-groups")
    total, count = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    large = groups.where(F.col("bytes") * grain > F.lit(total))
    alone = {(0, r["__group"]): r["bytes"] for r in large.collect()}
    bundles = {(1, r["__bundle"]): r["bytes"] for r in
               groups.where(F.col("bytes") * grain <= F.lit(total)).groupBy("__bundle").agg(F.sum("bytes").alias("bytes")).collect()}
    placed = longest_first({**alone, **bundles}, shards)
    # Both tables have at most `grain` rows.
    by_group = spark.createDataFrame([(k[1], s) for k, s in placed.items() if k[0] == 0], "__g bigint, __alone int")
    by_bundle = spark.createDataFrame([(k[1], s) for k, s in placed.items() if k[0] == 1], "__b int, __bundled int")
    dealt = (rows.join(F.broadcast(by_group), F.col("__group") == F.col("__g"), "left")
             .join(F.broadcast(by_bundle), F.col("__bundle") == F.col("__b"), "left")
             .withColumn("__shard", F.coalesce("__alone", "__bundled"))
             .drop("__group", "__bundle", "__g", "__b", "__alone", "__bundled"))
    return number_slots(dealt, max(1, count // (shards * ROWS_PER_CHUNK) + 1))


def number_slots(dealt: DataFrame, chunks: int) -> DataFrame:
    """Add ``__slot``, the row's number within ``__shard``.

    Shards are cut into hashed chunks, which are counted first; rows are then
    numbered per chunk, so no task orders a whole shard.
    """
    rows = dealt.withColumn("__chunk", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(chunks)).cast("int"))
    counts = rows.groupBy("__shard", "__chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("__shard").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(F.col("__shard").alias("__fs"), F.col("__chunk").alias("__fc"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__first"))
    within = Window.partitionBy("__shard", "__chunk").orderBy("doc_id", "__size")
    return (rows.withColumn("__row", F.row_number().over(within))
            .join(first, (F.col("__shard") == F.col("__fs")) & (F.col("__chunk") == F.col("__fc")))
            .withColumn("__slot", F.col("__first") + F.col("__row") - 1)
            .drop("__chunk", "__row", "__fs", "__fc", "__first"))
