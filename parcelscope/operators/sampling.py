"""Reproducible splits, folds, class weights and a random baseline.

Membership depends only on a hash of each row's key, never on partitioning
or task order, so it can be recomputed anywhere. Ranking rows by hash within
a class is done without a class-wide window: keys are bucketed by the top
bits of their hash, bucket sizes are counted (a small table) and prefix
summed, the key-level window runs per (class, bucket), and copies of one
key are numbered per input partition.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.hashing import HASH_RANGE, item_key, row_hash
from parcelscope.operators.windows import copy_index

HASH_BUCKET_BITS = 16


def hash_rank(df: DataFrame, salt: str, by: str = "is_late", key: Column | None = None,
              out: str = "__rank") -> DataFrame:
    """Add ``out``: the 0-based rank of each row within its ``by`` class,
    ordered by ``row_hash(salt, key)`` and then by the key itself.

    Ranks are computed on distinct keys (copies of a row collapse map-side):
    keys are bucketed by the top bits of their hash, bucket sizes are prefix
    summed (a small table) and the key-level window runs per (class,
    bucket). Copies of one key then take consecutive ranks through
    :func:`copy_index`, which numbers them without a per-key task.
    """
    key = key if key is not None else item_key()
    rows = df.withColumn("__key", key)
    keys = rows.groupBy(by, "__key").agg(F.count(F.lit(1)).alias("__m")).withColumn(
        "__h", row_hash(salt, F.col("__key")))
    keys = keys.withColumn("__b", F.shiftright(F.col("__h"), 32 - HASH_BUCKET_BITS))
    sizes = keys.groupBy(by, "__b").agg(F.sum("__m").alias("__n"))
    before = Window.partitionBy(by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(by).alias("__by"), F.col("__b").alias("__ob"),
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(by, "__b").orderBy("__h", "__key").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keys.join(offsets, on=[F.col(by).eqNullSafe(F.col("__by")), F.col("__b") == F.col("__ob")])
              .select(F.col(by).alias("__sby"), F.col("__key").alias("__skey"),
                      (F.col("__off") + F.coalesce(F.sum("__m").over(within), F.lit(0))).alias("__start")))
    numbered = copy_index(rows, [by, "__key"])
    ranked = numbered.join(starts, on=[F.col(by).eqNullSafe(F.col("__sby")), F.col("__key") == F.col("__skey")])
    return (ranked.withColumn(out, F.col("__start") + F.col("__copy"))
            .drop("__key", "__sby", "__skey", "__start", "__copy", "__copies"))


def class_sizes(df: DataFrame, by: str = "is_late") -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("__class_rows"))


def stratified_split(df: DataFrame, test_share: float = 0.2, salt: str = "split", by: str = "is_late",
                     out: str = "split") -> DataFrame:
    """Label each row 'test' or 'train': per class, the first ceil(share * n_c) rows by hash are 'test'."""
    ranked = hash_rank(df, salt, by)
    sizes = class_sizes(df, by).withColumnRenamed(by, "__by")
    quota = F.ceil(F.col("__class_rows") * F.lit(test_share))
    # One row per class: a tiny table, broadcast.
    joined = ranked.join(F.broadcast(sizes), on=[F.col(by).eqNullSafe(F.col("__by"))]).drop("__by")
    return (joined.withColumn(out, F.when(F.col("__rank") < quota, F.lit("test")).otherwise(F.lit("train")))
            .drop("__rank", "__class_rows"))


def assign_folds(df: DataFrame, k: int = 5, salt: str = "cv", by: str = "is_late", out: str = "fold") -> DataFrame:
    """Stratified folds: rank within class by hash, fold = rank mod k."""
    return hash_rank(df, salt, by).withColumn(out, (F.col("__rank") % k).cast("int")).drop("__rank")


def hashed_folds(df: DataFrame, k: int = 5, salt: str = "fold", out: str = "fold") -> DataFrame:
    """Plain folds: fold = row_hash(salt, key) mod k."""
    return df.withColumn(out, (row_hash(salt, item_key()) % k).cast("int"))


def class_weights(train: DataFrame, label: str = "is_late", fixed: dict[int, float] | None = None) -> DataFrame:
    """Per class: rows, balanced n / (2 n_c), largest-class ratio and a fixed scheme."""
    fixed = fixed or {0: 1.0, 1: 10.0}
    counts = train.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("__n"), F.max("rows").alias("__max"), F.count(F.lit(1)).alias("__k"))
    fixed_col = F.lit(None).cast("double")
    for cls, w in fixed.items():
        fixed_col = F.when(F.col(label) == cls, F.lit(float(w))).otherwise(fixed_col)
    return (counts.crossJoin(F.broadcast(totals))
            .select(F.col(label).cast("int").alias(label), F.col("rows").cast("bigint"),
                    (F.col("__n") / (F.lit(2.0) * F.col("rows"))).alias("balanced"),
                    (F.col("__max") / F.col("rows")).alias("max_ratio"),
                    fixed_col.alias("fixed"))
            .orderBy(label))


def with_weights(df: DataFrame, weights: DataFrame, scheme: str, label: str = "is_late", out: str = "weight") -> DataFrame:
    """Attach the ``scheme`` weight of each row's class (a two-row table, broadcast)."""
    w = weights.select(F.col(label), F.col(scheme).alias(out))
    return df.join(F.broadcast(w), on=label, how="left").withColumn(out, F.coalesce(F.col(out), F.lit(1.0)))


def dummy_predictions(test: DataFrame, positive_share: Column | float, salt: str = "dummy") -> DataFrame:
    """Random labels drawn with the training late share, reproducibly by hash."""
    share = positive_share if isinstance(positive_share, Column) else F.lit(float(positive_share))
    draw = row_hash(salt, item_key()) / F.lit(float(HASH_RANGE))
    pred = F.when(draw < share, 1).otherwise(0)
    return test.withColumns({"prediction": pred.cast("int"), "probability": pred.cast("double")})
