"""Categorical encodings with separate fit and apply steps.

A fitted encoding is a small DataFrame (one row per column and value), so it
can be saved, inspected and joined to any batch of rows. Vocabularies are
bounded by the number of distinct values, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.hashing import item_key, row_hash

NULL_LEVEL = "nan"


def _values(df: DataFrame, columns: Sequence[str], keep_null: bool) -> DataFrame:
    arms = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.explode(arms).alias("kv")).select("kv.column_name", "kv.value")
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.distinct()


def fit_ordinal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes 0..k-1 per column for its distinct non-null values in code-point order."""
    order = Window.partitionBy("column_name").orderBy("value")
    return (_values(df, columns, keep_null=False)
            .withColumn("code", (F.row_number().over(order) - 1).cast("int"))
            .orderBy("column_name", "code"))


def apply_ordinal(df: DataFrame, codes: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each column by its code: unseen values give -1 and NULL stays NULL."""
    out = df
    for c in columns:
        lookup = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias("__code"))
        out = out.join(lookup, on=c, how="left").withColumn(
            c + suffix, F.when(F.col(c).isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(F.col("__code"), F.lit(-1))))
        out = out.drop("__code")
    return out


def fit_one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Levels per column: distinct values in code-point order, NULL (if seen) last.

    Each level gets a slot (0-based within its column) and a feature name
    ``<column>_<value>``, or ``<column>_nan`` for NULL.
    """
    levels = _values(df, columns, keep_null=True)
    order = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    return (levels.withColumn("slot", (F.row_number().over(order) - 1).cast("int"))
            .withColumn("feature_name", F.concat(F.col("column_name"), F.lit("_"),
                                                 F.coalesce(F.col("value"), F.lit(NULL_LEVEL))))
            .select("column_name", "value", "slot", "feature_name")
            .orderBy("column_name", "slot"))


def one_hot_columns(levels: list[tuple[str, str | None, int, str]]) -> list:
    """Column expressions for collected levels: 1 where the row's value is the level, else 0.

    Levels are a fitted vocabulary (bounded by distinct values), collected
    once to build the feature list.
    """
    exprs = []
    for column, value, _slot, name in levels:
        match = F.col(column).isNull() if value is None else (F.col(column) == F.lit(value))
        exprs.append(F.when(match, 1.0).otherwise(0.0).alias(name))
    return exprs


def indicator_rows(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("order_id", "order_item_id")) -> DataFrame:
    """One row per input row and non-null value: the name ``<column>_<value>`` of its indicator."""
    arms = F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(c + "_"), F.col(c).cast("string"))) for c in columns])
    return (df.select(*keys, F.explode(arms).alias("dummy_name"))
            .where(F.col("dummy_name").isNotNull()))


def kfold_target_encode(df: DataFrame, columns: Sequence[str], label: str = "is_late", k: int = 5,
                        salt: str = "fold", keys: Sequence[str] = ("order_id", "order_item_id"),
                        fold_col: str | None = None) -> DataFrame:
    """Out-of-fold mean label per column value, over ``k`` hashed folds.

    A row's encoding is the mean label of rows in the other folds with the
    same non-null value; with no such row, or a NULL value, the global mean.
    Sums and counts are aggregated per (value, fold), a table bounded by the
    vocabulary, and joined back, so no group of rows is ever collected.
    ``fold_col`` supplies precomputed folds instead of the hashed ones. Rows
    without a label teach nothing: test rows given a fold of their own and a
    NULL label are encoded from all training rows.
    """
    if fold_col:
        rows = df.withColumn("fold", F.col(fold_col).cast("int"))
    else:
        rows = df.withColumn("fold", (row_hash(salt, item_key(*keys)) % k).cast("int"))
    y = F.col(label).cast("double")
    glob = rows.agg(F.avg(y).alias("__global"))
    out = rows.crossJoin(F.broadcast(glob))
    for c in columns:
        per_fold = rows.where(F.col(c).isNotNull()).groupBy(c, "fold").agg(
            F.coalesce(F.sum(y), F.lit(0.0)).alias("__fold_sum"), F.count(y).alias("__fold_n"))
        total = per_fold.groupBy(c).agg(F.sum("__fold_sum").alias("__all_sum"), F.sum("__fold_n").alias("__all_n"))
        oof = per_fold.join(total, on=c).select(
            F.col(c), F.col("fold"),
            F.try_divide(F.col("__all_sum") - F.col("__fold_sum"),
                         (F.col("__all_n") - F.col("__fold_n")).cast("double")).alias("__te"))
        out = (out.join(oof, on=[c, "fold"], how="left")
               .withColumn(f"{c}_te", F.coalesce(F.col("__te"), F.col("__global"))).drop("__te"))
    return out.drop("__global")
