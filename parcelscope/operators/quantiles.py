"""Exact, linearly interpolated quantiles of a continuous column at any scale.

``percentile`` keeps one counter per distinct value in a single buffer,
which is exact but funnels every distinct value of a continuous column
through one task. Here distinct values are counted (combined map-side) and
stored in value ranges. The totals of the ranges tell which of them hold a
wanted rank; only those are ordered, each in its own task. A value costs the
same however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.session import stored


def in_value_ranges(counts: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``counts`` stored in ranges of the columns ``order``, with ``__r``: the range's number, rising with its values.

    Spark picks the limits from a sample of the rows, so ranges are about equally long. There are ``ranges`` of them, or
    as many as the session's shuffle partitions. Storing them keeps a row's range the same for every later reader.
    """
    cut = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    return stored(cut.withColumn("__r", F.spark_partition_id()), "value-ranges")


def grouped_exact_percentiles(df: DataFrame, group: Sequence[str], col: str, probs: Sequence[float],
                              ranges: int | None = None, prefix: str = "q") -> DataFrame:
    """One row per group with ``<prefix>0 .. <prefix>{k-1}``: exact quantiles of its non-null, non-NaN values.

    Position (n - 1) * p is interpolated between its neighbouring order
    statistics, as ``percentile`` does. Groups without values are absent.
    """
    group = list(group)
    x = F.col(col).cast("double")
    counts = (df.select(*group, x.alias("__x")).where(F.col("__x").isNotNull() & ~F.isnan("__x"))
              .groupBy(*group, "__x").agg(F.count(F.lit(1)).alias("__c")))
    placed = in_value_ranges(counts, [*group, "__x"], ranges)
    # One row per group and range: the ranks that it holds.
    below = Window.partitionBy(*group).orderBy("__r").rowsBetween(Window.unboundedPreceding, 0)
    spans = (placed.groupBy(*group, "__r").agg(F.sum("__c").alias("__rc"))
             .select(*group, "__r", (F.sum("__rc").over(below) - F.col("__rc")).alias("__from"), F.sum("__rc").over(below).alias("__to"),
                     F.sum("__rc").over(Window.partitionBy(*group)).alias("__n")))
    # Two target ranks per probability (the neighbours of the interpolated position).
    arms = []
    for i, p in enumerate(probs):
        pos = (F.col("__n") - 1) * F.lit(float(p))
        arms.append(F.struct(F.lit(i).alias("i"), F.lit(0).alias("side"), F.floor(pos).alias("k"), pos.alias("pos")))
        arms.append(F.struct(F.lit(i).alias("i"), F.lit(1).alias("side"), F.ceil(pos).alias("k"), pos.alias("pos")))
    held = F.filter(F.array(*arms), lambda t: (t["k"] >= F.col("__from")) & (t["k"] < F.col("__to")))
    wanted = spans.select(*group, "__r", "__from", held.alias("__targets")).where(F.size("__targets") > 0)
    # At most two ranges per group and probability.
    within = Window.partitionBy(*group, "__r").orderBy("__x").rowsBetween(Window.unboundedPreceding, 0)
    ordered = (placed.join(F.broadcast(wanted), on=[*group, "__r"])
               .withColumn("__end", F.col("__from") + F.sum("__c").over(within)))
    hits = ordered.select(*group, "__x", F.inline(F.filter(
        "__targets", lambda t: (t["k"] >= F.col("__end") - F.col("__c")) & (t["k"] < F.col("__end")))))
    per_prob = hits.groupBy(*group, "i").agg(
        F.max(F.when(F.col("side") == 0, F.col("__x"))).alias("__lo"),
        F.max(F.when(F.col("side") == 1, F.col("__x"))).alias("__hi"),
        F.max("pos").alias("__pos"))
    value = F.col("__lo") + (F.col("__pos") - F.floor("__pos")) * (F.col("__hi") - F.col("__lo"))
    return (per_prob.groupBy(*group).pivot("i", list(range(len(probs)))).agg(F.first(value))
            .select(*group, *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(len(probs))]))


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float], ranges: int | None = None,
                      prefix: str = "q") -> DataFrame:
    """One row with the exact quantiles of a column (NULL values when it has none)."""
    got = grouped_exact_percentiles(df, [], col, probs, ranges, prefix)
    one = df.sparkSession.range(1).select(F.lit(1).alias("__one"))
    return one.join(got.withColumn("__one", F.lit(1)), on="__one", how="left").drop("__one")
