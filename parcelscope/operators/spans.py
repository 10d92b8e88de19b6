"""Counts of the time spans that cover a moment, balanced when one key dominates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_changes(changes: DataFrame, points: DataFrame, key: str, names: list[str], bucket: str = "day") -> DataFrame:
    """``key``, ``at`` and, for each of ``names``, the sum of all changes that hold at that moment.

    ``changes`` has ``key``, ``at``, ``after`` and a whole number for each of
    ``names``: a change holds from ``at`` on, or only after it where ``after`` is true.
    ``points`` has the moments asked for, ``key`` and ``at``. One row comes back for each different one.

    Changes are summed per key and bucket of time first. The window that puts
    them in order then has one bucket of one key in each of its parts, so
    a key with a third of all rows is spread over many tasks.
    """
    # At one moment: changes that hold at once, then the question, then those that hold only afterwards.
    asked = points.select(key, "at", F.lit(1).alias("__turn"), *[F.lit(0).cast("bigint").alias(n) for n in names])
    steps = (changes.select(key, "at", F.when(F.col("after"), 2).otherwise(0).alias("__turn"), *names).unionByName(asked)
             .groupBy(key, "at", "__turn").agg(*[F.sum(n).alias(n) for n in names])
             .withColumn("__bucket", F.date_trunc(bucket, "at")))
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (steps.groupBy(key, "__bucket").agg(*[F.sum(n).alias(f"__{n}") for n in names])
               .select(key, "__bucket", *[F.coalesce(F.sum(f"__{n}").over(before), F.lit(0)).alias(f"__{n}") for n in names]))
    within = Window.partitionBy(key, "__bucket").orderBy("at", "__turn").rowsBetween(Window.unboundedPreceding, 0)
    summed = steps.withColumns({n: F.sum(n).over(within) for n in names}).where("__turn = 1")
    return summed.join(earlier, [key, "__bucket"]).select(key, "at", *[(F.col(n) + F.col(f"__{n}")).alias(n) for n in names])
