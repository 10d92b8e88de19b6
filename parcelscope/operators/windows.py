"""Running per-key statistics that stay balanced when one key dominates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.session import stored


def _same(columns: Sequence[str]) -> Column:
    """128 bits that rows share only if they are equal in ``columns``, nulls included."""
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"h{seed}") for seed in (1, 2)])


def prior_mean(df: DataFrame, key: str, value: str, time_col: str, tie_cols: Sequence[str],
               out: str, bucket: str = "hour", row_id: str | None = None) -> DataFrame:
    """Mean of ``value`` over the same key's rows strictly earlier in (time, ties).

    Rows equal in every ordering column and in ``value`` are copies of one
    another and are ranked arbitrarily among themselves, so each later copy
    sees the earlier copies. NULL where no earlier row exists.

    ``row_id`` names a column of ``df`` that ``monotonically_increasing_id`` filled
    before the rows were stored. Without it, the rows are stored here first.

    A plain window partitioned by ``key`` would put a dominant key (say, one
    seller with a third of all rows) into a single task. Instead:

    * copies collapse map-side into distinct rows with a multiplicity;
    * distinct rows are grouped by (key, time bucket): per-bucket counts and
      sums are prefix-summed over each key's buckets (a small table), and the
      window that orders distinct rows is partitioned by (key, bucket);
    * copies of one distinct row are numbered per partition of the stored
      rows, so even a huge group of copies is spread over
      many tasks, and copy k adds k earlier rows of its own value.

    The history has only ids, hashes and sums; it meets the full rows once, by id.
    """
    if row_id is None:
        kept = stored(df.withColumn("__row", F.monotonically_increasing_id()), "history-rows")
        return prior_mean(kept, key, value, time_col, tie_cols, out, bucket, "__row").drop("__row")
    b = "__prior_bucket"
    order_cols = list(dict.fromkeys([time_col, *tie_cols]))
    ident = list(dict.fromkeys([key, *order_cols, value]))
    v = F.col(value).cast("double")
    distinct = (df.groupBy(*ident).agg(F.count(F.lit(1)).alias("__m"))
                .withColumns({b: F.date_trunc(bucket, F.col(time_col)), "__same": _same(ident)}))
    weighted_n = F.when(F.col(value).isNotNull(), F.col("__m")).otherwise(F.lit(0))
    weighted_s = F.coalesce(F.col("__m") * v, F.lit(0.0))
    distinct = distinct.withColumns({"__wn": weighted_n, "__ws": weighted_s})
    per_bucket = distinct.groupBy(key, b).agg(F.sum("__wn").alias("__bn"), F.sum("__ws").alias("__bs"))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col(key).alias("__okey"), F.col(b).alias("__ob"),
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__n0"),
        F.coalesce(F.sum("__bs").over(before), F.lit(0.0)).alias("__s0"))
    inner = Window.partitionBy(key, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (distinct.withColumns({"__nb": F.coalesce(F.sum("__wn").over(inner), F.lit(0)),
                                    "__sb": F.coalesce(F.sum("__ws").over(inner), F.lit(0.0))})
              .join(offsets, on=[F.col(key).eqNullSafe(F.col("__okey")), F.col(b).eqNullSafe(F.col("__ob"))])
              .select(F.col("__same").alias("__ranked"), (F.col("__n0") + F.col("__nb")).alias("__nb"), (F.col("__s0") + F.col("__sb")).alias("__sb")))

    # An id's upper bits are the partition in which its row was stored.
    rows = df.select(F.col(row_id).alias("__id"), v.alias("__v"), _same(ident).alias("__same"), F.shiftright(row_id, 33).alias("__part"))
    parts = rows.groupBy("__same", "__part").agg(F.count(F.lit(1)).alias("__mp"))
    parts_before = Window.partitionBy("__same").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("__copies_before", F.coalesce(F.sum("__mp").over(parts_before), F.lit(0)))
             .join(ranked, F.col("__same") == F.col("__ranked")).drop("__mp", "__ranked"))
    within = Window.partitionBy("__same", "__part").orderBy("__id")
    copy = F.col("__copies_before") + F.col("__local") - 1
    n = F.col("__nb") + F.when(F.col("__v").isNotNull(), copy).otherwise(F.lit(0))
    total = F.col("__sb") + F.coalesce(copy * F.col("__v"), F.lit(0.0))
    means = (rows.withColumn("__local", F.row_number().over(within)).join(parts, ["__same", "__part"])
             .select("__id", F.when(n > 0, total / n).alias(out)))
    return df.join(means, F.col(row_id) == F.col("__id")).drop("__id")


def expanding_prior_mean_simple(df: DataFrame, key: str, value: str, order: Sequence[str], out: str) -> DataFrame:
    """The same statistic as one window partitioned by ``key`` (for small data or checks)."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def prior_event_mean(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                     value: str, out: str, bucket: str = "hour") -> DataFrame:
    """For each row, the mean ``value`` of the same key's events strictly before the row's time.

    The answer depends only on (key, time), so distinct query points are
    stacked with the events (events carry the value, query points carry NULL
    and sort before events at the same instant); the running statistic of
    :func:`prior_mean` over the stack gives, at each query point, the mean
    over earlier events only. NULL where no earlier event exists.
    """
    ev = events.select(F.col(key).alias("__k"), F.col(event_time).alias("__t"), F.lit(1).alias("__kind"),
                       F.col(value).cast("double").alias("__v"))
    q = (rows.select(F.col(key).alias("__k"), F.col(row_time).alias("__t")).distinct()
         .select("__k", "__t", F.lit(0).alias("__kind"), F.lit(None).cast("double").alias("__v")))
    stacked = ev.where(F.col("__t").isNotNull()).unionByName(q)
    means = prior_mean(stacked, "__k", "__v", "__t", ["__kind"], "__m", bucket=bucket)
    picked = means.where(F.col("__kind") == 0).select(F.col("__k").alias(key), F.col("__t").alias(row_time),
                                                       F.col("__m").alias(out))
    return rows.join(picked, on=[rows[key].eqNullSafe(picked[key]), rows[row_time].eqNullSafe(picked[row_time])],
                     how="left").drop(picked[key]).drop(picked[row_time])


def copy_index(df: DataFrame, keys: Sequence[str], index: str = "__copy", copies: str = "__copies") -> DataFrame:
    """Number rows that are equal in ``keys`` 0..m-1 and attach m, without a per-key task.

    Rows are counted per (key, input partition); those counts (a small table,
    one row per partition that holds the key) are prefix-summed per key, and
    rows are numbered within (key, input partition). A key with a third of
    all rows is therefore numbered by as many tasks as there are input
    partitions. Which copy gets which number is arbitrary; equal rows make
    that immaterial. Partition numbers are stored with the rows before they are
    used twice, since Spark may cut the same input into other partitions the
    second time it is planned.
    """
    keys = list(dict.fromkeys(keys))
    tagged = stored(df.withColumn("__pid", F.spark_partition_id()), "numbered")
    per = tagged.groupBy(*keys, "__pid").agg(F.count(F.lit(1)).alias("__mp"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col("__pid").alias("__o_pid"),
                         F.coalesce(F.sum("__mp").over(before), F.lit(0)).alias("__poff"),
                         F.sum("__mp").over(Window.partitionBy(*keys)).alias(copies))
    local = tagged.withColumn("__local", F.row_number().over(Window.partitionBy(*keys, "__pid").orderBy(F.lit(1))) - 1)
    cond = F.col("__pid") == F.col("__o_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__o_{k}"))
    joined = local.join(offsets, on=cond, how="inner")
    return (joined.withColumn(index, F.col("__poff") + F.col("__local"))
            .drop("__pid", "__local", "__poff", "__o_pid", *[f"__o_{k}" for k in keys]))
