"""Grouped late-rate reports.

Every report is one aggregation: Spark combines rows map-side (partial
aggregate), shuffles only the partial rows by the group key and finishes
the counts there, so a dominant group costs no more than a small one.
Groups with a NULL key are dropped, as are unlabelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate_columns(label: str = "is_late", with_late: bool = True) -> list[Column]:
    y = F.col(label)
    total = F.count(y).alias("total_orders")
    late = F.count_if(y == 1).cast("bigint")
    cols = [total]
    if with_late:
        cols.append(late.alias("late_orders"))
    cols.append((late / F.count(y)).alias("late_rate"))
    return cols


def rate_by(df: DataFrame, keys: Sequence[str | Column], label: str = "is_late",
            with_late: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """Rows, late rows and late rate per key; NULL keys and unlabelled rows are dropped."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    cond = F.col(label).isNotNull()
    for k in key_cols:
        cond = cond & k.isNotNull()
    return df.where(cond).groupBy(*key_cols).agg(*rate_columns(label, with_late), *extra)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank (a top-k report).

    ``order`` must break every tie so the result is deterministic. The sort
    runs as a per-partition top-k followed by a merge of k rows per task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def bucket_rates(df: DataFrame, label_col: Column, position_col: Column, name: str,
                 label: str = "is_late") -> DataFrame:
    """Rows and late rate per bucket; empty buckets never appear, NULL buckets are dropped."""
    return (df.select(label_col.alias(name), position_col.alias("__pos"), F.col(label))
            .where(F.col(name).isNotNull() & F.col(label).isNotNull())
            .groupBy(name, "__pos")
            .agg(*rate_columns(label, with_late=False)))
