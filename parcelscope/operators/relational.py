"""Relational building blocks: per-key reductions, projections and lookups.

The per-key reductions (main payment type, zip centroid, latest review) are
written as plain aggregations, so Spark combines rows map-side before the
shuffle: a key that holds a large share of the rows still reaches the
reducer as a handful of partial rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def dominant_payment(payments: DataFrame, key: str = "order_id", value: str = "payment_type",
                     seq: str = "seq", out: str = "payment_type_main") -> DataFrame:
    """Most frequent ``value`` per ``key``; ties go to the value loaded first.

    Every row counts, resent copies included; NULL values are not counted
    and a key whose values are all NULL gets NULL. Values compare as stored.
    """
    per_value = (payments.where(F.col(key).isNotNull())
                 .groupBy(key, value)
                 .agg(F.count(F.lit(1)).alias("_n"), F.min(seq).alias("_first_seq")))
    rank = F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("_first_seq").alias("s")))
    return per_value.groupBy(key).agg(F.min_by(F.col(value), rank).alias(out))


def zip_centroid(geolocation: DataFrame, zip_col: str = "geolocation_zip_code_prefix",
                 lat: str = "geolocation_lat", lng: str = "geolocation_lng",
                 city: str = "geolocation_city", state: str = "geolocation_state",
                 seq: str = "seq") -> DataFrame:
    """One centroid per zip prefix: mean coordinates and first non-null city and state.

    Means run over every point with a value, repeats and outliers included.
    City and state are each taken from the lowest-``seq`` row where that field
    is not NULL, chosen independently, and kept exactly as stored.
    """
    def first_present(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq))).alias(c)

    return (geolocation.where(F.col(zip_col).isNotNull())
            .groupBy(zip_col)
            .agg(F.avg(lat).alias(lat), F.avg(lng).alias(lng), first_present(city), first_present(state)))


def latest_per_key(df: DataFrame, key: str, seq: str, columns: Sequence[str]) -> DataFrame:
    """The values of ``columns`` from each key's highest-``seq`` row.

    ``max_by`` over a struct keeps the whole winning row together, so its
    fields are never mixed from different rows.
    """
    row = F.struct(*[F.col(c) for c in (*columns, seq)])
    latest = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(row, F.col(seq)).alias("_latest")))
    return latest.select(key, *[F.col("_latest")[c].alias(c) for c in (*columns, seq)])


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """One review per order: the one loaded last, whatever its score or text."""
    return latest_per_key(reviews, "order_id", "seq",
                          ["review_id", "review_score", "review_comment_message"])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns``: conflicting rows of one key all survive."""
    return df.select(*columns).distinct()


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``; every name must exist."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop absent columns {missing}")
    return df.drop(*columns)


def drop_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop whichever of ``columns`` exist."""
    return df.drop(*[c for c in columns if c in df.columns])


def columns_by_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def drop_by_type(df: DataFrame, types: Sequence[type]) -> DataFrame:
    """Remove columns whose Spark type is one of ``types`` (for example strings)."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, tuple(types))]
    return df.select(*keep)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in excluded]


def lookup(df: DataFrame, table: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """Key -> value lookup as a left join; no match gives NULL."""
    small = table.select(F.col(key), F.col(value).alias(out or value))
    return df.join(small, on=key, how="left")


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast: its size is fixed by construction.
    """
    return df.crossJoin(F.broadcast(scalars))


def require_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Report, without failing, which ``expected`` columns ``df`` has.

    Returns a small DataFrame (column_name, present) and logs a warning
    naming any absent column. Only the schema is inspected.
    """
    spark = df.sparkSession
    present = set(df.columns)
    rows = [(name, name in present) for name in expected]
    absent = [name for name, ok in rows if not ok]
    if absent:
        log.warning("expected columns missing from output: %s", ", ".join(absent))
    return spark.createDataFrame(rows, "column_name string, present boolean")
