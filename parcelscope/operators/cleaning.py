"""Cleaning and imputation: exact quantile caps, median fills, scalar attachments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.quantiles import grouped_exact_percentiles


def exact_quantile(col: Column | str, q: float) -> Column:
    """Exact, linearly interpolated quantile of the non-null values (an aggregate).

    ``percentile`` keeps one counter per distinct value, so it is exact and
    cheap for day counts and other discrete columns. Continuous columns go
    through :mod:`parcelscope.operators.quantiles`.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.lit(q))


def cap_above(value: Column, cap: Column) -> Column:
    """``value`` lowered to ``cap`` where above it; NULL stays NULL (unlike ``least``)."""
    return F.when(value > cap, cap).otherwise(value)


def fill_null(value: Column, fill: Column) -> Column:
    """NULL and NaN replaced by ``fill``."""
    return F.when(value.isNull() | F.isnan(value), fill).otherwise(value)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: the exact median of its non-null, non-NaN values."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    medians = grouped_exact_percentiles(df.select(F.inline(values)), ["feature"], "value", [0.5])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(medians, "feature", "left").select("feature", F.col("q0").alias("median"))


def apply_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill NULL or NaN values of each fitted column with its median.

    ``medians`` has one row per column, so it is pivoted to one row and
    broadcast to every row of ``df``.
    """
    features = [r["feature"] for r in medians.select("feature").collect()]
    wide = medians.groupBy().pivot("feature", features).agg(F.first("median"))
    wide = wide.select(*[F.col(f).alias(f"__median_{f}") for f in features])
    joined = df.crossJoin(F.broadcast(wide))
    filled = {f: fill_null(F.col(f).cast("double"), F.col(f"__median_{f}")) for f in features}
    return joined.withColumns(filled).drop(*[f"__median_{f}" for f in features])
