"""Text features of reviews, and a check that they are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.ml.term_components import term_components

SVD_COMPONENTS = 50
SVD_PREFIX = "text_svd_"


def text_features(master: DataFrame, text_col: str = "review_comment_message", n_components: int = SVD_COMPONENTS) -> DataFrame:
    """Append has_comment and ``n_components`` columns of uncentred singular-vector components of the weighted terms."""
    rows = term_components(master, text_col, n_components, out="__components")
    columns = {f"{SVD_PREFIX}{i}": F.col("__components")[i] for i in range(n_components)}
    return rows.withColumns({"has_comment": F.col(text_col).isNotNull().cast("int"), **columns}).drop("__components")


def validate_text_features(df: DataFrame, n_components: int = SVD_COMPONENTS) -> DataFrame:
    """Fail unless all component columns exist and none holds NULL or NaN; else a one-row report."""
    names = [f"{SVD_PREFIX}{i}" for i in range(n_components)]
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"text feature columns missing: {missing[:5]}{'...' if len(missing) > 5 else ''}")
    bad = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(c) for c in names]).first()
    holes = {c: bad[c] for c in names if bad[c]}
    if holes:
        raise ValueError(f"text feature columns with missing values: {holes}")
    spark = df.sparkSession
    return spark.createDataFrame([(len(names), int(bad["rows"]), 0, True)],
                                 "columns_checked int, rows_checked bigint, missing_values bigint, valid boolean")
