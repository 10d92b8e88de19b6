"""Text jobs: components of review comments and of stored vectors, and their validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.jobs import common
from parcelscope.ml import svd, text
from parcelscope.ml.term_components import term_components


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty uncentred SVD components of every vector of the embeddings table."""
    vectors = common.table(spark, data_dir, "embeddings")
    return svd.truncated_svd(vectors, "embedding", k=50).select("vec_id", "components")


def review_term_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Has-comment flag and fifty components of the comment's weighted terms for every master row."""
    master = common.master(spark, data_dir).select("order_id", "order_item_id", "review_comment_message")
    rows = term_components(common.materialized(master, "comments"), "review_comment_message", k=50)
    return rows.select("order_id", "order_item_id", F.col("review_comment_message").isNotNull().cast("int").alias("has_comment"), "components")


def review_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows with has_comment and a column for each of fifty text components, before the text is dropped."""
    return text.text_features(common.materialized(common.master(spark, data_dir), "master"))


def text_feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the text components of the full master table; raises when any is absent or missing."""
    features = common.materialized(review_text_features(spark, data_dir))
    return text.validate_text_features(features)
