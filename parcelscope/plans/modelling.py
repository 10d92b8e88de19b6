"""Encoding, splitting, fitting and scoring steps of the delay models.

Rows are split reproducibly by hash; everything learned from data (one-hot
levels, medians, class weights, models) is fitted on training rows only and
applied to any rows. Training input is checkpointed once before iterative
fits so each boosting pass reads stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.ml.features import KEYS, LABEL, FeatureSpec, fit_features
from parcelscope.ml.models import BoostingParams, logistic_regression, positive_probability
from parcelscope.operators.sampling import class_weights, dummy_predictions, stratified_split, with_weights

ROUND1_ORDINAL = ["customer_state", "seller_geo_state", "customer_geo_state", "seller_geo_city",
                  "customer_geo_city", "product_category_name", "payment_type_main"]
ROUND1_TARGET_ENCODED = ["seller_geo_city", "customer_geo_city", "product_category_name"]
DUMMY_COLUMNS = ["customer_state", "payment_type_main"]
DECISION_THRESHOLD = 0.5


@dataclass
class ModelInputs:
    """Split rows with their fitted feature layout and assembled train/test sets."""

    rows: DataFrame          # processed rows with a 'split' column
    spec: FeatureSpec
    weights: DataFrame       # per-class weight schemes fitted on train
    train: DataFrame         # keys, label, weight and features of train rows
    test: DataFrame          # keys, label and features of test rows

    @property
    def train_rows(self) -> int:
        return self.train.count()


def split_rows(processed: DataFrame) -> DataFrame:
    return stratified_split(processed)


def model_inputs(split: DataFrame, numeric: list[str] | None = None, weight_scheme: str = "balanced",
                 materialize=None, carry: list[str] | None = None) -> ModelInputs:
    """Fit features and weights on the train split and assemble both splits.

    ``carry`` names extra columns kept on the training rows (fold labels, say).
    """
    train_rows = split.where(F.col("split") == "train")
    spec = fit_features(train_rows, numeric=numeric)
    weights = class_weights(train_rows)
    label = F.col(LABEL).cast("double").alias("label")
    keep = KEYS + [LABEL, "weight"] + list(carry or [])
    train = spec.assemble(with_weights(train_rows, weights, weight_scheme), keep).withColumn("label", label)
    test = spec.assemble(split.where(F.col("split") == "test"), KEYS + [LABEL]).withColumn("label", label)
    if materialize:
        train, test = materialize(train), materialize(test)
    return ModelInputs(rows=split, spec=spec, weights=weights, train=train, test=test)


def scored(model: Model, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Keys, label, probability of late delivery and the thresholded prediction."""
    out = positive_probability(model.transform(rows), "probability_late")
    return out.select(*KEYS, LABEL, F.col("probability_late").alias("probability"),
                      (F.col("probability_late") >= threshold).cast("int").alias("prediction"))


def fit_logistic(inputs: ModelInputs) -> Model:
    return logistic_regression(inputs.train_rows).fit(inputs.train)


def fit_boosted(inputs: ModelInputs, params: BoostingParams | None = None) -> Model:
    return (params or BoostingParams()).estimator().fit(inputs.train)


def dummy_scores(inputs: ModelInputs) -> DataFrame:
    share = inputs.rows.where(F.col("split") == "train").agg(F.avg(F.col(LABEL).cast("double")).alias("__p"))
    test = inputs.rows.where(F.col("split") == "test").select(*KEYS, LABEL).crossJoin(F.broadcast(share))
    return dummy_predictions(test, F.col("__p")).select(*KEYS, LABEL, "prediction", "probability")
