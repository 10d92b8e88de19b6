"""Late-delivery risk of orders whose outcome isn't known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.jobs import common
from parcelscope.ml import explain
from parcelscope.ml.features import KEYS, LABEL
from parcelscope.ml.models import BoostingParams
from parcelscope.ml.order_risk import DELIVERED, PARAMS, PURCHASE, fit_order_risk, latest_share_start, risk_rows
from parcelscope.operators.metrics import best_f1_threshold
from parcelscope.session import ensure_checkpoint_dir, scratch_path


def score_later_orders(spark: SparkSession, master: DataFrame, output_dir: str, later_share: float = 0.2, params: BoostingParams = PARAMS) -> DataFrame:
    """Learn from what was delivered before a cut-off and score every row purchased since.

    The cut-off is the earliest purchase time from which on at most ``later_share`` of the rows lie. The
    alert threshold has the best F1 on the latest fifth of the known rows, for a model of the others; the model
    is then fitted on all of them. Below ``output_dir`` it keeps the model and its twenty strongest features.
    """
    ensure_checkpoint_dir(spark)
    rows = common.materialized(risk_rows(master), "risk-rows")
    start = latest_share_start(rows, PURCHASE, later_share)
    is_later = F.lit(False) if start is None else F.col(PURCHASE) >= F.lit(start).cast("timestamp_ntz")
    later = rows.where(is_later)
    known = rows.where(~is_later & F.col(LABEL).isNotNull())
    known = known if start is None else known.where(F.col(DELIVERED) < F.lit(start).cast("timestamp_ntz"))

    recent = latest_share_start(known, PURCHASE, 0.2)
    is_recent = F.lit(False) if recent is None else F.col(PURCHASE) >= F.lit(recent).cast("timestamp_ntz")
    trial = fit_order_risk(known.where(~is_recent), params).score(known.where(is_recent))
    best = best_f1_threshold(common.materialized(trial.select(LABEL, F.col("probability_late").alias("score")), "trial-scores")).first()
    threshold = F.lit(best["threshold"] if best else 0.5).cast("double")

    risk = fit_order_risk(known, params)
    risk.save(f"{output_dir}/model")
    scored = common.materialized(risk.score(later).select(*KEYS, LABEL, "features", "probability_late"), "later-orders")
    trees = explain.load_trees(spark, explain.save_model(spark, risk.pipeline.stages[-1]), risk.pipeline.stages[-1].treeWeights)
    effects = common.materialized(explain.shap_contributions(scored, trees, risk.names, KEYS, with_values=True), "effects")
    explain.shap_summary(effects, 20).write.parquet(f"{output_dir}/features")
    return scored.select(*KEYS, LABEL, F.col("probability_late").alias("probability"), threshold.alias("threshold"),
                         (F.col("probability_late") >= threshold).cast("int").alias("alert"))


def future_order_risk(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Late-delivery probability and alert of the latest fifth of all order items, learned from deliveries before them."""
    return score_later_orders(spark, common.master(spark, data_dir), output_dir or scratch_path(spark, "order-risk"))
