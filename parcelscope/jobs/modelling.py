"""Encoding, sampling, metric and model jobs over the processed base."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.jobs import common
from parcelscope.jobs.bases import BASE_CTES
from parcelscope.ml.features import CATEGORICAL, KEYS, LABEL, NUMERIC
from parcelscope.ml.models import BoostingParams, logistic_regression
from parcelscope.operators import encoding, metrics, sampling
from parcelscope.operators.cleaning import fit_medians
from parcelscope.plans import modelling as plan

STAND_IN_SCORE = "seller_late_rate"
REPORT_THRESHOLD = 0.1
SWEEP_THRESHOLDS = (0.3, 0.5, 0.7915)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.split_rows(common.processed(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in (label, score) table: seller history rate against the late label."""
    return common.processed(spark, data_dir).select(LABEL, F.col(STAND_IN_SCORE).alias("score"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.fit_ordinal(common.consolidated(spark, data_dir), plan.ROUND1_ORDINAL)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _split(spark, data_dir).where(F.col("split") == "train")
    return encoding.fit_one_hot(train, CATEGORICAL)


def state_payment_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.indicator_rows(common.consolidated(spark, data_dir), plan.DUMMY_COLUMNS)


def kfold_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = encoding.kfold_target_encode(common.consolidated(spark, data_dir), plan.ROUND1_TARGET_ENCODED)
    return enc.select(*KEYS, "fold", *[f"{c}_te" for c in plan.ROUND1_TARGET_ENCODED])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select(*KEYS, LABEL, "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.assign_folds(common.processed(spark, data_dir)).select(*KEYS, LABEL, "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_weights(_split(spark, data_dir).where(F.col("split") == "train"))


def dummy_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    share = split.where(F.col("split") == "train").agg(F.avg(F.col(LABEL).cast("double")).alias("__p"))
    test = split.where(F.col("split") == "test").crossJoin(F.broadcast(share))
    return sampling.dummy_predictions(test, F.col("__p")).select(*KEYS, LABEL, "prediction", "probability")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_medians(_split(spark, data_dir).where(F.col("split") == "train"), NUMERIC)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _scores(spark, data_dir).withColumn("prediction", (F.col("score") >= REPORT_THRESHOLD).cast("int"))
    return metrics.classification_report(rows)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_curve(_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_f1_threshold(_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(_scores(spark, data_dir), SWEEP_THRESHOLDS)


# --- fitted models -----------------------------------------------------------

# Fitted inputs and models already built in this process, per session and input
# version: the explanation, export and comparison jobs reuse the same fit.
_FITTED: dict[tuple, tuple] = {}


def _remember(spark: SparkSession, data_dir: str, what, build):
    key = (id(spark), common.input_version(spark, data_dir), what)
    held = _FITTED.get(key)
    if held is None or held[0] is not spark:
        held = (spark, build())
        _FITTED[key] = held
    return held[1]


def _inputs(spark: SparkSession, data_dir: str, numeric=None, weight_scheme: str = "balanced") -> plan.ModelInputs:
    def build():
        split = common.materialized(_split(spark, data_dir))
        return plan.model_inputs(split, numeric=numeric, weight_scheme=weight_scheme, materialize=common.materialized)
    return _remember(spark, data_dir, ("inputs", tuple(numeric or NUMERIC), weight_scheme), build)


def _fit(spark: SparkSession, data_dir: str, inputs: plan.ModelInputs, kind: str, params: BoostingParams | None = None):
    """A fitted model for ``inputs`` (themselves remembered), fitted once per session and data folder."""
    def build():
        if kind == "logistic":
            return plan.fit_logistic(inputs)
        return plan.fit_boosted(inputs, params)
    return _remember(spark, data_dir, ("model", kind, repr(params), id(inputs)), build)


def _together(*fits):
    """The results of several fits that run at once: one alone leaves executors idle between its many short stages."""
    with ThreadPoolExecutor(len(fits)) as pool:
        return [f.result() for f in [pool.submit(fit) for fit in fits]]


BOOSTED = BoostingParams(num_trees=300, learning_rate=0.05, max_depth=5)
BALANCED_BOOSTED = BoostingParams(num_trees=300, learning_rate=0.05, max_depth=6)


def logistic_regression_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return plan.scored(_fit(spark, data_dir, inputs, "logistic"), inputs.test)


def boosted_tree_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return plan.scored(_fit(spark, data_dir, inputs, "boosted", BOOSTED), inputs.test)


def balanced_boosted_tree_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir, weight_scheme="fixed")
    return plan.scored(_fit(spark, data_dir, inputs, "boosted", BALANCED_BOOSTED), inputs.test)


def _round2_scores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Scored test rows of the four round-two models."""
    inputs = _inputs(spark, data_dir)
    fixed = _inputs(spark, data_dir, weight_scheme="fixed")
    logistic, boosted, balanced = _together(lambda: _fit(spark, data_dir, inputs, "logistic"),
                                            lambda: _fit(spark, data_dir, inputs, "boosted", BOOSTED),
                                            lambda: _fit(spark, data_dir, fixed, "boosted", BALANCED_BOOSTED))
    return {
        "dummy": plan.dummy_scores(inputs),
        "logistic_regression": plan.scored(logistic, inputs.test),
        "boosted_trees": plan.scored(boosted, inputs.test),
        "balanced_boosted_trees": plan.scored(balanced, fixed.test),
    }


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name, rows in _round2_scores(spark, data_dir).items():
        m = metrics.summary_metrics(common.materialized(rows)).select(F.lit(name).alias("model"), "*")
        out = m if out is None else out.unionByName(m)
    return out


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    reviewed, usual = _inputs(spark, data_dir, numeric=NUMERIC + ["review_score"]), _inputs(spark, data_dir, numeric=NUMERIC)
    models = _together(*[lambda i=i: _fit(spark, data_dir, i, "boosted", BOOSTED) for i in (reviewed, usual)])
    out = None
    for run, inputs, model in zip(("with_review_score", "round_two"), (reviewed, usual), models):
        rows = common.materialized(plan.scored(model, inputs.test))
        m = metrics.summary_metrics(rows).select(F.lit(run).alias("run"), "auc", "precision", "recall", "f1")
        out = m if out is None else out.unionByName(m)
    return out


# --- explanation, tuning and export -----------------------------------------

def _boosted(spark: SparkSession, data_dir: str):
    inputs = _inputs(spark, data_dir)
    return inputs, _fit(spark, data_dir, inputs, "boosted", BOOSTED)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model's twenty most-split features."""
    from parcelscope.ml import explain
    inputs, model = _boosted(spark, data_dir)
    path = explain.save_model(spark, model)
    return explain.top_split_features(spark, path, inputs.spec.names, 20)


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row and feature: TreeSHAP contribution to the boosted model's log-odds."""
    from parcelscope.ml import explain
    inputs, model = _boosted(spark, data_dir)
    trees = explain.load_trees(spark, explain.save_model(spark, model), model.treeWeights)
    return explain.shap_contributions(inputs.test, trees, inputs.spec.names, KEYS)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty features by mean absolute contribution, with the direction of their effect."""
    from parcelscope.ml import explain
    inputs, model = _boosted(spark, data_dir)
    trees = explain.load_trees(spark, explain.save_model(spark, model), model.treeWeights)
    contrib = explain.shap_contributions(inputs.test, trees, inputs.spec.names, KEYS, with_values=True)
    return explain.shap_summary(common.materialized(contrib))


def tune_cross_validated(spark: SparkSession, data_dir: str, n_trials: int = 25, parallelism: int | None = None) -> DataFrame:
    """25 random boosted-tree settings scored by mean five-fold stratified AUC; the best is refitted."""
    from parcelscope.ml import tuning
    from parcelscope.ml.explain import save_model
    split = common.materialized(sampling.assign_folds(_split(spark, data_dir)))
    inputs = plan.model_inputs(split, materialize=common.materialized, carry=["fold"])
    parallelism = parallelism or 2 * spark.sparkContext.defaultParallelism
    trials, best = tuning.cross_validated_search(spark, inputs.train, 5, tuning.SearchSpace(), n_trials, parallelism)
    save_model(spark, best.estimator().fit(inputs.train))
    return trials


def tune_holdout(spark: SparkSession, data_dir: str, n_trials: int = 50, parallelism: int | None = None) -> DataFrame:
    """50 random boosted-tree settings scored on a 20 % validation cut of the training rows."""
    from parcelscope.ml import tuning
    from parcelscope.ml.explain import save_model
    inputs = _inputs(spark, data_dir)
    cut = sampling.stratified_split(inputs.train, salt="val", out="part")
    fit = common.materialized(cut.where(F.col("part") == "train").drop("part"))
    valid = common.materialized(cut.where(F.col("part") == "test").drop("part"))
    space = tuning.SearchSpace(learning_rate=(0.01, 0.3))
    parallelism = parallelism or 2 * spark.sparkContext.defaultParallelism
    trials, best = tuning.holdout_search(spark, fit, valid, space, n_trials, parallelism)
    save_model(spark, best.estimator().fit(inputs.train))
    return trials


PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of the logistic regression for each penalty strength, best first.

    Folds are stratified and hashed, and only training rows take part.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    train = _split(spark, data_dir).where(F.col("split") == "train")
    inputs = plan.model_inputs(common.materialized(sampling.assign_folds(train).withColumn("split", F.lit("train"))),
                               materialize=common.materialized, carry=["fold"])
    model = logistic_regression(inputs.train_rows).copy().setMaxIter(50).setStandardization(True)
    search = CrossValidator(estimator=model, estimatorParamMaps=ParamGridBuilder().addGrid(model.regParam, PENALTIES).build(),
                            evaluator=BinaryClassificationEvaluator(), numFolds=5, foldCol="fold", parallelism=4)
    found = search.fit(inputs.train)
    rows = [(p, float(auc), float(sd)) for p, auc, sd in zip(PENALTIES, found.avgMetrics, found.stdMetrics)]
    return spark.createDataFrame(rows, "penalty double, mean_auc double, std_auc double").orderBy(F.desc("mean_auc"), "penalty")


def delay_score_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every processed row with its delay probability, written as one CSV dataset with a header."""
    from parcelscope.ml.models import positive_probability
    from parcelscope.sources.sinks import write_csv
    inputs, model = _boosted(spark, data_dir)
    rows = inputs.rows.drop("split")
    assembled = inputs.spec.assemble(rows, list(rows.columns))
    scored_rows = positive_probability(model.transform(assembled), "delay_probability")
    out = common.materialized(scored_rows.select(*rows.columns, "delay_probability"))
    write_csv(out, common.output_path(spark, "delay_scores_csv", output_dir))
    return out


# --- composite modelling rounds ---------------------------------------------

ROUND1_NUMERIC = ["product_weight_g", "product_volume_cm3", "seller_customer_distance_km", "review_score",
                  "is_heavy_product", "is_bulky_product", "estimated_delivery_dow"]


def round1_features(split: DataFrame, folds: int = 5) -> DataFrame:
    """Ordinal codes and target encodings of split rows, learned from the training rows alone."""
    train = F.col("split") == "train"
    coded = encoding.apply_ordinal(split, encoding.fit_ordinal(split.where(train), plan.ROUND1_ORDINAL), plan.ROUND1_ORDINAL, suffix="_code")
    known = sampling.hashed_folds(coded, folds, out="__fold").withColumns({
        "__fold": F.when(train, F.col("__fold")).otherwise(F.lit(folds)), "__known": F.when(train, F.col(LABEL))})
    return encoding.kfold_target_encode(known, plan.ROUND1_TARGET_ENCODED, label="__known", fold_col="__fold").drop("__fold", "__known", "fold")


def round1_delay_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round one on the consolidated base: a hashed split, ordinal codes and target
    encodings learned from its training rows, then a stratified dummy and class-weighted boosted trees with and without
    the review score. Returns one metrics row per run."""
    split = common.materialized(round1_features(plan.split_rows(common.consolidated(spark, data_dir))))
    numeric = (ROUND1_NUMERIC + [f"{c}_code" for c in plan.ROUND1_ORDINAL]
               + [f"{c}_te" for c in plan.ROUND1_TARGET_ENCODED])
    every, unreviewed = [plan.model_inputs(split, numeric=cols, materialize=common.materialized)
                         for cols in (numeric, [c for c in numeric if c != "review_score"])]
    first, second = _together(lambda: plan.fit_boosted(every, BOOSTED), lambda: plan.fit_boosted(unreviewed, BOOSTED))
    return _compare({"boosted_trees": plan.scored(first, every.test), "dummy": plan.dummy_scores(every),
                     "boosted_trees_without_review_score": plan.scored(second, unreviewed.test)})


def _compare(runs: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, rows in runs.items():
        rows = common.materialized(rows)
        best = metrics.best_f1_threshold(rows.select(LABEL, F.col("probability").alias("score")))
        m = (metrics.summary_metrics(rows).crossJoin(best.select(F.col("threshold").alias("best_threshold"),
                                                                 F.col("f1").alias("best_f1")))
             .select(F.lit(name).alias("model"), "*"))
        out = m if out is None else out.unionByName(m)
    return out


def round2_delay_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round two on the processed base: one-hot and median-filled features fitted on the
    training split, four model types, their test metrics at 0.5 and the F1-best threshold."""
    return _compare(_round2_scores(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the encoding, sampling and metric jobs.
# ---------------------------------------------------------------------------



def _h(salt: str) -> str:
    return f"CAST(('0x' || substr(md5('{salt}:' || order_id || ':' || CAST(order_item_id AS VARCHAR)), 1, 8)) AS BIGINT)"


_KEY = "order_id || ':' || CAST(order_item_id AS VARCHAR)"
_SPLIT_CTE = f"""split_rows AS (
  SELECT *, CASE WHEN rk < ceil(0.2 * n_c) THEN 'test' ELSE 'train' END AS split FROM (
    SELECT *, row_number() OVER (PARTITION BY is_late ORDER BY {_h('split')}, {_KEY}) - 1 AS rk,
           count(*) OVER (PARTITION BY is_late) AS n_c FROM processed))"""

STRATIFIED_SPLIT_SQL = f"WITH {BASE_CTES}, {_SPLIT_CTE}\nSELECT order_id, order_item_id, is_late, split FROM split_rows"

ASSIGN_FOLDS_SQL = f"""WITH {BASE_CTES}
SELECT order_id, order_item_id, is_late,
       CAST((row_number() OVER (PARTITION BY is_late ORDER BY {_h('cv')}, {_KEY}) - 1) % 5 AS INTEGER) AS fold
FROM processed"""

CLASS_WEIGHTS_SQL = f"""WITH {BASE_CTES}, {_SPLIT_CTE},
c AS (SELECT is_late, count(*) AS rows FROM split_rows WHERE split = 'train' GROUP BY is_late)
SELECT is_late, rows, (SELECT sum(rows) FROM c) / (2.0 * rows) AS balanced,
       (SELECT max(rows) FROM c) / rows AS max_ratio,
       CAST(CASE WHEN is_late = 1 THEN 10.0 WHEN is_late = 0 THEN 1.0 END AS DOUBLE) AS fixed
FROM c"""

DUMMY_BASELINE_SQL = f"""WITH {BASE_CTES}, {_SPLIT_CTE},
p AS (SELECT avg(is_late) AS p FROM split_rows WHERE split = 'train')
SELECT order_id, order_item_id, is_late,
       CAST(CASE WHEN {_h('dummy')} / 4294967296.0 < p THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CAST(CASE WHEN {_h('dummy')} / 4294967296.0 < p THEN 1 ELSE 0 END AS DOUBLE) AS probability
FROM split_rows CROSS JOIN p WHERE split = 'test'"""

MEDIAN_IMPUTE_SQL = f"WITH {BASE_CTES}, {_SPLIT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median FROM split_rows WHERE split = 'train'"
    for c in NUMERIC)

_SCORES_CTE = "scores AS (SELECT is_late, seller_late_rate AS s FROM processed WHERE is_late IS NOT NULL)"

CLASSIFICATION_REPORT_SQL = f"""WITH {BASE_CTES}, {_SCORES_CTE},
c AS (SELECT CAST(count(*) FILTER (WHERE is_late = 1 AND s >= 0.1) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE is_late = 0 AND s >= 0.1) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE is_late = 1 AND s < 0.1) AS DOUBLE) AS fn,
             CAST(count(*) FILTER (WHERE is_late = 0 AND s < 0.1) AS DOUBLE) AS tn FROM scores),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             tp + fn AS s1, tn + fp AS s0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f"""

_CUM_CTE = f"""{_SCORES_CTE},
per AS (SELECT s AS threshold, count(*) FILTER (WHERE is_late = 1) AS pos, count(*) FILTER (WHERE is_late = 0) AS neg
        FROM scores WHERE s IS NOT NULL GROUP BY s),
cum AS (SELECT *, sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
               sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per)"""

ROC_AUC_SQL = f"""WITH {BASE_CTES}, {_CUM_CTE}
SELECT CAST(coalesce(max(P), 0) AS BIGINT) AS positives, CAST(coalesce(max(N), 0) AS BIGINT) AS negatives,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc
FROM cum"""

ROC_CURVE_SQL = f"WITH {BASE_CTES}, {_CUM_CTE}\nSELECT threshold, fp / N AS fpr, tp / P AS tpr FROM cum"

PRECISION_RECALL_CURVE_SQL = (f"WITH {BASE_CTES}, {_CUM_CTE}\n"
                              "SELECT threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM cum")

BEST_F1_THRESHOLD_SQL = f"""WITH {BASE_CTES}, {_CUM_CTE},
pr AS (SELECT threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM cum)
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) AS f1
FROM pr ORDER BY f1 DESC NULLS LAST, threshold LIMIT 1"""

THRESHOLD_SWEEP_SQL = f"""WITH {BASE_CTES}, {_SCORES_CTE},
t AS (SELECT unnest([0.3, 0.5, 0.7915]) AS threshold),
c AS (SELECT threshold, CAST(count(*) FILTER (WHERE s >= threshold AND is_late = 1) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE s >= threshold AND is_late = 0) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE NOT coalesce(s >= threshold, false) AND is_late = 1) AS DOUBLE) AS fn
      FROM t CROSS JOIN scores GROUP BY threshold),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(tp + fp AS BIGINT) AS predicted_positive, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m"""

ORDINAL_ENCODE_SQL = f"WITH {BASE_CTES}, v AS (" + " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM consolidated WHERE {c} IS NOT NULL"
    for c in plan.ROUND1_ORDINAL) + """)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v"""

ONE_HOT_ENCODE_SQL = f"WITH {BASE_CTES}, {_SPLIT_CTE}, v AS (" + " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM split_rows WHERE split = 'train'"
    for c in CATEGORICAL) + """)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1 AS INTEGER) AS slot,
       column_name || '_' || coalesce(value, 'nan') AS feature_name
FROM v"""

STATE_PAYMENT_DUMMIES_SQL = f"""WITH {BASE_CTES}
SELECT order_id, order_item_id, 'customer_state_' || customer_state AS dummy_name FROM consolidated
WHERE customer_state IS NOT NULL
UNION ALL
SELECT order_id, order_item_id, 'payment_type_main_' || payment_type_main FROM consolidated
WHERE payment_type_main IS NOT NULL"""

KFOLD_TARGET_ENCODE_SQL = f"""WITH {BASE_CTES},
f AS (SELECT *, CAST({_h('fold')} % 5 AS INTEGER) AS fold FROM consolidated),
g AS (SELECT avg(is_late) AS m FROM f),
e AS (SELECT f.*, """ + ",\n".join(
    f"""coalesce((sum(is_late) OVER (PARTITION BY {c}) - sum(is_late) OVER (PARTITION BY {c}, fold))
          / nullif(count(is_late) OVER (PARTITION BY {c}) - count(is_late) OVER (PARTITION BY {c}, fold), 0),
          NULL) AS {c}_raw""" for c in plan.ROUND1_TARGET_ENCODED) + """ FROM f)
SELECT order_id, order_item_id, fold, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN g.m ELSE coalesce({c}_raw, g.m) END AS {c}_te" for c in plan.ROUND1_TARGET_ENCODED) + \
    " FROM e CROSS JOIN g"
