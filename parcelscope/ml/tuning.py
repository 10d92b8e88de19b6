"""Random search over boosted-tree settings.

Settings are drawn from a seeded generator, so a search is reproducible.
Each trial is an MLlib fit on the cluster; trials run concurrently from a
small thread pool, which keeps executors busy while one fit waits on its
stage barriers. Cross-validated trials use precomputed fold labels, so
folds are the same for every trial and independent of partitioning.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.ml.models import BoostingParams
from parcelscope.operators.metrics import roc_auc


@dataclass(frozen=True)
class SearchSpace:
    trees: tuple[int, int] = (200, 1000)
    learning_rate: tuple[float, float] = (0.001, 0.3)
    depth: tuple[int, int] = (3, 12)
    min_child_rows: tuple[int, int] = (10, 100)
    row_fraction: tuple[float, float] = (0.5, 1.0)
    column_fraction: tuple[float, float] = (0.5, 1.0)

    def draw(self, n: int, seed: int = 42) -> list[BoostingParams]:
        rng = np.random.default_rng(seed)
        lo, hi = math.log(self.learning_rate[0]), math.log(self.learning_rate[1])
        out = []
        for _ in range(n):
            out.append(BoostingParams(
                num_trees=int(rng.integers(self.trees[0], self.trees[1] + 1)),
                learning_rate=float(math.exp(rng.uniform(lo, hi))),
                max_depth=int(rng.integers(self.depth[0], self.depth[1] + 1)),
                min_child_rows=int(rng.integers(self.min_child_rows[0], self.min_child_rows[1] + 1)),
                row_fraction=float(rng.uniform(*self.row_fraction)),
                column_fraction=float(rng.uniform(*self.column_fraction))))
        return out


def auc_of(model, rows: DataFrame) -> float:
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(rows).select(F.col("is_late"), vector_to_array("probability")[1].alias("score"))
    value = roc_auc(scored).first()["auc"]
    return float(value) if value is not None else float("nan")


def _trial_rows(results: list[tuple[int, BoostingParams, float]], score_name: str) -> list[tuple]:
    best = max(range(len(results)), key=lambda i: (results[i][2] if not math.isnan(results[i][2]) else -1.0, -i))
    rows = []
    for i, (trial, p, score) in enumerate(results):
        rows.append((trial, p.num_trees, p.learning_rate, p.max_depth, p.min_child_rows, p.row_fraction,
                     p.column_fraction, score, i == best))
    return rows


TRIAL_SCHEMA = ("trial int, num_trees int, learning_rate double, max_depth int, min_child_rows int, "
                "row_fraction double, column_fraction double, {score} double, is_best boolean")


def cross_validated_search(spark: SparkSession, train: DataFrame, folds: int, space: SearchSpace, n_trials: int,
                           parallelism: int = 4, seed: int = 42) -> tuple[DataFrame, BoostingParams]:
    """Mean held-out-fold AUC of each drawn setting; ``train`` carries a 'fold' column."""
    settings = space.draw(n_trials, seed)

    def run(i_p):
        i, p = i_p
        aucs = []
        for f in range(folds):
            model = p.estimator().fit(train.where(F.col("fold") != f))
            aucs.append(auc_of(model, train.where(F.col("fold") == f)))
        return i + 1, p, float(np.mean(aucs))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(settings)))
    rows = _trial_rows(results, "mean_cv_auc")
    best = next(settings[r[0] - 1] for r in rows if r[-1])
    return spark.createDataFrame(rows, TRIAL_SCHEMA.format(score="mean_cv_auc")), best


def holdout_search(spark: SparkSession, fit: DataFrame, valid: DataFrame, space: SearchSpace, n_trials: int,
                   parallelism: int = 4, seed: int = 42) -> tuple[DataFrame, BoostingParams]:
    """Validation AUC of each drawn setting fitted on ``fit``."""
    settings = space.draw(n_trials, seed)

    def run(i_p):
        i, p = i_p
        return i + 1, p, auc_of(p.estimator().fit(fit), valid)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(settings)))
    rows = _trial_rows(results, "holdout_auc")
    best = next(settings[r[0] - 1] for r in rows if r[-1])
    return spark.createDataFrame(rows, TRIAL_SCHEMA.format(score="holdout_auc")), best
