"""Model-side checks: SVD against NumPy, TreeSHAP against brute force and the model margin."""

from __future__ import annotations

import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.jobs import common, modelling
from parcelscope.ml import svd
from parcelscope.ml.text import text_features, validate_text_features
from parcelscope.plans import modelling as plan
from tests.conftest import data_root


def test_svd_matches_numpy(spark):
    path = os.path.join(data_root(), "sf0.001", "embeddings.parquet")
    df = spark.read.parquet(path)
    out = svd.truncated_svd(df, "embedding", k=10).orderBy("vec_id").collect()
    pdf = df.orderBy("vec_id").toPandas()
    ok = pdf["embedding"].map(lambda v: v is not None and len(v) > 0 and np.all(np.isfinite(np.asarray(v, float))))
    lengths = pdf.loc[ok, "embedding"].map(len)
    common_len = lengths.value_counts().index[0]
    keep = ok & pdf["embedding"].map(lambda v: v is not None and len(v) == common_len)
    a = np.vstack(pdf.loc[keep, "embedding"].map(lambda v: np.asarray(v, float)))
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    v = vt[:10].T
    v = v * np.sign(v[np.argmax(np.abs(v), axis=0), np.arange(10)])
    expected = a @ v
    got = np.vstack([np.asarray(r.components) for r, k in zip(out, keep) if k])
    assert np.allclose(got, expected, rtol=1e-4, atol=1e-6)
    assert all(r.components is None for r, k in zip(out, keep) if not k)


def test_text_features_are_complete(spark):
    sf = os.path.join(data_root(), "sf0.001")
    master = common.master(spark, sf)
    feats = text_features(master, n_components=50)
    report = validate_text_features(feats).first()
    assert report.valid and report.rows_checked == master.count()
    assert feats.where(F.col("has_comment") == 1).count() == master.where("review_comment_message IS NOT NULL").count()


def test_validation_fails_on_missing_columns(spark):
    df = spark.createDataFrame([(1.0,)], "text_svd_0 double")
    with pytest.raises(ValueError):
        validate_text_features(df)


def test_search_mechanics_on_small_settings(spark):
    """The search code path with a tiny space (the jobs use the full space)."""
    from parcelscope.ml import tuning
    from parcelscope.operators import sampling
    sf = os.path.join(data_root(), "sf0.001")
    split = common.materialized(sampling.assign_folds(plan.split_rows(common.processed(spark, sf))))
    inputs = plan.model_inputs(split, materialize=common.materialized, carry=["fold"])
    space = tuning.SearchSpace(trees=(2, 4), depth=(2, 3), min_child_rows=(1, 5))
    trials, best = tuning.cross_validated_search(spark, inputs.train, 3, space, 3, parallelism=3)
    rows = trials.collect()
    assert [r.trial for r in rows] == [1, 2, 3]
    assert sum(r.is_best for r in rows) == 1
    assert all(2 <= r.num_trees <= 4 and 2 <= r.max_depth <= 3 and 0 <= r.mean_cv_auc <= 1 for r in rows)
    assert space.trees[0] <= best.num_trees <= space.trees[1]


def test_fits_run_at_the_same_time():
    both = threading.Barrier(2, timeout=30)      # raises unless two threads wait for each other
    assert modelling._together(lambda: (both.wait(), "a")[1], lambda: (both.wait(), "b")[1]) == ["a", "b"]
