"""Results that must not depend on how Spark cuts its input, or on earlier runs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelscope.functions.geodesic import vincenty_km
from parcelscope.jobs import common, reports
from parcelscope.ml.svd import truncated_svd
from parcelscope.operators.quantiles import grouped_exact_percentiles
from parcelscope.operators.sampling import assign_folds, stratified_split
from tests.conftest import data_root


@pytest.fixture
def as_if_large(spark):
    """No broadcasts and very small partitions, as large tables would have relative to the defaults."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_splits_of_joined_rows_keep_every_row(spark, as_if_large):
    n = 20_000
    rows = spark.range(n).selectExpr("id % 15000 AS k", "cast(id % 15000 AS string) AS order_id", "1 AS order_item_id", "cast(id % 15000 % 10 = 0 AS int) AS is_late")
    joined = rows.join(spark.range(15_000).selectExpr("id AS k", "md5(cast(id AS string)) AS more"), "k")
    split = stratified_split(joined)
    assert split.count() == n and split.where("split = 'test'").count() == n // 5
    folds = assign_folds(split).groupBy("fold").count().collect()
    assert sum(r["count"] for r in folds) == n and len(folds) == 5


def test_quantiles_over_many_ranges(spark):
    values = np.random.default_rng(4).normal(size=3000).round(3)
    df = spark.createDataFrame([(i % 2, float(v)) for i, v in enumerate(values)], "g int, v double")
    for ranges in (None, 37):
        for r in grouped_exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.99], ranges=ranges).collect():
            assert [r["q0"], r["q1"], r["q2"]] == pytest.approx(np.quantile(values[r["g"]::2], [0.1, 0.5, 0.99]))


def test_changed_inputs_give_new_results(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for name in os.listdir(source):
        (tmp_path / name).write_bytes(open(os.path.join(source, name), "rb").read())
    before = common.master(spark, str(tmp_path)).count(), common.processed(spark, str(tmp_path)).count()
    assert common.processed(spark, str(tmp_path)) is common.processed(spark, str(tmp_path))
    items = tmp_path / "order_items.parquet"
    pq.write_table(pq.read_table(items).slice(0, 100), items)
    after = common.master(spark, str(tmp_path)).count(), common.processed(spark, str(tmp_path)).count()
    assert after[0] <= 110 < before[0] and after[1] <= after[0] < before[1]


def test_state_report_runs_only_the_joins_it_needs(spark):
    plan = reports.late_rate_by_customer_state(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not any(word in plan for word in ("review", "payment", "geodesic"))


def test_join_exceptions_explain_the_master_rows(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder)
        effect = reports.master_join_exceptions(spark, path).agg(F.sum("row_effect")).first()[0]
        assert common.table(spark, path, "order_items").count() + effect == common.master(spark, path).count()


def test_svd_leaves_out_odd_vectors(spark):
    x = np.random.default_rng(5).normal(size=(60, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [1.0]), (102, [float("nan")] * 6), (103, [])]
    got = {r["i"]: r["components"] for r in truncated_svd(spark.createDataFrame(rows, "i int, v array<double>"), "v", k=4).collect()}
    assert [got[i] for i in range(100, 104)] == [None] * 4
    basis = np.linalg.svd(x)[2][:4]
    assert np.abs(np.array([got[i] for i in range(60)])) == pytest.approx(np.abs(x @ basis.T), abs=1e-8)


def test_distances_near_the_antipode():
    # Published values: half a meridian, and two standard hard cases.
    km = vincenty_km(np.zeros(3), np.zeros(3), np.array([0, 0.5, 0.5]), np.array([180, 179.5, 179.7]))
    assert km == pytest.approx([20003.931459, 19936.288579, 19944.127421], abs=1e-5)
