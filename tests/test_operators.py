"""Relational, cleaning, window, encoding, sampling and metric operators on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.operators import encoding, relational, sampling
from parcelscope.operators.cleaning import cap_above, exact_quantile
from parcelscope.operators.rates import rate_by
from parcelscope.operators.windows import expanding_prior_mean_simple, prior_mean


def test_dominant_payment_ties_go_to_first_loaded(spark):
    df = spark.createDataFrame([("o1", "voucher", 1), ("o1", "card", 2), ("o2", None, 3),
                                ("o3", "boleto", 4), ("o3", "card", 5), ("o3", "card", 6)],
                               "order_id string, payment_type string, seq long")
    got = {r.order_id: r.payment_type_main for r in relational.dominant_payment(df).collect()}
    assert got == {"o1": "voucher", "o2": None, "o3": "card"}


def test_zip_centroid_first_known_city(spark):
    df = spark.createDataFrame([(1, -10.0, 0.0, None, "SP", 1), (1, -10.0, 0.0, "x", None, 2),
                                (1, -13.0, 0.0, "y", "RJ", 3)],
                               "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                               "geolocation_city string, geolocation_state string, seq long")
    r = relational.zip_centroid(df).first()
    assert r.geolocation_lat == pytest.approx(-11.0)
    assert (r.geolocation_city, r.geolocation_state) == ("x", "SP")


def test_latest_review_keeps_whole_last_row(spark):
    df = spark.createDataFrame([("r1", "o1", 5, "ok", 1), ("r2", "o1", 1, None, 2)],
                               "review_id string, order_id string, review_score int, review_comment_message string, seq long")
    r = relational.latest_review_per_order(df).first()
    assert (r.review_score, r.review_comment_message, r.review_id) == (1, None, "r2")


def test_rate_by_drops_null_keys_and_labels(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", None), (None, 1)], "k string, is_late int")
    rows = rate_by(df, ["k"]).collect()
    assert [(r.k, r.total_orders, r.late_orders, r.late_rate) for r in rows] == [("a", 2, 1, 0.5)]


def test_cap_at_interpolated_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "x double")
    cap = df.agg(exact_quantile("x", 0.99).alias("c"))
    got = [r[0] for r in df.crossJoin(cap).select(cap_above(F.col("x"), F.col("c"))).collect()]
    assert got[:2] == [1.0, 2.0] and got[2] == pytest.approx(9.84) and got[3] is None


def test_seller_history_balanced_matches_plain_window(spark):
    base = dt.datetime(2023, 1, 1)
    rows = [("A", base, "o1", 1, 1), ("A", base + dt.timedelta(hours=1), "o2", 1, 0),
            ("B", base + dt.timedelta(hours=2), "o3", 1, 0), ("A", base + dt.timedelta(days=3), "o4", 1, 0),
            ("A", base + dt.timedelta(days=40), "o5", 1, 1)]
    df = spark.createDataFrame(rows, "seller_id string, ts timestamp_ntz, order_id string, order_item_id int, is_late int")
    fast = prior_mean(df, "seller_id", "is_late", "ts", ["order_id", "order_item_id"], "p")
    slow = expanding_prior_mean_simple(df, "seller_id", "is_late", ["ts", "order_id", "order_item_id"], "p")
    a = sorted((r.order_id, r.p) for r in fast.collect())
    b = sorted((r.order_id, r.p) for r in slow.collect())
    assert a == b
    assert dict(a) == {"o1": None, "o2": 1.0, "o3": None, "o4": 0.5, "o5": pytest.approx(1 / 3)}


def test_ordinal_codes_and_unseen(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",)], "s string")
    codes = encoding.fit_ordinal(fit, ["s"])
    apply = spark.createDataFrame([("a",), ("c",), ("zz",), (None,)], "s string")
    got = {r.s: r.s_code for r in encoding.apply_ordinal(apply, codes, ["s"], suffix="_code").collect()}
    assert got == {"a": 0, "c": 2, "zz": -1, None: None}


def test_one_hot_levels_null_last(spark):
    fit = spark.createDataFrame([("b",), ("a",), (None,)], "s string")
    levels = [(r.value, r.slot, r.feature_name) for r in encoding.fit_one_hot(fit, ["s"]).collect()]
    assert levels == [("a", 0, "s_a"), ("b", 1, "s_b"), (None, 2, "s_nan")]


def test_out_of_fold_target_encoding(spark):
    rows = [("a", 0, 1, "o1"), ("a", 1, 0, "o2"), ("a", 1, 1, "o3"), ("b", 0, 0, "o4"), (None, 1, 0, "o5")]
    df = spark.createDataFrame(rows, "k string, f int, is_late int, order_id string").withColumn("order_item_id", F.lit(1))
    got = {r.order_id: r.k_te for r in encoding.kfold_target_encode(df, ["k"], fold_col="f").collect()}
    assert got == {"o1": 0.5, "o2": 1.0, "o3": 1.0, "o4": 0.4, "o5": 0.4}


def test_class_weights(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (0,), (0,)], "is_late int")
    got = {r.is_late: r for r in sampling.class_weights(df).collect()}
    assert got[1].balanced == pytest.approx(1.25) and got[0].balanced == pytest.approx(0.833333, abs=1e-6)
    assert got[1].max_ratio == pytest.approx(1.5) and got[1].fixed == 10.0


def test_split_quota_and_fold_balance(spark):
    rows = [(f"o{i}", 1, int(i % 7 == 0)) for i in range(500)] + [("o1", 1, 0)] * 3  # copies of one row
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, is_late int")
    split = sampling.stratified_split(df)
    for label, n in ((0, df.where("is_late = 0").count()), (1, df.where("is_late = 1").count())):
        assert split.where(f"is_late = {label} AND split = 'test'").count() == math.ceil(0.2 * n)
    folds = sampling.assign_folds(df).groupBy("is_late", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r.is_late == label]
        assert max(sizes) - min(sizes) <= 1


def test_distributed_exact_quantiles_match_numpy(spark):
    from parcelscope.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), [None] * 3])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in x], "x double")
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = exact_percentiles(df, "x", probs, ranges=16).first()
    vals = np.array([v for v in x if v is not None], dtype=float)
    for i, p in enumerate(probs):
        assert got[f"q{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_median_fill_learned_on_one_set_applied_to_another(spark):
    from parcelscope.operators.cleaning import apply_medians, fit_medians
    train = spark.createDataFrame([(1.0, 10.0), (3.0, None), (5.0, 30.0), (None, 20.0)], "a double, b double")
    medians = fit_medians(train, ["a", "b"])
    assert {r.feature: r.median for r in medians.collect()} == {"a": 3.0, "b": 20.0}
    other = spark.createDataFrame([(None, float("nan")), (7.0, 1.0)], "a double, b double")
    got = sorted(tuple(r) for r in apply_medians(other, medians).collect())
    assert got == [(3.0, 20.0), (7.0, 1.0)]


def test_hash_rank_with_a_hot_group_of_copies(spark):
    from parcelscope.functions.hashing import row_hash
    # 300 copies of one row (a hot group) among 200 distinct rows, spread over 6 partitions.
    rows = [("hot", 1, 0)] * 300 + [(f"o{i}", 1, 0) for i in range(200)]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, is_late int").repartition(6)
    ranked = sampling.hash_rank(df, "split").withColumn(
        "h", row_hash("split", F.concat("order_id", F.lit(":"), F.col("order_item_id").cast("string"))))
    got = ranked.select("order_id", "h", "__rank").collect()
    assert sorted(r["__rank"] for r in got) == list(range(500))
    ordered = sorted(got, key=lambda r: r["__rank"])
    keys = [(r["h"], r["order_id"]) for r in ordered]
    assert keys == sorted(keys)


def test_seller_history_with_hot_copies_matches_plain_window(spark):
    base = dt.datetime(2023, 1, 1)
    rows = ([("A", base, "o1", 1, 1)] * 40 + [("A", base, "o1", 2, 0)] * 25
            + [("A", base + dt.timedelta(minutes=5), "o2", 1, 1), ("B", base, "o3", 1, None),
               ("A", base + dt.timedelta(days=2), "o4", 1, 0)] + [("B", base + dt.timedelta(hours=1), "o5", 1, 1)] * 7)
    df = spark.createDataFrame(rows, "seller_id string, ts timestamp_ntz, order_id string, order_item_id int, is_late int")
    df = df.repartition(5)
    fast = prior_mean(df, "seller_id", "is_late", "ts", ["order_id", "order_item_id"], "p")
    slow = expanding_prior_mean_simple(df, "seller_id", "is_late", ["ts", "order_id", "order_item_id"], "p")

    def bag(frame):
        return sorted((r.order_id, r.order_item_id, -1.0 if r.p is None else round(r.p, 12)) for r in frame.collect())
    assert fast.count() == len(rows)
    assert bag(fast) == bag(slow)


def test_grouped_distributed_quantiles_match_numpy(spark):
    from parcelscope.operators.quantiles import grouped_exact_percentiles
    rng = np.random.default_rng(11)
    data = {"a": rng.exponential(size=700), "b": np.round(rng.normal(size=400), 1)}
    rows = [(g, float(v)) for g, vals in data.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in grouped_exact_percentiles(df, ["g"], "x", [0.25, 0.5, 0.9], ranges=8).collect()}
    for g, vals in data.items():
        for i, p in enumerate([0.25, 0.5, 0.9]):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_expected_columns_report_warns_without_failing(spark, caplog):
    df = spark.createDataFrame([(1, 2.0)], "is_late int, product_weight_g double")
    with caplog.at_level("WARNING"):
        got = {r.column_name: r.present for r in relational.require_columns(df, ["is_late", "Is_Late", "x"]).collect()}
    assert got == {"is_late": True, "Is_Late": False, "x": False}
    assert "Is_Late" in caplog.text
