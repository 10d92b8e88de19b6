"""Column functions: day arithmetic, geodesic distance, buckets, flags and hashes."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parcelscope.functions.buckets import bucketize
from parcelscope.functions.geodesic import geodesic_km_reference, with_geodesic_km
from parcelscope.functions.hashing import row_hash
from parcelscope.functions.timeparts import is_weekend, weekday_monday0, whole_days
from parcelscope.plans.bases import delay_days
from parcelscope.plans.master import above_flag, late_flag


def test_geodesic_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 90.0, 0.0), (-23.55, -46.63, -22.91, -43.17),
            (5.0, 5.0, 5.0, 5.0), (None, 0.0, 1.0, 1.0), (91.0, 0.0, 0.0, 0.0), (float("nan"), 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r["distance_km"] for r in with_geodesic_km(df, "a", "b", "c", "d").collect()]
    assert got[0] == pytest.approx(111.319491, abs=1e-6)
    assert got[1] == pytest.approx(10001.965729, abs=1e-6)
    assert got[2] == pytest.approx(361.136627, abs=1e-6)
    assert got[3] == 0.0
    assert got[4] is None and got[5] is None and got[6] is None


def test_geodesic_matches_scalar_formula(spark):
    pts = [(-10.0 + i, -50.0 + 2 * i, -30.0 + 3 * i, -40.0 - i) for i in range(10)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    for r in with_geodesic_km(df, "a", "b", "c", "d").collect():
        assert r["distance_km"] == pytest.approx(geodesic_km_reference(r.a, r.b, r.c, r.d), rel=1e-12)


def test_filter_on_distance_keeps_plan_small(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    out = with_geodesic_km(df, "a", "b", "c", "d").where(F.col("distance_km") > 100)
    assert out.count() == 1
    assert len(out._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_late_flag_and_delay_days(spark):
    est = dt.datetime(2023, 1, 10)
    cases = [est - dt.timedelta(hours=1), est, est + dt.timedelta(hours=23), est + dt.timedelta(hours=25), None]
    df = spark.createDataFrame([(d, est) for d in cases], "d timestamp_ntz, e timestamp_ntz")
    got = df.select(late_flag(F.col("d"), F.col("e")).alias("late"), delay_days("e", "d").alias("days")).collect()
    assert [r.late for r in got] == [0, 0, 1, 1, None]
    assert [r.days for r in got] == [0, 0, 0, 1, None]


def test_late_flag_with_missing_estimate(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1), None)], "d timestamp_ntz, e timestamp_ntz")
    assert df.select(late_flag(F.col("d"), F.col("e"))).first()[0] == 0


def test_whole_days_floors(spark):
    a = dt.datetime(2023, 1, 1, 23, 0)
    df = spark.createDataFrame([(a, dt.datetime(2023, 1, 2, 1, 0)), (a, a - dt.timedelta(hours=1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, -1]


def test_size_flags_treat_missing_as_zero(spark):
    df = spark.createDataFrame([(10000.0,), (10001.0,), (None,), (float("nan"),)], "w double")
    assert [r[0] for r in df.select(above_flag(F.col("w"), 10000)).collect()] == [0, 1, 0, 0]


def test_weekday_and_weekend(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1),), (dt.datetime(2018, 1, 6),)], "t timestamp_ntz")
    got = df.select(weekday_monday0("t").alias("w"), is_weekend("t").alias("e")).collect()
    assert [(r.w, r.e) for r in got] == [(0, 0), (5, 1)]


def test_bucketize_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (50.1,), (201.0,), (-1.0,), (None,)], "x double")
    label, pos = bucketize(F.col("x"), [0, 50, 200], ["low", "mid"])
    assert [r[0] for r in df.select(label).collect()] == ["low", "low", "mid", None, None, None]


def test_bucketize_unbounded_top(spark):
    df = spark.createDataFrame([(1e9,)], "x double")
    label, _ = bucketize(F.col("x"), [0, 10, math.inf], ["a", "b"])
    assert df.select(label).first()[0] == "b"


def test_row_hash_is_engine_independent(spark):
    df = spark.createDataFrame([("7",)], "k string")
    assert df.select(row_hash("42", F.col("k"))).first()[0] == 1409445407
