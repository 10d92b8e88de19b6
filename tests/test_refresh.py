"""The refreshed base equals one built anew, and keeps what didn't change."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from parcelscope.jobs import common
from parcelscope.plans.bases import CONSOLIDATED_COLUMNS
from parcelscope.plans.refresh import read_base, refresh_base
from tests.conftest import data_root


def rows_of(df):
    return Counter(tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.select(*CONSOLIDATED_COLUMNS).collect())


def files_below(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_refresh_follows_changes_and_keeps_the_rest(spark):
    raw = common.raw(spark, os.path.join(data_root(), "sf0.001"))
    base = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "base")
    changed = F.col("order_purchase_timestamp") >= F.lit("2024-03-01").cast("timestamp_ntz")
    product = raw.items.groupBy("product_id").count().orderBy("count", "product_id").first()["product_id"]
    earlier = replace(raw, orders=raw.orders.where(~changed),
                      products=raw.products.withColumn("product_weight_g", F.when(F.col("product_id") == product, 1.0).otherwise(F.col("product_weight_g"))))
    refresh_base(spark, earlier, base)
    first = rows_of(read_base(spark, base))
    files = files_below(base)

    months = refresh_base(spark, raw, base)
    got = read_base(spark, base)
    after = rows_of(common.consolidated(spark, os.path.join(data_root(), "sf0.001")))
    assert rows_of(got) == after != first
    assert rows_of(got.where("load = 1")) == after & first
    assert 4 <= len(months) < 12
    assert files.items() <= files_below(base).items()

    files = files_below(base)
    assert refresh_base(spark, raw, base) == [] and files_below(base) == files
    # Rows can vanish too, with a whole month.
    refresh_base(spark, replace(raw, orders=raw.orders.where(~changed)), base)
    assert read_base(spark, base).where(changed).isEmpty() and set(rows_of(read_base(spark, base))) <= set(after)


def test_empty_extracts(spark):
    raw = common.raw(spark, os.path.join(data_root(), "sf0.001"))
    base = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "base")
    empty = replace(raw, orders=raw.orders.limit(0))
    assert refresh_base(spark, empty, base) == [] and read_base(spark, base).isEmpty()
