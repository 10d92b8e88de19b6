"""Late-rate reports over the master, consolidated and processed bases.

Each function takes the base DataFrame it needs and returns a small result
table. They are single aggregations (plus a sort of the small result), so
they can be run individually or side by side over a cached base.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.buckets import bucketize
from parcelscope.functions.timeparts import whole_days, year_month
from parcelscope.operators.quantiles import exact_percentiles
from parcelscope.operators.rates import bucket_rates, rate_by, ranked_top, rate_columns
from parcelscope.plans.master import PRODUCT_COLUMNS
from parcelscope.sources.readers import RawTables

INF = math.inf

# Distance bands in km: edges and their labels.
DISTANCE_EDGES = [0, 50, 200, 500, 1000, 2000, 5000, 10000]
DISTANCE_LABELS = ["0–50km", "50–200km", "200–500km", "500km–1k", "1k–2k", "2k–5k", "5k+"]

# Product volume bands in cm3, three alternative edge sets; the top band is unbounded.
VOLUME_EDGE_SETS = {
    "six": ([0, 1000, 5000, 10000, 50000, 100000, INF],
            ["0–1k", "1k–5k", "5k–10k", "10k–50k", "50k–100k", "100k+"]),
    "nine": ([0, 500, 1000, 2000, 5000, 10000, 20000, 50000, 100000, INF],
             ["0–500", "500–1k", "1k–2k", "2k–5k", "5k–10k", "10k–20k", "20k–50k", "50k–100k", "100k+"]),
    "two": ([0, 50000, INF], ["0–50k", "50k+"]),
}

# Product weight bands in grams.
WEIGHT_EDGES = [0, 10000, INF]
WEIGHT_LABELS = ["0–10k", "10k+"]

WORST_SELLER_MIN_ROWS = 30
WORST_SELLER_COUNT = 20


def late_rate_by_customer_state(consolidated: DataFrame) -> DataFrame:
    return rate_by(consolidated, ["customer_state"]).orderBy(F.desc("late_rate"), "customer_state")


def late_rate_by_seller_state(consolidated: DataFrame) -> DataFrame:
    return rate_by(consolidated, ["seller_geo_state"]).orderBy(F.desc("late_rate"), "seller_geo_state")


def late_rate_by_category(consolidated: DataFrame) -> DataFrame:
    return (rate_by(consolidated, ["product_category_name"], with_late=False)
            .orderBy(F.desc("late_rate"), "product_category_name"))


def late_rate_by_payment_type(consolidated: DataFrame) -> DataFrame:
    return (rate_by(consolidated, ["payment_type_main"], with_late=False)
            .orderBy(F.desc("late_rate"), "payment_type_main"))


def late_rate_by_review_score(consolidated: DataFrame) -> DataFrame:
    return rate_by(consolidated, ["review_score"], with_late=False).orderBy("review_score")


def late_rate_by_category_english(consolidated: DataFrame, translation: DataFrame) -> DataFrame:
    """Rates per category under its English name where one exists, else as stored."""
    names = translation.select("product_category_name", "product_category_name_english")
    named = consolidated.join(names, on="product_category_name", how="left").withColumn(
        "category", F.coalesce(F.col("product_category_name_english"), F.col("product_category_name")))
    return rate_by(named, ["category"], with_late=False).orderBy(F.desc("late_rate"), "category")


def worst_sellers(consolidated: DataFrame, min_rows: int = WORST_SELLER_MIN_ROWS,
                  top: int = WORST_SELLER_COUNT) -> DataFrame:
    rates = rate_by(consolidated, ["seller_id"], with_late=False).where(F.col("total_orders") >= min_rows)
    order = [F.desc("late_rate"), F.desc("total_orders"), F.asc("seller_id")]
    return ranked_top(rates, order, top).select(F.col("rank").cast("int"), "seller_id", "total_orders", "late_rate")


def late_rate_by_distance_band(consolidated: DataFrame) -> DataFrame:
    label, pos = bucketize(F.col("seller_customer_distance_km"), DISTANCE_EDGES, DISTANCE_LABELS)
    return (bucket_rates(consolidated, label, pos, "distance_bucket_km")
            .orderBy("__pos").drop("__pos"))


def late_rate_by_volume_band(consolidated: DataFrame) -> DataFrame:
    """Rates per volume band under each edge set, as one pass over the rows."""
    arms = []
    for i, (name, (edges, labels)) in enumerate(VOLUME_EDGE_SETS.items()):
        label, pos = bucketize(F.col("product_volume_cm3"), edges, labels)
        arms.append(F.struct(F.lit(name).alias("edge_set"), F.lit(i).alias("set_pos"),
                             label.alias("bucket"), pos.alias("pos")))
    exploded = consolidated.select(F.explode(F.array(*arms)).alias("b"), "is_late")
    return (exploded.where(F.col("b.bucket").isNotNull() & F.col("is_late").isNotNull())
            .groupBy(F.col("b.edge_set").alias("edge_set"), F.col("b.bucket").alias("product_volume_bucket"),
                     F.col("b.set_pos").alias("__set"), F.col("b.pos").alias("__pos"))
            .agg(*rate_columns(with_late=False))
            .orderBy("__set", "__pos").drop("__set", "__pos"))


def late_rate_by_weight_band(consolidated: DataFrame) -> DataFrame:
    label, pos = bucketize(F.col("product_weight_g"), WEIGHT_EDGES, WEIGHT_LABELS)
    return (bucket_rates(consolidated, label, pos, "product_weight_bucket")
            .orderBy("__pos").drop("__pos"))


def late_rate_by_month(consolidated: DataFrame) -> DataFrame:
    month = year_month("order_purchase_timestamp").alias("purchase_month")
    return rate_by(consolidated, [month]).orderBy("purchase_month")


def monthly_state_late_trend(consolidated: DataFrame) -> DataFrame:
    month = year_month("order_purchase_timestamp").alias("purchase_month")
    return rate_by(consolidated, [month, F.col("customer_state")]).orderBy("purchase_month", "customer_state")


def lane_late_rate(consolidated: DataFrame) -> DataFrame:
    return (rate_by(consolidated, ["seller_geo_state", "customer_geo_state"],
                    extra=[F.avg("seller_customer_distance_km").alias("avg_distance_km")])
            .orderBy("seller_geo_state", "customer_geo_state"))


def promise_gap_by_state(consolidated: DataFrame) -> DataFrame:
    purchase, estimate, delivered = ("order_purchase_timestamp", "order_estimated_delivery_date",
                                     "order_delivered_customer_date")
    labelled = consolidated.where(F.col("customer_state").isNotNull() & F.col("is_late").isNotNull())
    return (labelled.groupBy("customer_state").agg(
        F.count(F.col("is_late")).alias("total_orders"),
        F.avg(whole_days(purchase, estimate)).alias("avg_promised_days"),
        F.avg(whole_days(purchase, delivered)).alias("avg_actual_days"),
        F.avg(whole_days(estimate, delivered)).alias("avg_gap_days"),
        (F.count_if(F.col("is_late") == 1) / F.count(F.col("is_late"))).alias("late_rate"))
        .orderBy("customer_state"))


def seller_scorecard(processed: DataFrame) -> DataFrame:
    return (rate_by(processed, ["seller_id"], extra=[
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg("seller_customer_distance_km").alias("avg_distance_km"),
        F.avg("estimated_delivery_days").alias("avg_estimated_delivery_days"),
        F.avg("seller_dispatch_window").alias("avg_dispatch_window")])
        .orderBy("seller_id"))


def late_rate_by_decile(master: DataFrame, value: str, name: str) -> DataFrame:
    """Rates per decile of ``value`` (columns ``<name>_decile, min_<name>, max_<name>``) over labelled rows.

    Edges are exact interpolated quantiles; the smallest decile whose upper edge reaches the value counts.
    """
    rows = master.where(F.col("is_late").isNotNull() & F.col(value).isNotNull()).select(F.col(value).alias("value"), "is_late")
    edges = exact_percentiles(rows, "value", [q / 10 for q in range(1, 10)], prefix="__q")
    edge_list = F.array(*[F.col(f"__q{i}") for i in range(9)])
    decile = (F.size(F.filter(edge_list, lambda e: e < F.col("value"))) + 1).cast("int").alias(f"{name}_decile")
    return (rows.crossJoin(F.broadcast(edges)).select(decile, "value", "is_late")
            .groupBy(f"{name}_decile").agg(F.min("value").alias(f"min_{name}"), F.max("value").alias(f"max_{name}"), *rate_columns())
            .orderBy(f"{name}_decile"))


def carrier_handoff_delay_by_seller(master: DataFrame) -> DataFrame:
    """Days from purchase to carrier hand-off against the shipping limit, and whose delay late orders are."""
    purchase, limit, handoff = "order_purchase_timestamp", "shipping_limit_date", "order_delivered_carrier_date"
    rows = master.where(F.col(handoff).isNotNull())
    past, late = F.coalesce(F.col(handoff) > F.col(limit), F.lit(False)), F.col("is_late") == 1
    return (rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.avg(whole_days(purchase, handoff)).alias("avg_handoff_days"),
        F.avg(whole_days(purchase, limit)).alias("avg_limit_days"), F.avg(whole_days(limit, handoff)).alias("avg_days_past_limit"),
        F.count_if(past).alias("late_handoffs"), (F.count_if(past) / F.count(F.lit(1))).alias("late_handoff_rate"),
        F.count_if(past & late).alias("late_after_late_handoff"), F.count_if(~past & late).alias("late_after_punctual_handoff"))
        .orderBy("seller_id"))


def master_join_exceptions(raw: RawTables) -> DataFrame:
    """One row per reason and id: item rows the master gains (or loses, negative) because of it."""
    per_order = raw.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = raw.orders.select("order_id", "customer_id")
    buyers = raw.customers.select("customer_id")

    def because(reason: str, rows: DataFrame, key: str, effect: Column) -> DataFrame:
        return rows.select(F.lit(reason).alias("reason"), F.col(key).alias("id"), effect.cast("bigint").alias("row_effect"))

    no_order = per_order.join(orders, "order_id", "left_anti")
    no_buyer = orders.join(buyers, "customer_id", "left_anti").join(per_order, "order_id", "left")
    no_items = orders.join(per_order, "order_id", "left_anti")
    versions = (raw.products.select(*PRODUCT_COLUMNS).distinct().groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("v")).where("v > 1"))
    joined = (raw.items.select("order_id", "product_id").join(orders, "order_id").join(buyers, "customer_id")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    return (because("item_without_order", no_order, "order_id", -F.col("n"))
            .unionByName(because("order_without_buyer", no_buyer, "order_id", -F.coalesce("n", F.lit(0))))
            .unionByName(because("order_without_items", no_items, "order_id", F.lit(0)))
            .unionByName(because("conflicting_product", versions.join(joined, "product_id", "left"), "product_id",
                                 (F.col("v") - 1) * F.coalesce("n", F.lit(0)))))
