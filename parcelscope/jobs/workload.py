"""How busy sellers are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.jobs import common
from parcelscope.operators.spans import running_changes
from parcelscope.plans.master import late_flag


def seller_backlog_at_purchase(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """How many orders did a seller still have to dispatch when another one came in?

    One row per seller and order. ``recent_orders`` counts the seller's orders purchased
    in the ``days`` before, ``open_orders`` those of them not handed to the carrier yet. Both use
    only what was known at the purchase, so they can serve as features.
    """
    orders = common.table(spark, data_dir, "shop_orders").select(
        "order_id", "order_purchase_timestamp", F.col("order_delivered_carrier_date").alias("handed"),
        late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).cast("int").alias("is_late"))
    pairs = common.table(spark, data_dir, "order_items").select("seller_id", "order_id").distinct().join(orders, "order_id")

    # An order counts after its purchase, as recent until `days` have passed and as open until it is handed over, if that is sooner.
    bought, past = F.col("order_purchase_timestamp"), F.col("order_purchase_timestamp") + F.expr(f"INTERVAL {int(days)} DAYS")
    opened = (F.col("handed").isNull() | (F.col("handed") > bought)).cast("bigint")
    sooner = F.coalesce(F.col("handed") <= past, F.lit(False))
    change = lambda at, after, recent, waiting: F.struct(at.alias("at"), after.alias("after"), recent.cast("bigint").alias("recent_orders"), waiting.alias("open_orders"))
    changes = pairs.select("seller_id", F.inline(F.array(
        change(bought, F.lit(True), F.lit(1), opened),
        change(past, F.lit(True), F.lit(-1), F.when(sooner, F.lit(0).cast("bigint")).otherwise(-opened)),
        change(F.when(sooner, F.col("handed")).otherwise(past), ~sooner, F.lit(0), F.when(sooner, -opened).otherwise(F.lit(0).cast("bigint"))))))
    counts = running_changes(changes, pairs.select("seller_id", bought.alias("at")), "seller_id", ["recent_orders", "open_orders"])
    return (pairs.withColumn("at", bought).join(counts, ["seller_id", "at"])
            .select("seller_id", "order_id", "order_purchase_timestamp", "recent_orders", "open_orders", "is_late"))


SELLER_BACKLOG_AT_PURCHASE_SQL = """
WITH pairs AS (
  SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS t, o.order_delivered_carrier_date AS handed,
         CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
              WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late
  FROM order_items i JOIN shop_orders o USING (order_id))
SELECT a.seller_id, a.order_id, a.t AS order_purchase_timestamp, count(b.order_id) AS recent_orders,
       count(b.order_id) FILTER (WHERE b.handed IS NULL OR b.handed > a.t) AS open_orders, a.is_late
FROM pairs a LEFT JOIN pairs b ON b.seller_id = a.seller_id AND b.t < a.t AND b.t >= a.t - INTERVAL 30 DAY
GROUP BY ALL"""
