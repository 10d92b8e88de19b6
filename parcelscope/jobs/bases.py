"""Jobs that build and audit the bases and their reduced inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from parcelscope.functions.geodesic import with_geodesic_km
from parcelscope.jobs import common
from parcelscope.operators import relational
from parcelscope.plans import master as master_plan
from parcelscope.plans.bases import HISTORY_TIE_COLUMNS
from parcelscope.sources.sinks import write_parquet

log = logging.getLogger(__name__)


def dominant_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main payment type per order: most rows, ties to the type loaded first."""
    return relational.dominant_payment(common.table(spark, data_dir, "order_payments"))


def zip_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean point and first known city and state per zip prefix."""
    return relational.zip_centroid(common.table(spark, data_dir, "geolocation"))


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-loaded review of each order."""
    return relational.latest_review_per_order(common.table(spark, data_dir, "order_reviews"))


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ellipsoidal distance for every (seller zip, customer zip) pair that items connect.

    Pairs are de-duplicated first (partial aggregation before the shuffle),
    then both centroids are attached from the bounded centroid table.
    """
    raw = common.raw(spark, data_dir)
    pairs = (raw.items.select("order_id", "seller_id")
             .join(raw.orders.select("order_id", "customer_id"), on="order_id", how="inner")
             .join(raw.customers.select("customer_id", "customer_zip_code_prefix"), on="customer_id", how="inner")
             .join(raw.sellers.select("seller_id", "seller_zip_code_prefix"), on="seller_id", how="inner")
             .select("seller_zip_code_prefix", "customer_zip_code_prefix").distinct())
    centroids = relational.zip_centroid(raw.geolocation)
    located = (pairs.join(master_plan.geo_lookup(centroids, "seller"), on="seller_zip_code_prefix", how="left")
               .join(master_plan.geo_lookup(centroids, "customer"), on="customer_zip_code_prefix", how="left"))
    located = with_geodesic_km(located, "seller_geo_lat", "seller_geo_lng", "customer_geo_lat",
                               "customer_geo_lng", out="distance_km")
    return located.select("seller_zip_code_prefix", "customer_zip_code_prefix", "distance_km")


def master_base_build(spark: SparkSession, data_dir: str, audit: bool = True) -> DataFrame:
    """One row per order item with review, payment, product, location, distance and labels.

    With ``audit`` the row counts of every source and join step are computed
    (one pass, see :func:`parcelscope.plans.master.row_audit`) and logged, so
    fan-out from conflicting dimension rows and loss from unmatched keys are
    visible with every build. Missing expected columns are logged as warnings.
    """
    if audit:
        counts = master_plan.row_audit(common.raw(spark, data_dir)).collect()
        log.info("master build row counts: %s", ", ".join(f"{r.stage}={r.rows}" for r in counts))
    return common.master(spark, data_dir)


def raw_source_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw source and after each join step of the master build."""
    return master_plan.row_audit(common.raw(spark, data_dir))


def expected_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column later jobs need is present in the master output (warns only)."""
    return relational.require_columns(common.master(spark, data_dir), master_plan.EXPECTED_COLUMNS)


def consolidated_base_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled modelling base, written as Parquet (replacing any earlier copy) and read back."""
    path = write_parquet(common.consolidated(spark, data_dir), common.output_path(spark, "consolidated_base", output_dir))
    return spark.read.parquet(path)


def processed_base_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Feature-complete base with outliers capped or dropped, written as Parquet and read back."""
    path = write_parquet(common.processed(spark, data_dir), common.output_path(spark, "processed_base", output_dir))
    return spark.read.parquet(path)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the base jobs return, over the raw
# tables registered as views under their own names. Used by the tests.
# ---------------------------------------------------------------------------

# Whole days from a to b, floored.
DAYS_SQL_TEMPLATE = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS INTEGER)"


def days_sql(a: str, b: str) -> str:
    return DAYS_SQL_TEMPLATE.format(a=a, b=b)


DOMINANT_PAYMENT_SQL = """
SELECT order_id, payment_type AS payment_type_main FROM (
  SELECT order_id, payment_type,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY payment_type IS NULL, n DESC, first_seq) AS rn
  FROM (SELECT order_id, payment_type, count(*) AS n, min(seq) AS first_seq
        FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id, payment_type))
WHERE rn = 1
"""

ZIP_CENTROID_SQL = """
SELECT geolocation_zip_code_prefix,
       avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng,
       arg_min(geolocation_city, seq) FILTER (WHERE geolocation_city IS NOT NULL) AS geolocation_city,
       arg_min(geolocation_state, seq) FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

LATEST_REVIEW_PER_ORDER_SQL = """
SELECT order_id, review_id, review_score, review_comment_message, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
  FROM order_reviews WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

# Vincenty's inverse formula on WGS-84 as a recursive query over distinct
# coordinate quadruples; ``vin_km`` holds one distance per quadruple.
_F = "(CAST(1 AS DOUBLE) / CAST(298.257223563 AS DOUBLE))"
_B = "(CAST(6378137.0 AS DOUBLE) * (1 - CAST(1 AS DOUBLE) / CAST(298.257223563 AS DOUBLE)))"
VINCENTY_CTES = f"""
vin(lat1, lng1, lat2, lng2, big_l, su1, cu1, su2, cu2, lam, step, it) AS (
  SELECT lat1, lng1, lat2, lng2, big_l, sin(u1), cos(u1), sin(u2), cos(u2), big_l, CAST(1.0 AS DOUBLE), 0
  FROM (SELECT *, radians(lng2) - radians(lng1) AS big_l,
               atan((1 - {_F}) * tan(radians(lat1))) AS u1,
               atan((1 - {_F}) * tan(radians(lat2))) AS u2
        FROM vin_in)
  UNION ALL
  SELECT lat1, lng1, lat2, lng2, big_l, su1, cu1, su2, cu2, nxt, abs(nxt - lam), it + 1 FROM (
    SELECT *, big_l + (1 - c) * {_F} * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm))) AS nxt FROM (
      SELECT *, {_F} / 16 * c2a * (4 + {_F} * (4 - 3 * c2a)) AS c,
             CASE WHEN c2a <> 0 THEN cs - 2 * su1 * su2 / c2a ELSE 0 END AS c2sm FROM (
        SELECT *, 1 - sa * sa AS c2a FROM (
          SELECT *, CASE WHEN ss > 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa,
                 atan2(ss, cs) AS sigma FROM (
            SELECT *, sqrt((cu2 * sin(lam)) * (cu2 * sin(lam)) + (cu1 * su2 - su1 * cu2 * cos(lam)) * (cu1 * su2 - su1 * cu2 * cos(lam))) AS ss,
                   su1 * su2 + cu1 * cu2 * cos(lam) AS cs
            FROM vin WHERE step >= 1e-12 AND it < 200)))))
),
vin_last AS (
  -- The converged step's own row carries the update size; the sigma terms are
  -- those of the longitude it was computed from (the row before it).
  SELECT cur.lat1, cur.lng1, cur.lat2, cur.lng2, cur.big_l, cur.su1, cur.cu1, cur.su2, cur.cu2,
         prev.lam, cur.step
  FROM (SELECT *, row_number() OVER (PARTITION BY lat1, lng1, lat2, lng2 ORDER BY it DESC) AS rn FROM vin) cur
  JOIN vin prev ON cur.lat1 = prev.lat1 AND cur.lng1 = prev.lng1 AND cur.lat2 = prev.lat2
   AND cur.lng2 = prev.lng2 AND prev.it = cur.it - 1
  WHERE cur.rn = 1
),
vin_terms AS (
  SELECT *, sqrt((cu2 * sin(lam)) * (cu2 * sin(lam)) + (cu1 * su2 - su1 * cu2 * cos(lam)) * (cu1 * su2 - su1 * cu2 * cos(lam))) AS ss,
         su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM vin_last
),
vin_terms2 AS (
  SELECT *, atan2(ss, cs) AS sigma,
         1 - pow(CASE WHEN ss > 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END, 2) AS c2a FROM vin_terms
),
vin_terms3 AS (
  SELECT *, CASE WHEN c2a <> 0 THEN cs - 2 * su1 * su2 / c2a ELSE 0 END AS c2sm,
         c2a * (pow(CAST(6378137.0 AS DOUBLE), 2) - pow({_B}, 2)) / pow({_B}, 2) AS u_sq FROM vin_terms2
),
vin_terms4 AS (
  SELECT *, 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq))) AS big_a,
         u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq))) AS big_b FROM vin_terms3
),
vin_km AS (
  SELECT lat1, lng1, lat2, lng2,
    CASE WHEN ss = 0 THEN 0.0
         WHEN step < 1e-12 THEN {_B} * big_a * (sigma - big_b * ss * (c2sm + big_b / 4 * (
              cs * (-1 + 2 * c2sm * c2sm) - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))) / 1000.0
         ELSE 2 * CAST(6371008.7714 AS DOUBLE) / 1000.0 * asin(least(1.0, sqrt(
              pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
              + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(big_l / 2), 2))))
    END AS km
  FROM vin_terms4
)"""

_CENTROID_CTE = f"centroid AS ({ZIP_CENTROID_SQL})"

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH RECURSIVE {_CENTROID_CTE},
pairs AS (
  SELECT DISTINCT s.seller_zip_code_prefix, b.customer_zip_code_prefix
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  JOIN sellers s ON i.seller_id = s.seller_id),
located AS (
  SELECT p.*, sg.geolocation_lat AS lat1, sg.geolocation_lng AS lng1,
         cg.geolocation_lat AS lat2, cg.geolocation_lng AS lng2
  FROM pairs p
  LEFT JOIN centroid sg ON p.seller_zip_code_prefix = sg.geolocation_zip_code_prefix
  LEFT JOIN centroid cg ON p.customer_zip_code_prefix = cg.geolocation_zip_code_prefix),
vin_in AS (
  SELECT DISTINCT lat1, lng1, lat2, lng2 FROM located
  WHERE lat1 IS NOT NULL AND lng1 IS NOT NULL AND lat2 IS NOT NULL AND lng2 IS NOT NULL
    AND abs(lat1) <= 90 AND abs(lat2) <= 90),
{VINCENTY_CTES}
SELECT l.seller_zip_code_prefix, l.customer_zip_code_prefix, v.km AS distance_km
FROM located l LEFT JOIN vin_km v
  ON l.lat1 = v.lat1 AND l.lng1 = v.lng1 AND l.lat2 = v.lat2 AND l.lng2 = v.lng2
"""

# The master, consolidated and processed bases as a chain of CTEs (without
# the leading WITH); the report SQL selects from ``master``,
# ``consolidated`` or ``processed``.
BASE_CTES = f"""RECURSIVE {_CENTROID_CTE},
payment_main AS ({DOMINANT_PAYMENT_SQL}),
review_last AS ({LATEST_REVIEW_PER_ORDER_SQL}),
seller_dim AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers),
product_dim AS (SELECT DISTINCT product_id, product_category_name, product_weight_g,
                       product_length_cm, product_height_cm, product_width_cm FROM products),
joined AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         b.customer_unique_id, b.customer_city, b.customer_state,
         r.review_comment_message, r.review_score,
         p.product_category_name, p.product_weight_g, pm.payment_type_main,
         sg.geolocation_city AS seller_geo_city, sg.geolocation_state AS seller_geo_state,
         cg.geolocation_city AS customer_geo_city, cg.geolocation_state AS customer_geo_state,
         sg.geolocation_lat AS lat1, sg.geolocation_lng AS lng1,
         cg.geolocation_lat AS lat2, cg.geolocation_lng AS lng2,
         p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
  FROM shop_orders o
  JOIN order_items i ON o.order_id = i.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN review_last r ON o.order_id = r.order_id
  LEFT JOIN seller_dim s ON i.seller_id = s.seller_id
  LEFT JOIN product_dim p ON i.product_id = p.product_id
  LEFT JOIN payment_main pm ON o.order_id = pm.order_id
  LEFT JOIN centroid sg ON s.seller_zip_code_prefix = sg.geolocation_zip_code_prefix
  LEFT JOIN centroid cg ON b.customer_zip_code_prefix = cg.geolocation_zip_code_prefix),
vin_in AS (
  SELECT DISTINCT lat1, lng1, lat2, lng2 FROM joined
  WHERE lat1 IS NOT NULL AND lng1 IS NOT NULL AND lat2 IS NOT NULL AND lng2 IS NOT NULL
    AND abs(lat1) <= 90 AND abs(lat2) <= 90),
{VINCENTY_CTES},
master AS (
  SELECT j.order_id, j.customer_id, j.order_status, j.order_purchase_timestamp, j.order_approved_at,
         j.order_delivered_carrier_date, j.order_delivered_customer_date, j.order_estimated_delivery_date,
         j.order_item_id, j.product_id, j.seller_id, j.shipping_limit_date, j.price, j.freight_value,
         j.customer_unique_id, j.customer_city, j.customer_state, j.review_comment_message, j.review_score,
         j.product_category_name, j.product_weight_g, j.payment_type_main, j.seller_geo_city,
         j.seller_geo_state, j.customer_geo_city, j.customer_geo_state,
         v.km AS seller_customer_distance_km,
         CAST(CASE WHEN j.order_delivered_customer_date IS NULL THEN NULL
                   WHEN j.order_delivered_customer_date > j.order_estimated_delivery_date THEN 1
                   ELSE 0 END AS INTEGER) AS is_late,
         j.product_volume_cm3,
         CAST(CASE WHEN j.product_weight_g > 10000 AND NOT isnan(j.product_weight_g) THEN 1 ELSE 0 END AS INTEGER)
           AS is_heavy_product,
         CAST(CASE WHEN j.product_volume_cm3 > 50000 AND NOT isnan(j.product_volume_cm3) THEN 1 ELSE 0 END AS INTEGER)
           AS is_bulky_product
  FROM joined j LEFT JOIN vin_km v
    ON j.lat1 = v.lat1 AND j.lng1 = v.lng1 AND j.lat2 = v.lat2 AND j.lng2 = v.lng2),
consolidated AS (
  SELECT order_id, order_item_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date, shipping_limit_date, seller_id, customer_state,
         product_category_name, payment_type_main, seller_geo_city, seller_geo_state,
         customer_geo_city, customer_geo_state, product_weight_g, product_volume_cm3,
         seller_customer_distance_km, review_score, is_late, is_heavy_product, is_bulky_product,
         CAST(isodow(order_estimated_delivery_date) - 1 AS INTEGER) AS estimated_delivery_dow,
         CASE WHEN {days_sql("order_estimated_delivery_date", "order_delivered_customer_date")} < 0 THEN 0
              ELSE {days_sql("order_estimated_delivery_date", "order_delivered_customer_date")} END AS delay_days
  FROM master WHERE is_late IS NOT NULL),
featured AS (
  SELECT *,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
         CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek,
         CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
         CAST(CASE WHEN isodow(order_purchase_timestamp) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS purchase_is_weekend,
         {days_sql("order_purchase_timestamp", "order_estimated_delivery_date")} AS estimated_delivery_days,
         CAST({days_sql("order_purchase_timestamp", "shipping_limit_date")} AS DOUBLE) AS raw_dispatch_window,
         seller_customer_distance_km
           / CAST(nullif({days_sql("order_purchase_timestamp", "order_estimated_delivery_date")}, 0) AS DOUBLE)
           AS raw_km_per_day
  FROM consolidated),
feature_stats AS (
  SELECT quantile_cont(raw_dispatch_window, 0.99) AS cap, quantile_cont(raw_km_per_day, 0.5) AS med FROM featured),
cleaned AS (
  SELECT f.*,
         CASE WHEN raw_dispatch_window > s.cap THEN s.cap ELSE raw_dispatch_window END AS seller_dispatch_window,
         coalesce(raw_km_per_day, s.med) AS km_per_estimated_day
  FROM featured f CROSS JOIN feature_stats s
  WHERE coalesce(raw_km_per_day, s.med) <= 200),
processed AS (
  SELECT order_id, order_item_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date, shipping_limit_date, seller_id, customer_state,
         product_category_name, payment_type_main, seller_geo_city, seller_geo_state,
         customer_geo_city, customer_geo_state, product_weight_g, product_volume_cm3,
         seller_customer_distance_km, review_score, is_late, is_heavy_product, is_bulky_product,
         estimated_delivery_dow, delay_days, purchase_month, purchase_dayofweek, purchase_hour,
         purchase_is_weekend, estimated_delivery_days, seller_dispatch_window, km_per_estimated_day,
         coalesce(avg(is_late) OVER (PARTITION BY seller_id
                                     ORDER BY order_purchase_timestamp, {", ".join(c + " NULLS FIRST" for c in HISTORY_TIE_COLUMNS)}
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  (SELECT avg(is_late) FROM cleaned)) AS seller_late_rate
  FROM cleaned)"""

MASTER_BASE_SQL = f"WITH {BASE_CTES}\nSELECT * FROM master"
CONSOLIDATED_BASE_SQL = f"WITH {BASE_CTES}\nSELECT * FROM consolidated"
PROCESSED_BASE_SQL = f"WITH {BASE_CTES}\nSELECT * FROM processed"

RAW_SOURCE_ROW_AUDIT_SQL = f"""
WITH {BASE_CTES},
stage_items AS (SELECT o.*, i.order_item_id, i.product_id, i.seller_id FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id),
stage_customers AS (SELECT s.*, b.customer_zip_code_prefix FROM stage_items s JOIN buyers b ON s.customer_id = b.customer_id),
stage_reviews AS (SELECT s.* FROM stage_customers s LEFT JOIN review_last r ON s.order_id = r.order_id),
stage_sellers AS (SELECT s.*, d.seller_zip_code_prefix FROM stage_reviews s LEFT JOIN seller_dim d ON s.seller_id = d.seller_id),
stage_products AS (SELECT s.* FROM stage_sellers s LEFT JOIN product_dim p ON s.product_id = p.product_id),
stage_payments AS (SELECT s.* FROM stage_products s LEFT JOIN payment_main p ON s.order_id = p.order_id),
stage_seller_geo AS (SELECT s.* FROM stage_payments s LEFT JOIN centroid g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix),
stage_customer_geo AS (SELECT s.* FROM stage_seller_geo s LEFT JOIN centroid g ON s.customer_zip_code_prefix = g.geolocation_zip_code_prefix)
SELECT 'orders' AS stage, count(*) AS rows FROM shop_orders
UNION ALL SELECT 'items', count(*) FROM order_items
UNION ALL SELECT 'reviews', count(*) FROM order_reviews
UNION ALL SELECT 'customers', count(*) FROM buyers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'payments', count(*) FROM order_payments
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'after_items', count(*) FROM stage_items
UNION ALL SELECT 'after_customers', count(*) FROM stage_customers
UNION ALL SELECT 'after_reviews', count(*) FROM stage_reviews
UNION ALL SELECT 'after_sellers', count(*) FROM stage_sellers
UNION ALL SELECT 'after_products', count(*) FROM stage_products
UNION ALL SELECT 'after_payments', count(*) FROM stage_payments
UNION ALL SELECT 'after_seller_geo', count(*) FROM stage_seller_geo
UNION ALL SELECT 'after_customer_geo', count(*) FROM stage_customer_geo
UNION ALL SELECT 'labelled', count(*) FROM master WHERE is_late IS NOT NULL
UNION ALL SELECT 'unlabelled', count(*) FROM master WHERE is_late IS NULL
"""
