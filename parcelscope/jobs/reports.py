"""Late-rate report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from parcelscope.jobs import common
from parcelscope.jobs.bases import BASE_CTES, days_sql
from parcelscope.plans import profiles, reports


def late_rate_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer states have the highest late-delivery rate?"""
    return reports.late_rate_by_customer_state(common.consolidated(spark, data_dir))


def late_rate_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_seller_state(common.consolidated(spark, data_dir))


def late_rate_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_distance_band(common.consolidated(spark, data_dir))


def late_rate_by_volume_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_volume_band(common.consolidated(spark, data_dir))


def late_rate_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_weight_band(common.consolidated(spark, data_dir))


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_category(common.consolidated(spark, data_dir))


def late_rate_by_category_english(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_category_english(common.consolidated(spark, data_dir),
                                                 common.table(spark, data_dir, "category_translation"))


def late_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_payment_type(common.consolidated(spark, data_dir))


def late_rate_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_review_score(common.consolidated(spark, data_dir))


def worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_sellers(common.consolidated(spark, data_dir))


def late_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_month(common.consolidated(spark, data_dir))


def monthly_state_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_state_late_trend(common.consolidated(spark, data_dir))


def lane_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_late_rate(common.consolidated(spark, data_dir))


def promise_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promise_gap_by_state(common.consolidated(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seller_scorecard(common.processed(spark, data_dir))


def late_rate_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_decile(common.master(spark, data_dir), "price", "price")


def late_rate_by_freight_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_by_decile(common.master(spark, data_dir), "freight_value", "freight")


def carrier_handoff_delay_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_handoff_delay_by_seller(common.master(spark, data_dir))


def master_join_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and products that make the master lose or repeat item rows, with the rows each costs or adds."""
    return reports.master_join_exceptions(common.raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each report returns; the bases come
# from the CTE chain of the base jobs.
# ---------------------------------------------------------------------------

def _rate_sql(source: str, keys: str, with_late: bool = True, extra: str = "") -> str:
    late = "count(*) FILTER (WHERE is_late = 1) AS late_orders, " if with_late else ""
    where = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return (f"WITH {BASE_CTES}\n"
            f"SELECT {keys}, count(*) AS total_orders, {late}"
            f"count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate{extra}\n"
            f"FROM {source} WHERE is_late IS NOT NULL AND {where} GROUP BY {keys}")


def _band_sql(value: str, name: str, edges: list, labels: list) -> str:
    cases = []
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = f"{value} >= {lo}" if i == 0 else f"{value} > {lo}"
        if hi != float("inf"):
            cond += f" AND {value} <= {hi}"
        cases.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(cases)} END AS {name}"


LATE_RATE_BY_CUSTOMER_STATE_SQL = _rate_sql("consolidated", "customer_state")
LATE_RATE_BY_SELLER_STATE_SQL = _rate_sql("consolidated", "seller_geo_state")
LATE_RATE_BY_CATEGORY_SQL = _rate_sql("consolidated", "product_category_name", with_late=False)
LATE_RATE_BY_PAYMENT_TYPE_SQL = _rate_sql("consolidated", "payment_type_main", with_late=False)
LATE_RATE_BY_REVIEW_SCORE_SQL = _rate_sql("consolidated", "review_score", with_late=False)
LANE_LATE_RATE_SQL = _rate_sql("consolidated", "seller_geo_state, customer_geo_state",
                               extra=", avg(seller_customer_distance_km) AS avg_distance_km")
LATE_RATE_BY_MONTH_SQL = (f"WITH {BASE_CTES}, m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, "
                          f"is_late FROM consolidated)\n"
                          "SELECT purchase_month, count(*) AS total_orders, count(*) FILTER (WHERE is_late = 1) AS late_orders, "
                          "count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate FROM m GROUP BY purchase_month")
MONTHLY_STATE_LATE_TREND_SQL = (
    f"WITH {BASE_CTES}, m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, "
    "customer_state, is_late FROM consolidated WHERE customer_state IS NOT NULL)\n"
    "SELECT purchase_month, customer_state, count(*) AS total_orders, "
    "count(*) FILTER (WHERE is_late = 1) AS late_orders, count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate "
    "FROM m GROUP BY purchase_month, customer_state")
LATE_RATE_BY_CATEGORY_ENGLISH_SQL = (
    f"WITH {BASE_CTES}, named AS (SELECT coalesce(t.product_category_name_english, c.product_category_name) AS category, "
    "c.is_late FROM consolidated c LEFT JOIN category_translation t ON c.product_category_name = t.product_category_name)\n"
    "SELECT category, count(*) AS total_orders, count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate "
    "FROM named WHERE category IS NOT NULL GROUP BY category")
WORST_SELLERS_SQL = (
    f"WITH {BASE_CTES}, r AS (SELECT seller_id, count(*) AS total_orders, "
    "count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate FROM consolidated WHERE seller_id IS NOT NULL "
    "GROUP BY seller_id HAVING count(*) >= 30)\n"
    "SELECT CAST(row_number() OVER (ORDER BY late_rate DESC, total_orders DESC, seller_id) AS INTEGER) AS rank, "
    "seller_id, total_orders, late_rate FROM r ORDER BY rank LIMIT 20")
LATE_RATE_BY_DISTANCE_BAND_SQL = (
    f"WITH {BASE_CTES}, b AS (SELECT "
    + _band_sql("seller_customer_distance_km", "distance_bucket_km", [0, 50, 200, 500, 1000, 2000, 5000, 10000],
                ["0–50km", "50–200km", "200–500km", "500km–1k", "1k–2k", "2k–5k", "5k+"])
    + ", is_late FROM consolidated)\nSELECT distance_bucket_km, count(*) AS total_orders, "
      "count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate FROM b WHERE distance_bucket_km IS NOT NULL "
      "GROUP BY distance_bucket_km")
LATE_RATE_BY_WEIGHT_BAND_SQL = (
    f"WITH {BASE_CTES}, b AS (SELECT "
    + _band_sql("product_weight_g", "product_weight_bucket", [0, 10000, float("inf")], ["0–10k", "10k+"])
    + ", is_late FROM consolidated)\nSELECT product_weight_bucket, count(*) AS total_orders, "
      "count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate FROM b WHERE product_weight_bucket IS NOT NULL "
      "GROUP BY product_weight_bucket")
_VOLUME_SETS = {
    "six": ([0, 1000, 5000, 10000, 50000, 100000, float("inf")],
            ["0–1k", "1k–5k", "5k–10k", "10k–50k", "50k–100k", "100k+"]),
    "nine": ([0, 500, 1000, 2000, 5000, 10000, 20000, 50000, 100000, float("inf")],
             ["0–500", "500–1k", "1k–2k", "2k–5k", "5k–10k", "10k–20k", "20k–50k", "50k–100k", "100k+"]),
    "two": ([0, 50000, float("inf")], ["0–50k", "50k+"]),
}
LATE_RATE_BY_VOLUME_BAND_SQL = (
    f"WITH {BASE_CTES}, b AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS edge_set, {_band_sql('product_volume_cm3', 'product_volume_bucket', e, l)}, is_late "
        f"FROM consolidated" for name, (e, l) in _VOLUME_SETS.items())
    + ")\nSELECT edge_set, product_volume_bucket, count(*) AS total_orders, "
      "count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate FROM b WHERE product_volume_bucket IS NOT NULL "
      "GROUP BY edge_set, product_volume_bucket")
PROMISE_GAP_BY_STATE_SQL = (
    f"WITH {BASE_CTES}\nSELECT customer_state, count(*) AS total_orders, "
    f"avg({days_sql('order_purchase_timestamp', 'order_estimated_delivery_date')}) AS avg_promised_days, "
    f"avg({days_sql('order_purchase_timestamp', 'order_delivered_customer_date')}) AS avg_actual_days, "
    f"avg({days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')}) AS avg_gap_days, "
    "count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate "
    "FROM consolidated WHERE customer_state IS NOT NULL GROUP BY customer_state")
SELLER_SCORECARD_SQL = _rate_sql(
    "processed", "seller_id",
    extra=", avg(delay_days) AS avg_delay_days, avg(seller_customer_distance_km) AS avg_distance_km, "
          "avg(estimated_delivery_days) AS avg_estimated_delivery_days, "
          "avg(seller_dispatch_window) AS avg_dispatch_window")
LATE_RATE_BY_PRICE_DECILE_SQL = (
    f"WITH {BASE_CTES}, rows_ AS (SELECT price, is_late FROM master WHERE is_late IS NOT NULL AND price IS NOT NULL), "
    "edges AS (SELECT quantile_cont(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) || [max(price)] AS q FROM rows_), "
    "d AS (SELECT CAST(len(list_filter(q, lambda e: e < price)) + 1 AS INTEGER) AS price_decile, price, is_late "
    "FROM rows_ CROSS JOIN edges)\n"
    "SELECT price_decile, min(price) AS min_price, max(price) AS max_price, count(*) AS total_orders, "
    "count(*) FILTER (WHERE is_late = 1) AS late_orders, count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate "
    "FROM d GROUP BY price_decile")


LATE_RATE_BY_FREIGHT_DECILE_SQL = (LATE_RATE_BY_PRICE_DECILE_SQL.replace("price_decile", "freight_decile").replace("SELECT price, is_late", "SELECT freight_value AS price, is_late")
                                   .replace("AND price IS NOT NULL", "AND freight_value IS NOT NULL").replace("min_price", "min_freight").replace("max_price", "max_freight"))

CARRIER_HANDOFF_DELAY_BY_SELLER_SQL = f"""
WITH {BASE_CTES}, h AS (
  SELECT *, order_delivered_carrier_date > shipping_limit_date AS past,
         floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_carrier_date) / 86400e6) AS handoff_days,
         floor(date_diff('microsecond', order_purchase_timestamp, shipping_limit_date) / 86400e6) AS limit_days,
         floor(date_diff('microsecond', shipping_limit_date, order_delivered_carrier_date) / 86400e6) AS past_days
  FROM master WHERE order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*) AS total_orders, avg(handoff_days) AS avg_handoff_days, avg(limit_days) AS avg_limit_days,
       avg(past_days) AS avg_days_past_limit, count(*) FILTER (WHERE past) AS late_handoffs,
       count(*) FILTER (WHERE past) / count(*) AS late_handoff_rate,
       count(*) FILTER (WHERE past AND is_late = 1) AS late_after_late_handoff,
       count(*) FILTER (WHERE NOT past AND is_late = 1) AS late_after_punctual_handoff
FROM h GROUP BY seller_id"""


def exploration_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration of the consolidated base in one table: ``report, item, measure, value``.

    Profiles, null counts and distributions of the columns, then every
    late-rate report. The base is stored once; each part is an aggregation over it."""
    base = common.materialized(common.consolidated(spark, data_dir))
    translation = common.table(spark, data_dir, "category_translation")
    parts = {
        "describe": (profiles.column_describe(base), ["column_name"]),
        "nulls": (profiles.null_profile(base), ["column_name"]),
        "distance_histogram": (profiles.distance_histogram(base), ["bin"]),
        "box_stats": (profiles.box_stats_by_label(base), ["feature", "is_late"]),
        "customer_state": (reports.late_rate_by_customer_state(base), ["customer_state"]),
        "seller_state": (reports.late_rate_by_seller_state(base), ["seller_geo_state"]),
        "category": (reports.late_rate_by_category(base), ["product_category_name"]),
        "category_english": (reports.late_rate_by_category_english(base, translation), ["category"]),
        "payment_type": (reports.late_rate_by_payment_type(base), ["payment_type_main"]),
        "review_score": (reports.late_rate_by_review_score(base), ["review_score"]),
        "worst_sellers": (reports.worst_sellers(base), ["seller_id"]),
        "distance_band": (reports.late_rate_by_distance_band(base), ["distance_bucket_km"]),
        "weight_band": (reports.late_rate_by_weight_band(base), ["product_weight_bucket"]),
        "volume_band": (reports.late_rate_by_volume_band(base), ["edge_set", "product_volume_bucket"]),
        "purchase_month": (reports.late_rate_by_month(base), ["purchase_month"]),
        "lane": (reports.lane_late_rate(base), ["seller_geo_state", "customer_geo_state"]),
    }
    out = None
    for name, (df, keys) in parts.items():
        item = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys])
        numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        part = df.select(F.lit(name).alias("report"), item.alias("item"), F.inline(measures))
        out = part if out is None else out.unionByName(part)
    return out


def seller_history_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free seller history: per processed row, the late rate of the same seller's
    items delivered strictly before this row's purchase time (NULL when none).

    The processed base's seller history counts every earlier purchase, including
    orders not yet delivered at purchase time; this variant only uses outcomes
    that were known when the order was placed."""
    from parcelscope.operators.windows import prior_event_mean
    processed = common.processed(spark, data_dir)
    events = processed.select("seller_id", "order_delivered_customer_date", "is_late")
    rows = processed.select("order_id", "order_item_id", "seller_id", "order_purchase_timestamp")
    return prior_event_mean(rows, events, "seller_id", "order_purchase_timestamp", "order_delivered_customer_date",
                            "is_late", "seller_late_rate_delivered").select(
        "order_id", "order_item_id", "seller_id", "order_purchase_timestamp",
        F.col("seller_late_rate_delivered").cast("double"))


SELLER_HISTORY_BEFORE_PURCHASE_SQL = f"""WITH {BASE_CTES}
SELECT p.order_id, p.order_item_id, p.seller_id, p.order_purchase_timestamp,
       (SELECT avg(e.is_late) FROM processed e
        WHERE e.seller_id = p.seller_id AND e.order_delivered_customer_date < p.order_purchase_timestamp)
         AS seller_late_rate_delivered
FROM processed p"""
