"""Exploration profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import common
from parcelscope.jobs.bases import BASE_CTES, days_sql
from parcelscope.plans.bases import CONSOLIDATED_COLUMNS, CONSOLIDATED_TYPES
from parcelscope.plans.master import MASTER_COLUMNS
from parcelscope.plans import profiles


def weight_volume_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weight_volume_stats_by_label(common.consolidated(spark, data_dir))


def delivery_deltas_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.delivery_deltas_by_label(common.consolidated(spark, data_dir))


def label_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.label_flag_summary(common.master(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.class_distribution(common.master(spark, data_dir))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.categorical_cardinality(common.processed(spark, data_dir))


def state_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.state_agreement(common.consolidated(spark, data_dir))


def base_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.base_table_info(common.consolidated(spark, data_dir))


def column_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_describe(common.processed(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile(common.master(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.distance_histogram(common.consolidated(spark, data_dir))


def distance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.distance_density(common.consolidated(spark, data_dir))


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.box_stats_by_label(common.consolidated(spark, data_dir))


def seller_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.seller_rate_histogram(common.consolidated(spark, data_dir))


def score_histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.score_histogram_by_label(common.processed(spark, data_dir))


def processed_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.processed_outlier_audit(common.consolidated(spark, data_dir))


def comment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.comment_profile(common.master(spark, data_dir))


def approx_buyer_cardinality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_buyer_cardinality_by_state(common.table(spark, data_dir, "buyers"))


def approx_distance_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distance_quantiles_by_state(common.consolidated(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the profiles whose result SQL states exactly.
# ---------------------------------------------------------------------------



def _stats_sql(source: str, group: str, label_col: str, features: list[tuple[str, str]]) -> str:
    arms = " UNION ALL ".join(
        f"SELECT {group}, '{name}' AS {label_col}, CAST({expr} AS DOUBLE) AS v FROM {source}" for name, expr in features)
    return (f"WITH {BASE_CTES}, long AS ({arms})\n"
            f"SELECT {group}, {label_col}, count(v) AS count, avg(v) AS mean, quantile_cont(v, 0.5) AS median, "
            f"stddev_samp(v) AS std, min(v) AS min, max(v) AS max FROM long WHERE v IS NOT NULL "
            f"GROUP BY {group}, {label_col}")


WEIGHT_VOLUME_STATS_BY_LABEL_SQL = _stats_sql(
    "consolidated", "is_late", "feature",
    [("product_weight_g", "product_weight_g"), ("product_volume_cm3", "product_volume_cm3")])

DELIVERY_DELTAS_BY_LABEL_SQL = _stats_sql(
    "consolidated", "is_late", "measure",
    [("actual_delivery_days", days_sql("order_purchase_timestamp", "order_delivered_customer_date")),
     ("delay_vs_estimated_days", days_sql("order_estimated_delivery_date", "order_delivered_customer_date"))])

LABEL_FLAG_SUMMARY_SQL = f"""WITH {BASE_CTES}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE is_heavy_product = 1) AS heavy_rows,
       count(*) FILTER (WHERE is_heavy_product = 1) / count(*) AS heavy_share,
       count(*) FILTER (WHERE is_bulky_product = 1) AS bulky_rows,
       count(*) FILTER (WHERE is_bulky_product = 1) / count(*) AS bulky_share,
       count(*) FILTER (WHERE is_late = 1) AS late_rows,
       count(*) FILTER (WHERE is_late = 0) AS on_time_rows,
       count(*) FILTER (WHERE is_late IS NULL) AS unlabelled_rows
FROM master"""

CLASS_DISTRIBUTION_SQL = f"""WITH {BASE_CTES}, c AS (SELECT is_late, count(*) AS rows FROM master GROUP BY is_late)
SELECT is_late, rows, rows / (SELECT sum(rows) FROM c) AS share,
       CASE WHEN is_late IS NOT NULL THEN rows / (SELECT sum(rows) FROM c WHERE is_late IS NOT NULL) END AS labelled_share,
       round_even(rows / (SELECT sum(rows) FROM c), 3) AS share_3
FROM c"""

CATEGORICAL_CARDINALITY_SQL = f"""WITH {BASE_CTES}
SELECT 'customer_state' AS column_name, count(DISTINCT customer_state) AS distinct_values FROM processed
UNION ALL SELECT 'product_category_name', count(DISTINCT product_category_name) FROM processed
UNION ALL SELECT 'payment_type_main', count(DISTINCT payment_type_main) FROM processed"""

STATE_AGREEMENT_SQL = f"""WITH {BASE_CTES}
SELECT count(*) AS rows, count(*) FILTER (WHERE customer_state = customer_geo_state) AS agreeing_rows,
       count(*) FILTER (WHERE customer_state = customer_geo_state) / count(*) AS agreement_share
FROM consolidated"""

PROCESSED_OUTLIER_AUDIT_SQL = f"""WITH {BASE_CTES}
SELECT 'dispatch_window_over_30' AS check_name, count(*) FILTER (WHERE raw_dispatch_window > 30) AS rows,
       avg(raw_dispatch_window) FILTER (WHERE raw_dispatch_window > 30) AS mean,
       min(raw_dispatch_window) FILTER (WHERE raw_dispatch_window > 30) AS min,
       max(raw_dispatch_window) FILTER (WHERE raw_dispatch_window > 30) AS max FROM featured
UNION ALL
SELECT 'km_per_day_over_200', count(*) FILTER (WHERE raw_km_per_day > 200),
       avg(raw_km_per_day) FILTER (WHERE raw_km_per_day > 200),
       min(raw_km_per_day) FILTER (WHERE raw_km_per_day > 200),
       max(raw_km_per_day) FILTER (WHERE raw_km_per_day > 200) FROM featured
UNION ALL
SELECT 'zero_day_promise', count(*) FILTER (WHERE estimated_delivery_days = 0),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM featured"""

COMMENT_PROFILE_SQL = f"""WITH {BASE_CTES}
SELECT count(*) AS rows,
       avg(CASE WHEN review_comment_message IS NULL THEN 1.0 ELSE 0.0 END) AS missing_share,
       quantile_cont(length(review_comment_message), 0.5) AS median_length,
       CAST(max(length(review_comment_message)) AS BIGINT) AS max_length,
       avg(is_late) FILTER (WHERE is_late IS NOT NULL AND review_comment_message IS NOT NULL) AS late_rate_with_comment,
       avg(is_late) FILTER (WHERE is_late IS NOT NULL AND review_comment_message IS NULL) AS late_rate_without_comment
FROM master"""


def _histogram_sql(values: str, bins: int, count_name: str) -> str:
    return f"""WITH {BASE_CTES}, vals AS ({values}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals),
w AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM r),
b AS (SELECT CAST(least(greatest(
        CASE WHEN lo + (floor((x - lo) / w) + 1) * w <= x THEN floor((x - lo) / w) + 1
             WHEN lo + floor((x - lo) / w) * w > x THEN floor((x - lo) / w) - 1
             ELSE floor((x - lo) / w) END, 0), {bins - 1}) AS INTEGER) AS bin FROM vals CROSS JOIN w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT g.bin, w.lo + g.bin * w.w AS bin_start, w.lo + (g.bin + 1) * w.w AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name}
FROM grid g CROSS JOIN w LEFT JOIN c ON g.bin = c.bin WHERE w.lo IS NOT NULL"""


DISTANCE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT seller_customer_distance_km AS x FROM consolidated WHERE seller_customer_distance_km IS NOT NULL",
    100, "rows")
SELLER_RATE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg(is_late) AS x FROM consolidated WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 30",
    30, "sellers")

BOX_STATS_BY_LABEL_SQL = f"""WITH {BASE_CTES},
long AS (SELECT is_late, 'seller_customer_distance_km' AS feature, seller_customer_distance_km AS v FROM consolidated
         UNION ALL SELECT is_late, 'product_weight_g', product_weight_g FROM consolidated
         UNION ALL SELECT is_late, 'product_volume_cm3', product_volume_cm3 FROM consolidated),
q AS (SELECT is_late, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY is_late, feature),
wk AS (SELECT q.*, min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
              max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
       FROM q JOIN long l ON l.is_late = q.is_late AND l.feature = q.feature AND l.v IS NOT NULL
       GROUP BY ALL)
SELECT wk.is_late, wk.feature, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE l.v < whisker_low OR l.v > whisker_high) AS outliers
FROM wk JOIN long l ON l.is_late = wk.is_late AND l.feature = wk.feature AND l.v IS NOT NULL
GROUP BY ALL"""

NULL_PROFILE_SQL = f"WITH {BASE_CTES}, counts AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows, count(*) AS all_rows FROM master"
    for c in MASTER_COLUMNS) + """)
SELECT column_name, null_rows, null_rows / all_rows AS null_share FROM counts WHERE null_rows > 0"""

BASE_TABLE_INFO_SQL = f"WITH {BASE_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{CONSOLIDATED_TYPES[c]}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM consolidated"
    for i, c in enumerate(CONSOLIDATED_COLUMNS))
