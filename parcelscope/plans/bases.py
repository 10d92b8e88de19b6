"""The consolidated (labelled) and processed (feature-complete) bases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.timeparts import is_weekend, weekday_monday0, whole_days
from parcelscope.operators.cleaning import cap_above, exact_quantile
from parcelscope.operators.quantiles import exact_percentiles
from parcelscope.operators.windows import prior_mean
from parcelscope.session import stored

CONSOLIDATED_COLUMNS = [
    "order_id", "order_item_id", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "shipping_limit_date", "seller_id", "customer_state",
    "product_category_name", "payment_type_main", "seller_geo_city", "seller_geo_state",
    "customer_geo_city", "customer_geo_state", "product_weight_g", "product_volume_cm3",
    "seller_customer_distance_km", "review_score", "is_late", "is_heavy_product", "is_bulky_product",
    "estimated_delivery_dow", "delay_days",
]

PROCESSED_FEATURES = [
    "purchase_month", "purchase_dayofweek", "purchase_hour", "purchase_is_weekend",
    "estimated_delivery_days", "seller_dispatch_window", "km_per_estimated_day", "seller_late_rate",
]
PROCESSED_COLUMNS = CONSOLIDATED_COLUMNS + PROCESSED_FEATURES

# Type of every consolidated column, as declared for downstream consumers.
CONSOLIDATED_TYPES = {
    **{c: "timestamp_ntz" for c in ("order_purchase_timestamp", "order_delivered_customer_date",
                                    "order_estimated_delivery_date", "shipping_limit_date")},
    **{c: "string" for c in ("order_id", "seller_id", "customer_state", "product_category_name",
                             "payment_type_main", "seller_geo_city", "seller_geo_state",
                             "customer_geo_city", "customer_geo_state")},
    **{c: "double" for c in ("product_weight_g", "product_volume_cm3", "seller_customer_distance_km")},
    **{c: "int" for c in ("order_item_id", "review_score", "is_late", "is_heavy_product",
                          "is_bulky_product", "estimated_delivery_dow", "delay_days")},
}

# Order of rows within a seller's history: purchase time, then the row key,
# then every other column, so that rows of one item that differ (an item
# joined to two conflicting product rows, say) are ordered the same way on
# every run. Exact copies remain tied, which does not change the result.
HISTORY_TIE_COLUMNS = ["order_id", "order_item_id"] + [
    c for c in CONSOLIDATED_COLUMNS if c not in ("order_id", "order_item_id", "seller_id", "order_purchase_timestamp")]

DISPATCH_CAP_QUANTILE = 0.99
MAX_KM_PER_DAY = 200.0


def delay_days(estimated: str, delivered: str) -> Column:
    """Whole days late, floored, never below 0; NULL when either date is missing."""
    days = whole_days(estimated, delivered)
    return F.when(days < 0, F.lit(0)).otherwise(days)


def build_consolidated_base(master: DataFrame) -> DataFrame:
    """Labelled rows with the promise weekday and clipped delay days, only the kept columns."""
    return (master.where(F.col("is_late").isNotNull())
            .withColumns({
                "estimated_delivery_dow": weekday_monday0("order_estimated_delivery_date"),
                "delay_days": delay_days("order_estimated_delivery_date", "order_delivered_customer_date"),
            })
            .select(*CONSOLIDATED_COLUMNS))


def with_processed_features(consolidated: DataFrame) -> DataFrame:
    """Calendar, promise, dispatch and speed features before any cap, fill or filter."""
    purchase = "order_purchase_timestamp"
    return consolidated.withColumns({
        "purchase_month": F.month(purchase),
        "purchase_dayofweek": weekday_monday0(purchase),
        "purchase_hour": F.hour(purchase),
        "purchase_is_weekend": is_weekend(purchase),
        "estimated_delivery_days": whole_days(purchase, "order_estimated_delivery_date"),
        "seller_dispatch_window": whole_days(purchase, "shipping_limit_date").cast("double"),
    }).withColumn(
        "km_per_estimated_day",
        F.try_divide(F.col("seller_customer_distance_km"), F.col("estimated_delivery_days").cast("double")))


def build_processed_base(consolidated: DataFrame) -> DataFrame:
    """Add the eight processed features, cap and drop outliers, then add seller history.

    Order matters: the dispatch cap (99th percentile) and the km/day median
    are taken over all consolidated rows, before rows with more than 200
    km/day are dropped; seller history and its fallback use the kept rows.

    The featured rows feed several passes (two global statistics, the seller
    history and the result), so they are stored once, with an id by which the history finds them.
    """
    featured = stored(with_processed_features(consolidated).withColumn("__row", F.monotonically_increasing_id()), "features")
    # Dispatch windows are whole days (few distinct values), so ``percentile``
    # is cheap; km/day is continuous and needs the distributed selection.
    stats = featured.agg(exact_quantile("seller_dispatch_window", DISPATCH_CAP_QUANTILE).alias("__dispatch_cap")) \
        .crossJoin(exact_percentiles(featured, "km_per_estimated_day", [0.5], prefix="__km_median"))
    stats = stats.withColumnRenamed("__km_median0", "__km_median")
    cleaned = (featured.crossJoin(F.broadcast(stats))
               .withColumns({
                   "seller_dispatch_window": cap_above(F.col("seller_dispatch_window"), F.col("__dispatch_cap")),
                   "km_per_estimated_day": F.coalesce(F.col("km_per_estimated_day"), F.col("__km_median")),
               })
               .drop("__dispatch_cap", "__km_median")
               .where(F.col("km_per_estimated_day") <= MAX_KM_PER_DAY))
    global_rate = cleaned.agg(F.avg(F.col("is_late").cast("double")).alias("__global_rate"))
    history = prior_mean(cleaned, key="seller_id", value="is_late", time_col="order_purchase_timestamp",
                         tie_cols=HISTORY_TIE_COLUMNS, out="__prior", row_id="__row")
    return (history.crossJoin(F.broadcast(global_rate))
            .withColumn("seller_late_rate", F.coalesce(F.col("__prior"), F.col("__global_rate")))
            .select(*PROCESSED_COLUMNS))
