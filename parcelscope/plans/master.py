"""The master base: one row per order item with everything the analyses need.

Join plan. The order-level attachments (buyer, latest review, main payment)
are joined while the table is still at order grain, so the item table is
shuffled once, on ``order_id``. A hot order is split by adaptive skew-join
handling. Seller and product attributes and zip centroids come from
de-duplicated dimension rows; adaptive execution broadcasts them when their
runtime size is below the broadcast threshold and falls back to a shuffled
join otherwise. Distance is computed per row, in Arrow batches, which is
cheaper than shuffling item rows to de-duplicate zip pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.geodesic import with_geodesic_km
from parcelscope.operators.relational import (
    distinct_rows, dominant_payment, latest_review_per_order, require_columns, zip_centroid)
from parcelscope.sources.readers import RawTables

# Columns of the master base, in output order.
MASTER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "customer_unique_id", "customer_city", "customer_state", "review_comment_message", "review_score",
    "product_category_name", "product_weight_g", "payment_type_main", "seller_geo_city",
    "seller_geo_state", "customer_geo_city", "customer_geo_state", "seller_customer_distance_km",
    "is_late", "product_volume_cm3", "is_heavy_product", "is_bulky_product",
]

# Columns the later jobs rely on; their absence is reported, not fatal.
EXPECTED_COLUMNS = [
    "product_category_name", "product_weight_g", "product_volume_cm3", "is_heavy_product",
    "is_bulky_product", "payment_type_main", "seller_customer_distance_km", "seller_geo_city",
    "seller_geo_state", "customer_geo_city", "customer_geo_state",
]

HEAVY_GRAMS = 10_000
BULKY_CM3 = 50_000

SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix"]
PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_weight_g",
                   "product_length_cm", "product_height_cm", "product_width_cm"]


def late_flag(delivered: Column, estimated: Column) -> Column:
    """1 if delivered after the estimate, 0 if not or if the estimate is missing, NULL if undelivered."""
    return F.when(delivered.isNotNull(), F.coalesce(delivered > estimated, F.lit(False)).cast("int"))


def above_flag(value: Column, threshold: float) -> Column:
    """1 when ``value`` exceeds ``threshold``; NULL and NaN give 0."""
    return F.when(value.isNotNull() & ~F.isnan(value) & (value > F.lit(threshold)), 1).otherwise(0)


def product_volume(length: Column, height: Column, width: Column) -> Column:
    return length * height * width


def geo_lookup(centroids: DataFrame, role: str) -> DataFrame:
    """Zip centroids renamed for one role (``seller`` or ``customer``)."""
    return centroids.select(
        F.col("geolocation_zip_code_prefix").alias(f"{role}_zip_code_prefix"),
        F.col("geolocation_lat").alias(f"{role}_geo_lat"),
        F.col("geolocation_lng").alias(f"{role}_geo_lng"),
        F.col("geolocation_city").alias(f"{role}_geo_city"),
        F.col("geolocation_state").alias(f"{role}_geo_state"),
    )


@dataclass(frozen=True)
class MasterInputs:
    """The reduced inputs of the master join, each built once."""

    orders: DataFrame
    items: DataFrame
    buyers: DataFrame
    reviews: DataFrame
    payments: DataFrame
    sellers: DataFrame
    products: DataFrame
    centroids: DataFrame


def master_inputs(raw: RawTables) -> MasterInputs:
    buyers = raw.customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                  "customer_city", "customer_state")
    reviews = latest_review_per_order(raw.reviews).select("order_id", "review_comment_message", "review_score")
    return MasterInputs(
        orders=raw.orders, items=raw.items, buyers=buyers, reviews=reviews,
        payments=dominant_payment(raw.payments),
        sellers=distinct_rows(raw.sellers, SELLER_COLUMNS),
        products=distinct_rows(raw.products, PRODUCT_COLUMNS),
        centroids=zip_centroid(raw.geolocation),
    )


def order_level(inputs: MasterInputs) -> DataFrame:
    """Orders with their buyer, latest review and main payment type (one row per order and buyer)."""
    return (inputs.orders
            .join(inputs.buyers, on="customer_id", how="inner")
            .join(inputs.reviews, on="order_id", how="left")
            .join(inputs.payments, on="order_id", how="left"))


def enrich_items(items: DataFrame, inputs: MasterInputs, orders: DataFrame | None = None) -> DataFrame:
    """Attach order, buyer, review, payment, seller, product and location data to item rows.

    ``items`` may be a batch or a streaming DataFrame; everything else is
    static. ``orders`` is a prebuilt :func:`order_level` table (a stored one,
    for streams, so micro-batches do not redo the order-level joins). Output
    has the master columns in order.
    """
    orders = orders if orders is not None else order_level(inputs)
    rows = (items.join(orders, on="order_id", how="inner")
            .join(inputs.sellers, on="seller_id", how="left")
            .join(inputs.products, on="product_id", how="left")
            .join(geo_lookup(inputs.centroids, "seller"), on="seller_zip_code_prefix", how="left")
            .join(geo_lookup(inputs.centroids, "customer"), on="customer_zip_code_prefix", how="left"))
    rows = with_geodesic_km(rows, "seller_geo_lat", "seller_geo_lng", "customer_geo_lat",
                            "customer_geo_lng", out="seller_customer_distance_km")
    volume = product_volume(F.col("product_length_cm"), F.col("product_height_cm"), F.col("product_width_cm"))
    rows = rows.withColumns({
        "is_late": late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")),
        "product_volume_cm3": volume,
    }).withColumns({
        "is_heavy_product": above_flag(F.col("product_weight_g"), HEAVY_GRAMS),
        "is_bulky_product": above_flag(F.col("product_volume_cm3"), BULKY_CM3),
    })
    return rows.select(*MASTER_COLUMNS)


def build_master_base(raw: RawTables) -> DataFrame:
    """The master base as one lazy plan; warns when an expected column is absent."""
    master = enrich_items(raw.items, master_inputs(raw))
    require_columns(master, EXPECTED_COLUMNS)
    return master


def row_audit(raw: RawTables) -> DataFrame:
    """Row counts of every source and after each join step of the master build.

    Steps, in order: items, customers (inner joins), then reviews, sellers,
    products, payments, seller and customer location (left joins), then the
    labelled and unlabelled master rows. A left join multiplies each row by
    the number of its matches (at least one). The latest review, main payment
    and zip centroid have at most one row per key, so only the seller and
    product rows can fan out; their match counts per key are small
    aggregates attached to the inner-joined rows, and every step's count is
    then one sum over a single pass instead of one pass per step.
    """
    inputs = master_inputs(raw)
    sources = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
               for name, df in raw.by_source().items()]
    seller_fan = inputs.sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("__fs"))
    product_fan = inputs.products.groupBy("product_id").agg(F.count(F.lit(1)).alias("__fp"))
    orders = raw.orders.select("order_id", "customer_id", "order_delivered_customer_date",
                               "order_estimated_delivery_date")
    items = raw.items.select("order_id", "seller_id", "product_id")
    after_items = orders.join(items, on="order_id", how="inner")
    after_customers = after_items.join(inputs.buyers.select("customer_id"), on="customer_id", how="inner")
    fanned = (after_customers.join(seller_fan, on="seller_id", how="left")
              .join(product_fan, on="product_id", how="left")
              .withColumns({"__fs": F.coalesce(F.col("__fs"), F.lit(1)), "__fp": F.coalesce(F.col("__fp"), F.lit(1))}))
    label = late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    both = F.col("__fs") * F.col("__fp")
    steps = fanned.agg(
        F.count(F.lit(1)).alias("after_customers"),
        F.sum("__fs").alias("after_sellers"),
        F.sum(both).alias("after_products"),
        F.sum(F.when(label.isNotNull(), both).otherwise(0)).alias("labelled"),
        F.sum(F.when(label.isNull(), both).otherwise(0)).alias("unlabelled"))
    names = ["after_customers", "after_reviews", "after_sellers", "after_products", "after_payments",
             "after_seller_geo", "after_customer_geo", "labelled", "unlabelled"]
    source_col = {"after_customers": "after_customers", "after_reviews": "after_customers",
                  "after_sellers": "after_sellers", "after_products": "after_products",
                  "after_payments": "after_products", "after_seller_geo": "after_products",
                  "after_customer_geo": "after_products", "labelled": "labelled", "unlabelled": "unlabelled"}
    joined = steps.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.coalesce(F.col(source_col[n]), F.lit(0)).cast("bigint").alias("rows"))
        for n in names])).alias("s")).select("s.*")
    out = sources[0]
    for part in sources[1:]:
        out = out.unionByName(part)
    out = out.unionByName(after_items.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("after_items").alias("stage"), "rows"))
    return out.unionByName(joined)
