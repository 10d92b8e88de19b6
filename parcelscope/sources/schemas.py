"""Declared schemas of the raw marketplace extracts.

Every raw table is read against one of these, so a renamed or retyped column
fails at the scan instead of deep inside a join. ``seq`` is the load position
of a row; "first" and "last" in the jobs always mean lowest and highest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds one of an incompatible type."""


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", TS), ("review_answer_timestamp", TS), ("seq", L),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D), ("seq", L),
)

BUYERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
    ("customer_city", S), ("customer_state", S),
)

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
)

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I),
    ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
    ("product_width_cm", D),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S), ("seq", L),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S),
)

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", L, True),
    T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
    T.StructField("label", I, True),
])

# Table name -> declared schema. The first eight are the raw sources of the
# master base.
RAW_TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "buyers": BUYERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "order_payments": ORDER_PAYMENTS,
    "geolocation": GEOLOCATION,
}

TABLES = {**RAW_TABLES, "category_translation": CATEGORY_TRANSLATION, "embeddings": EMBEDDINGS}
