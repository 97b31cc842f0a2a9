"""Declared schemas of the nine raw marketplace exports.

Times stay text here: the exports carry them as ``'YYYY-MM-DD HH:MM:SS'`` with
empty strings and placeholders for missing values, and jobs parse them with
:func:`parcelscope.functions.parse_time`. IDs are strings; zip prefixes are
integers (leading zeros lost); money is double with two decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
}

# Time columns of each table, parsed by the typed loaders and counted by ingestion.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Columns whose null or blank value makes a row unusable, per table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id",),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix",),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
