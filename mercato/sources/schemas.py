"""Declared schemas of the raw marketplace tables.

Raw tables arrive as a CSV loader lands them: ids and times are text, numbers
are long or double. Nothing is inferred; cleaning casts to business types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "segment_playbook": _schema(
        ("rfm_segment", S), ("segment_description", S), ("recommended_action", S), ("priority", L),
    ),
    "order_status_feed": _schema(
        ("change_id", L), ("op", S), ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S), ("changed_at", T.TimestampNTZType()),
        ("received_at", T.TimestampNTZType()), ("source_file", S),
    ),
}

# The ten tables a full load needs (the change feed is loaded separately).
SOURCE_TABLES = [
    "customers", "geolocation", "order_headers", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "category_translation", "segment_playbook",
]

# Columns of the order time fields shared by order_headers and the change feed.
ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]
