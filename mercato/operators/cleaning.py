"""Staging: type, trim and standardise the raw sources.

Each function is one narrow projection over its raw table (no shuffle), except
``clean_geolocation`` (one aggregation by zip) and ``clean_reviews`` (one
window per review id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import (
    int_rounded, ntz_micros, padded_zip, round_half_up_decimal, strip_ws, title_case, ts_ntz,
)
from mercato.functions.ids import with_full_ids, with_short_ids

MONEY = "decimal(10,2)"


def clean_customers(raw: DataFrame) -> DataFrame:
    """Address records: ids unchanged, zip padded to 5, city title-cased,
    state trimmed and upper-cased."""
    return raw.select(
        F.col("customer_id"),
        F.col("customer_unique_id"),
        padded_zip("customer_zip_code_prefix").alias("zip_code"),
        title_case("customer_city").alias("city"),
        F.upper(strip_ws("customer_state")).alias("state"),
    )


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """One row per zip: mean coordinates, greatest cleaned city and state.

    City and state are maximised independently, as the source spells one zip's
    city several ways. Partial aggregation runs map-side, so a zip with many
    points does not concentrate rows before the shuffle.
    """
    return (
        raw.select(
            padded_zip("geolocation_zip_code_prefix").alias("zip_code"),
            "geolocation_lat",
            "geolocation_lng",
            title_case("geolocation_city").alias("city"),
            F.upper(strip_ws("geolocation_state")).alias("state"),
        )
        .groupBy("zip_code")
        .agg(
            F.avg("geolocation_lat").alias("latitude"),
            F.avg("geolocation_lng").alias("longitude"),
            F.max("city").alias("city"),
            F.max("state").alias("state"),
        )
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per unit sold; verbatim repeats are kept for the key test."""
    return raw.select(
        strip_ws("order_id").alias("order_id"),
        F.col("order_item_id").cast("int").alias("order_item_id"),
        strip_ws("product_id").alias("product_id"),
        strip_ws("seller_id").alias("seller_id"),
        F.to_date(ts_ntz("shipping_limit_date")).alias("shipping_deadline"),
        round_half_up_decimal("price").alias("price"),
        round_half_up_decimal("freight_value").alias("freight_value"),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip_ws("order_id").alias("order_id"),
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        strip_ws("payment_type").alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        round_half_up_decimal("payment_value").alias("payment_value"),
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Latest answer per review id (as stored, untrimmed).

    A NULL answer time ranks above every value; remaining ties go to the
    smallest order id, so the result does not depend on input order. The
    choice is the least record in that ordering, a partial aggregate, so a review
    id repeated many times is reduced map-side instead of sorted in one task.
    """
    answered = ts_ntz("review_answer_timestamp")
    record = F.struct(
        F.when(answered.isNull(), 0).otherwise(1).alias("_null_last"),
        (-ntz_micros(answered)).alias("_latest_first"),
        "order_id", "review_score", "review_comment_title", "review_comment_message",
        F.to_date(ts_ntz("review_creation_date")).alias("creation_date"),
        answered.alias("answered"),
    )
    latest = with_short_ids(raw, "review_id").groupBy("review_id").agg(F.min(record).alias("r"))
    return (
        with_full_ids(latest, "review_id").select(
            strip_ws("review_id").alias("review_id"),
            strip_ws("r.order_id").alias("order_id"),
            F.col("r.review_score").cast("int").alias("score"),
            strip_ws("r.review_comment_title").alias("comment_title"),
            strip_ws("r.review_comment_message").alias("comment_message"),
            F.col("r.creation_date").alias("creation_date"),
            F.col("r.answered").alias("answer_date"),
        )
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Trimmed ids and status (case kept); purchase time cut to a date."""
    return raw.select(
        strip_ws("order_id").alias("order_id"),
        strip_ws("customer_id").alias("customer_id"),
        strip_ws("order_status").alias("order_status"),
        F.to_date(ts_ntz("order_purchase_timestamp")).alias("order_date"),
        ts_ntz("order_approved_at").alias("order_approved_at"),
        ts_ntz("order_delivered_carrier_date").alias("delivered_carrier_date"),
        ts_ntz("order_delivered_customer_date").alias("delivered_customer_date"),
        F.to_date(ts_ntz("order_estimated_delivery_date")).alias("estimated_delivery_date"),
    )


def clean_category_translation(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip_ws("product_category_name").alias("product_category"),
        strip_ws("product_category_name_english").alias("product_category_english"),
    )


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Typed products with the English category name.

    The translation is a fixed lookup of about 70 rows, so it is broadcast. It
    is reduced to one row per slug first so the left join cannot fan out.
    """
    lookup = (
        clean_category_translation(translation)
        .groupBy("product_category")
        .agg(F.max("product_category_english").alias("product_category_english"))
    )
    return raw.select(
        strip_ws("product_id").alias("product_id"),
        strip_ws("product_category_name").alias("product_category"),
        int_rounded("product_name_lenght").alias("name_length"),
        int_rounded("product_description_lenght").alias("description_length"),
        int_rounded("product_photos_qty").alias("photos_qty"),
        round_half_up_decimal("product_weight_g").alias("weight_g"),
        round_half_up_decimal("product_length_cm").alias("length_cm"),
        round_half_up_decimal("product_height_cm").alias("height_cm"),
        round_half_up_decimal("product_width_cm").alias("width_cm"),
    ).join(F.broadcast(lookup), "product_category", "left").select(
        "product_id", "product_category", "product_category_english", "name_length",
        "description_length", "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm",
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip_ws("seller_id").alias("seller_id"),
        padded_zip("seller_zip_code_prefix").alias("zip_code"),
        title_case("seller_city").alias("city"),
        F.upper(strip_ws("seller_state")).alias("state"),
    )
