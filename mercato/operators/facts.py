"""Core facts: one row per order and one row per order item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import date_key, scalar, surrogate_key, value_col
from mercato.functions.ids import with_full_ids, with_short_ids


def calendar_bounds(orders: DataFrame):
    """First and last order date, the calendar's range, as scalar subqueries."""
    return scalar(orders, F.min("order_date")), scalar(orders, F.max("order_date"))


def keyed_date(c, bounds):
    """yyyymmdd key of a date, or NULL when the calendar has no such day.

    The calendar is a gap-free spine between the first and last order date, so
    membership is a range test on two literals; no join with the calendar.
    """
    d = F.to_date(F.col(c)) if isinstance(c, str) else F.to_date(c)
    lo, hi = bounds
    return F.when(d.between(value_col(lo), value_col(hi)), date_key(d))


def delivery_days():
    """Calendar days from order to customer delivery."""
    return F.datediff(F.to_date("delivered_customer_date"), "order_date")


def is_on_time():
    """Delivered by midnight at the start of the estimated day; false if undelivered."""
    estimated = F.col("estimated_delivery_date").cast("timestamp_ntz")
    return F.coalesce(F.col("delivered_customer_date") <= estimated, F.lit(False))


def order_facts(enriched_orders: DataFrame, bounds, with_buyer: bool = False) -> DataFrame:
    """One row per enriched order; ``bounds`` is the calendar's (first, last) day.

    ``with_buyer`` keeps ``customer_unique_id`` for measures that count buyers.
    """
    delivered_on = F.to_date("delivered_customer_date")
    b = bounds
    return enriched_orders.select(
        *(["customer_unique_id"] if with_buyer else []),
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        surrogate_key("customer_unique_id").alias("customer_key"),
        keyed_date("order_date", b).alias("order_date_key"),
        keyed_date("order_approved_at", b).alias("approval_date_key"),
        keyed_date("delivered_customer_date", b).alias("delivery_date_key"),
        keyed_date("estimated_delivery_date", b).alias("estimated_delivery_date_key"),
        "order_date",
        "order_status",
        delivery_days().alias("delivery_days"),
        F.datediff(delivered_on, F.to_date("order_approved_at")).alias("fulfillment_days"),
        F.datediff(delivered_on, F.to_date("delivered_carrier_date")).alias("shipping_transit_days"),
        is_on_time().alias("is_on_time_delivery"),
        "total_price",
        "total_freight_value",
        (F.col("total_price") + F.col("total_freight_value")).alias("gross_order_value"),
        "payment_count",
        "total_payment_value",
        "review_count",
        F.col("avg_score").alias("review_score"),
    )


def order_item_facts(enriched_items: DataFrame, enriched_orders: DataFrame, bounds) -> DataFrame:
    """One row per enriched item row; keys hash the business ids."""
    ids = ("order_id", "product_id", "seller_id")
    buyer = with_short_ids(enriched_orders.select("order_id", "customer_unique_id"), "order_id", "customer_unique_id")
    sold = with_short_ids(enriched_items, *ids).join(buyer, "order_id", "left")
    b = bounds
    return with_full_ids(sold, *ids, "customer_unique_id").select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        F.when(F.col("customer_unique_id").isNotNull(), surrogate_key("customer_unique_id")).alias("customer_key"),
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("seller_id").alias("seller_key"),
        keyed_date("order_date", b).alias("order_date_key"),
        keyed_date("delivered_customer_date", b).alias("delivery_date_key"),
        "order_date",
        "order_status",
        F.col("product_category_english").alias("product_category"),
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
        (F.col("price") + F.col("freight_value")).alias("item_total"),
    )
