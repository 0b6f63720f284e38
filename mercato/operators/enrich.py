"""Order-level and item-level enrichment (the intermediate layer)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import with_full_ids, with_short_ids


def order_children(items: DataFrame, payments: DataFrame, reviews: DataFrame):
    """Per-order aggregates of the three child tables.

    Aggregating before joining prevents fan-out: an order with 3 items and 2
    payments must not count its payments 3 times.
    """
    item_totals = items.groupBy("order_id").agg(
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight_value"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").alias("total_payment_value"),
    )
    review_totals = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("score").cast("bigint").alias("total_score"),
    ).withColumn("avg_score", F.col("total_score") / F.col("review_count"))
    return item_totals, payment_totals, review_totals


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per order with a known customer and at least one item.

    The three per-order aggregates come out of their shuffles hash-partitioned
    by ``order_id``; joining them to orders first keeps all of those joins on
    one partitioning, and only the customer join shuffles again.
    """
    children = [with_short_ids(df, "order_id") for df in (items, payments, reviews)]
    item_totals, payment_totals, review_totals = order_children(*children)
    by_order = (
        with_short_ids(orders, "order_id", "customer_id")
        .join(item_totals, "order_id", "inner")
        .join(payment_totals, "order_id", "left")
        .join(review_totals, "order_id", "left")
    )
    people = with_short_ids(
        customers.select("customer_id", "customer_unique_id", "zip_code", "city", "state"), "customer_id", "customer_unique_id"
    )
    enriched = by_order.join(people, "customer_id", "inner").select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "order_date",
        "order_approved_at", "delivered_carrier_date", "delivered_customer_date",
        "estimated_delivery_date", "zip_code", "city", "state", "total_price",
        "total_freight_value", "payment_count", "total_payment_value", "review_count",
        "total_score", "avg_score",
    )
    return with_full_ids(enriched, "order_id", "customer_id", "customer_unique_id")


def sold_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item whose order and product exist.

    Seller totals start here: a join with the sellers first would bring all
    items of the largest seller into one task.
    """
    o = orders.select(
        "order_id", "order_status", "order_date", "order_approved_at",
        "delivered_carrier_date", "delivered_customer_date",
    )
    p = products.select("product_id", "product_category", "product_category_english")
    ids = ("order_id", "product_id", "seller_id")
    sold = with_short_ids(items, *ids).join(with_short_ids(o, "order_id"), "order_id", "inner")
    return with_full_ids(sold.join(with_short_ids(p, "product_id"), "product_id", "inner"), *ids)


def enrich_order_items(sold: DataFrame, sellers: DataFrame) -> DataFrame:
    """The sold items whose seller exists, with the seller's location.

    The seller table is small but grows with the marketplace, so no broadcast
    is forced; adaptive execution broadcasts it when its runtime size allows
    and splits the hot marketplace seller if the join stays sort-merge.
    """
    s = sellers.select(
        "seller_id",
        F.col("zip_code").alias("seller_zip_code"),
        F.col("city").alias("seller_city"),
        F.col("state").alias("seller_state"),
    )
    ids = ("order_id", "product_id", "seller_id")
    enriched = (
        with_short_ids(sold, *ids).join(with_short_ids(s, "seller_id"), "seller_id", "inner")
        .select(
            "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
            "order_status", "order_date", "order_approved_at", "delivered_carrier_date",
            "delivered_customer_date", "product_category", "product_category_english",
            "seller_zip_code", "seller_city", "seller_state",
        )
    )
    return with_full_ids(enriched, *ids)
