"""Dimensions: calendar, customers, cohorts, products and sellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.config import Params
from mercato.functions.columns import (
    as_of_col, date_key, ladder, months_between_calendar, safe_div,
)
from mercato.functions.ids import with_full_ids, with_short_ids


def date_spine(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Every day from the minimum to the maximum of ``column``, inclusive.

    The global min/max is one partial aggregate; the spine has one row per day,
    bounded by the date range and not by the data volume.
    """
    return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date")
    )


def calendar_dimension(orders: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Calendar attributes per spine day; ISO weeks start on Monday, Sunday is 0."""
    d = F.col("date")
    today = as_of_col(as_of)
    week_start = F.date_trunc("week", d).cast("date")
    return date_spine(orders).select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d).cast("int"), F.weekofyear(d)).alias("iso_year_week"),
        F.format_string("%d-Q%d", F.year(d), F.quarter(d)).alias("year_quarter"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM-yyyy").alias("month_year"),
        F.trunc(d, "month").alias("month_start_date"),
        F.weekofyear(d).alias("week"),
        F.format_string("%d-%d", F.weekofyear(d), F.year(d)).alias("year_week"),
        week_start.alias("week_start_date"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("iso_day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.datediff(d, today).alias("day_offset"),
        (F.datediff(week_start, F.date_trunc("week", today).cast("date")) / 7).cast("int").alias("week_offset"),
        months_between_calendar(d, today).alias("month_offset"),
        ((F.year(d) * 4 + F.quarter(d)) - (F.year(today) * 4 + F.quarter(today))).alias("quarter_offset"),
        (F.year(d) - F.year(today)).alias("year_offset"),
    )


def customer_order_totals(enriched_orders: DataFrame) -> DataFrame:
    """Lifetime order aggregates per person (people with at least one order)."""
    return enriched_orders.groupBy("customer_unique_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_payment_value").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("review_count").alias("total_reviews"),
        F.sum("total_score").alias("_score_sum"),
    ).withColumn("average_rating", safe_div("_score_sum", "total_reviews")).drop("_score_sum")


def customer_dimension(customers: DataFrame, enriched_orders: DataFrame, params: Params) -> DataFrame:
    """One row per person with the address of the greatest ``customer_id``.

    ``max_by`` picks the address during a partial aggregation, so even the
    reseller who owns many address records needs no per-person sort.
    """
    address = with_short_ids(customers, "customer_unique_id").groupBy("customer_unique_id").agg(
        F.max_by(F.struct("zip_code", "city", "state"), "customer_id").alias("a")
    ).select("customer_unique_id", "a.zip_code", "a.city", "a.state")
    totals = customer_order_totals(with_short_ids(enriched_orders, "customer_unique_id"))
    today = as_of_col(params.as_of)
    joined = with_full_ids(address.join(totals, "customer_unique_id", "left"), "customer_unique_id")
    orders_before_fill = F.col("total_orders")
    revenue_before_fill = F.col("total_revenue")
    return joined.select(
        "customer_unique_id", "zip_code", "city", "state", "first_order_date", "last_order_date",
        F.coalesce(orders_before_fill, F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(revenue_before_fill, F.lit(0).cast("decimal(20,2)")).alias("total_revenue"),
        "total_reviews",
        "average_rating",
        safe_div(revenue_before_fill, F.when(orders_before_fill > 0, orders_before_fill)).alias("average_order_value"),
        F.datediff(today, "last_order_date").alias("days_since_last_order"),
        F.datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        F.when(orders_before_fill.isNull() | (orders_before_fill == 0), "prospect")
        .when(orders_before_fill == 1, "new")
        .otherwise("returning")
        .alias("customer_segment"),
        ladder(
            revenue_before_fill,
            [(params.customer_high_value, "high_value"), (params.customer_medium_value, "medium_value")],
            "low_value", null_label="unknown",
        ).alias("customer_value_segment"),
        ladder(
            "average_rating",
            [(params.rating_promoter, "promoter"), (params.rating_neutral, "neutral")],
            "detractor", null_label="unknown",
        ).alias("customer_satisfaction_segment"),
        F.coalesce(
            F.datediff(today, "last_order_date") <= params.active_window_days, F.lit(False)
        ).alias("is_active"),
    )


def buyers(customer_dim: DataFrame) -> DataFrame:
    """People with at least one order."""
    return customer_dim.filter(F.col("total_orders") > 0)


def cohort_dimension(customer_dim: DataFrame) -> DataFrame:
    """One row per first-order month."""
    return (
        buyers(customer_dim)
        .withColumn("cohort_month", F.trunc("first_order_date", "month"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.sum("total_orders").cast("bigint").alias("total_cohort_orders"),
            F.sum("total_revenue").cast("decimal(20,2)").alias("total_cohort_revenue"),
        )
        .select(
            "cohort_month",
            F.date_format("cohort_month", "MMM yyyy").alias("cohort_month_name"),
            F.year("cohort_month").alias("cohort_year"),
            F.when(
                F.col("cohort_month").isNotNull(),
                F.format_string("%d-Q%d", F.year("cohort_month"), F.quarter("cohort_month")),
            ).alias("year_quarter"),
            "cohort_size",
            "total_cohort_orders",
            "total_cohort_revenue",
            safe_div("total_cohort_revenue", "total_cohort_orders").alias("avg_order_value"),
            safe_div("total_cohort_revenue", "cohort_size").alias("avg_customer_value"),
        )
    )


def _tier(value, params: Params, null_label: str):
    return ladder(
        value,
        [(params.tier_platinum, "platinum"), (params.tier_gold, "gold"), (params.tier_silver, "silver")],
        "bronze", null_label=null_label,
    )


def product_dimension(
    products: DataFrame, enriched_items: DataFrame, enriched_orders: DataFrame, params: Params
) -> DataFrame:
    """Per product: sales, cancellations, ratings and a revenue tier.

    Reviews are attached per item row (an order's reviews count once per item
    of that product), then everything is one aggregation by product.
    """
    reviews = with_short_ids(enriched_orders.select("order_id", "review_count", "total_score"), "order_id")
    # One row per (product, order) first: distinct order counts become plain
    # counts, and an order's review totals repeat once per item row as in the
    # per-item definition (so they are multiplied by the item rows). Dealt by
    # order, the items serve both this grouping and the join.
    sold = enriched_items.select("product_id", "order_id", "order_date", "price", "freight_value", "order_status")
    per_order = (
        with_short_ids(sold, "product_id", "order_id").repartition("order_id").groupBy("product_id", "order_id")
        .agg(
            F.first("order_date").alias("order_date"),
            F.count(F.lit(1)).alias("_items"),
            F.sum(F.col("price") + F.col("freight_value")).alias("_revenue"),
            F.max(F.col("order_status") == "canceled").alias("_canceled"),
        )
        .join(reviews, "order_id", "left")
    )
    sales = per_order.groupBy("product_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_items").alias("total_units_sold"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count_if(F.col("_canceled")).alias("canceled_orders"),
        F.sum(F.col("review_count") * F.col("_items")).alias("total_reviews"),
        F.sum(F.col("total_score") * F.col("_items")).alias("_score_sum"),
    )
    known = with_short_ids(products, "product_id").join(sales, "product_id", "left")
    return with_full_ids(known, "product_id").select(
        "product_id",
        F.col("product_category_english").alias("product_category"),
        "first_order_date", "last_order_date", "total_orders", "total_units_sold", "total_revenue",
        "canceled_orders",
        (F.lit(100.0) * safe_div("canceled_orders", "total_orders")).alias("canceled_rate"),
        "total_reviews",
        safe_div("_score_sum", "total_reviews").alias("average_rating"),
        _tier("total_revenue", params, "no_sales").alias("performance_segment"),
        "weight_g", "photos_qty",
    )


def seller_primary_category(sold_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Most-sold English category per seller; ties go to the latest order date,
    then the smallest name. ``max_by`` over a struct ordering key picks the
    winner in a partial aggregation (no per-seller sort of the hot seller)."""
    per_cat = (
        sold_items.filter(F.col("product_category_english").isNotNull())
        .groupBy("seller_id", "product_category_english")
        .agg(F.count(F.lit(1)).alias("items_sold"), F.max("order_date").alias("latest"))
        .join(sellers, "seller_id", "left_semi")
    )
    # Ordering key: more items, later date, then smaller name (negated via rank).
    w = Window.partitionBy("seller_id").orderBy(
        F.col("items_sold").desc(), F.col("latest").desc(), F.col("product_category_english").asc()
    )
    return (
        per_cat.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("seller_id", F.col("product_category_english").alias("primary_product_category"), "items_sold")
    )


def seller_dimension(
    sellers: DataFrame, geolocation: DataFrame, sold_items: DataFrame, params: Params
) -> DataFrame:
    today = as_of_col(params.as_of)
    delivered = F.col("order_status") == "delivered"
    delivered_at = F.to_date("delivered_customer_date")
    # Delivery means are per item row, so they are carried as sums and counts
    # through a first aggregation per (seller, order); distinct order counts
    # then become plain counts, and the marketplace seller's many rows are
    # combined map-side.
    per_order = with_short_ids(sold_items, "seller_id", "order_id").groupBy("seller_id", "order_id").agg(
        F.first("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("price") + F.col("freight_value")).alias("_revenue"),
        F.max(delivered).alias("_delivered"),
        *[
            agg
            for name, start in (
                ("delivery", F.col("order_date")),
                ("transit", F.to_date("delivered_carrier_date")),
                ("fulfillment", F.to_date("order_approved_at")),
            )
            for agg in (
                F.sum(F.when(delivered, F.datediff(delivered_at, start))).alias(f"_{name}_sum"),
                F.count(F.when(delivered, F.datediff(delivered_at, start))).alias(f"_{name}_n"),
            )
        ],
    )
    sales = per_order.groupBy("seller_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_items").alias("total_items_sold"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count_if(F.col("_delivered")).alias("successful_orders"),
        safe_div(F.sum("_delivery_sum"), F.sum("_delivery_n")).alias("average_delivery_days"),
        safe_div(F.sum("_transit_sum"), F.sum("_transit_n")).alias("average_shipping_transit_days"),
        safe_div(F.sum("_fulfillment_sum"), F.sum("_fulfillment_n")).alias("average_fulfillment_days"),
    )
    primary = seller_primary_category(sold_items, sellers).drop("items_sold")
    geo = geolocation.select("zip_code", "latitude", "longitude")
    revenue = F.col("total_revenue")
    return (
        sellers.join(geo, "zip_code", "left")
        .join(with_full_ids(sales, "seller_id"), "seller_id", "left")
        .join(primary, "seller_id", "left")
        .select(
            "seller_id", "zip_code", "city", "state", "latitude", "longitude",
            "first_order_date", "last_order_date",
            F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
            F.coalesce("total_items_sold", F.lit(0)).alias("total_items_sold"),
            F.coalesce(revenue, F.lit(0).cast("decimal(20,2)")).alias("total_revenue"),
            F.coalesce("successful_orders", F.lit(0)).alias("successful_orders"),
            F.coalesce(F.lit(100.0) * safe_div("successful_orders", "total_orders"), F.lit(0.0)).alias("sale_success_rate"),
            "average_delivery_days", "average_shipping_transit_days", "average_fulfillment_days",
            F.datediff("last_order_date", "first_order_date").alias("seller_tenure_days"),
            F.datediff(today, "last_order_date").alias("days_since_last_sale"),
            (F.datediff(today, "last_order_date") <= params.active_window_days).alias("is_active"),
            F.coalesce("primary_product_category", F.lit("Unknown")).alias("primary_product_category"),
            _tier(revenue, params, "inactive").alias("performance_segment"),
        )
    )
