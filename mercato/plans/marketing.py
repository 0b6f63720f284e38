"""Marketing jobs: category and state performance, market baskets and the
analyses and reports on product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import complaints, loyalty, marketing, measures, regions, visits
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import table_path

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, orders and revenue per English category and month."""
    return Warehouse(spark, data_dir).category_performance


def geo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, payments and reviews per buyer state and month."""
    return Warehouse(spark, data_dir).geo_performance


def market_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together at least five times, with support,
    confidence and lift."""
    return Warehouse(spark, data_dir).market_basket


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five partner products per product by lift."""
    return marketing.product_recommendations(Warehouse(spark, data_dir).market_basket, 5)


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle, cross-category and upsell pairs."""
    return marketing.basket_affinity(Warehouse(spark, data_dir).market_basket)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product A, then product B in a later order of the same buyer within seven days."""
    w = Warehouse(spark, data_dir)
    return marketing.purchase_sequences(w.enriched_items, w.enriched_orders, 7)


def category_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders containing two English categories together."""
    return marketing.category_basket(Warehouse(spark, data_dir).enriched_items)


def monthly_product_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's monthly revenue rank and last month's rank."""
    return marketing.monthly_product_rank_change(Warehouse(spark, data_dir).enriched_items)


def basket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the product-pair table."""
    return measures.basket_kpis(Warehouse(spark, data_dir).market_basket)


def geo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, order value, reviews and delivery rates per state."""
    return measures.geo_report(Warehouse(spark, data_dir).geo_performance)


def category_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-by-category co-purchase counts and shares, both directions."""
    w = Warehouse(spark, data_dir)
    return measures.category_heatmap(marketing.category_basket(w.enriched_items), w.enriched_items)


def customer_state_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who moved to another state, per (from state, to state)."""
    w = Warehouse(spark, data_dir)
    return regions.customer_state_migration(w.raw.order_headers, w.customers)


def untapped_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that sell less in a state than the market's mix suggests."""
    w = Warehouse(spark, data_dir)
    return regions.untapped_markets(w.enriched_items, w.enriched_orders)


def cohort_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each cohort paid at first, and how many of those buyers returned."""
    w = Warehouse(spark, data_dir)
    return loyalty.cohort_payment_mix(w.customer_dim, w.enriched_orders, w.payments)


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits to the site and what they did there."""
    events = spark.read.schema(EVENT_SCHEMA).parquet(table_path(data_dir, "events"))
    return visits.site_visits(events)


def segment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs that buyers of each RFM segment combine, against the whole market."""
    w = Warehouse(spark, data_dir)
    return marketing.segment_baskets(w.enriched_items, w.enriched_orders, w.rfm)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set bad reviews apart from the others."""
    return complaints.complaint_terms(Warehouse(spark, data_dir).reviews)
