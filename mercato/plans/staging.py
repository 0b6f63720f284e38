"""Staging jobs: cleaned tables, enriched views and the raw and staging loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import quality
from mercato.plans.warehouse import Warehouse
from mercato.sources import load
from mercato.sources.store import TableStore


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer address records with padded zip, title-case city, upper-case state."""
    return Warehouse(spark, data_dir).customers


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zip with mean coordinates and the greatest cleaned city and state."""
    return Warehouse(spark, data_dir).geolocation


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed item rows, one per unit sold, repeats kept."""
    return Warehouse(spark, data_dir).order_items


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment rows."""
    return Warehouse(spark, data_dir).payments


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest answer per review id, typed and renamed."""
    return Warehouse(spark, data_dir).reviews


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders; the purchase time is cut to the order date."""
    return Warehouse(spark, data_dir).orders


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed products with the English category name."""
    return Warehouse(spark, data_dir).products


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with padded zip, title-case city, upper-case state."""
    return Warehouse(spark, data_dir).sellers


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its buyer, item, payment and review totals."""
    return Warehouse(spark, data_dir).enriched_orders


def enriched_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item with order status and dates, categories and seller location."""
    return Warehouse(spark, data_dir).enriched_items


def raw_load_audit(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the ten sources with declared schemas into raw tables; rows per table."""
    store = store or TableStore.create(spark, "raw")
    return load.raw_load_audit(spark, data_dir, store)


STAGING_TABLES = {
    "clean_customers": "customers",
    "clean_geolocation": "geolocation",
    "clean_order_items": "order_items",
    "clean_payments": "payments",
    "clean_reviews": "reviews",
    "clean_orders": "orders",
    "clean_products": "products",
    "clean_sellers": "sellers",
}


def build_staging(spark: SparkSession, data_dir: str, store: TableStore) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write every staging table (and the trimmed category translation),
    replacing old ones, then run the staging tests on the stored tables."""
    w = Warehouse(spark, data_dir)
    stored = {name: store.replace(name, getattr(w, attr)) for name, attr in STAGING_TABLES.items()}
    stored["category_translation"] = store.replace("clean_category_translation", w.category_translation)
    tests = quality.run_rules(
        quality.staging_rules(),
        {
            "customers": stored["clean_customers"], "geolocation": stored["clean_geolocation"],
            "order_headers": stored["clean_orders"], "order_items": stored["clean_order_items"],
            "order_payments": stored["clean_payments"], "order_reviews": stored["clean_reviews"],
            "products": stored["clean_products"], "sellers": stored["clean_sellers"],
        },
    )
    return stored, tests


def staging_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store the eight staging tables; rows per table."""
    store = store or TableStore.create(spark, "staging")
    stored, tests = build_staging(spark, data_dir, store)
    store.replace("staging_test_results", tests)
    parts = [
        stored[name].agg(F.count(F.lit(1)).alias("rows_count")).select(F.lit(name).alias("table_name"), "rows_count")
        for name in STAGING_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
