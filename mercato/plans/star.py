"""Star-schema jobs: dimensions, facts, the full warehouse build, backfills
and incremental fact loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import strip_ws, surrogate_key, ts_ntz
from mercato.operators import incremental, quality
from mercato.plans.warehouse import MARTS, Warehouse
from mercato.sources.store import TableStore


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day from the first to the last order date."""
    return Warehouse(spark, data_dir).calendar


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person: latest address, lifetime totals, segments, active flag."""
    return Warehouse(spark, data_dir).customer_dim


def cohort_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per first-order month with size, orders, revenue and averages."""
    return Warehouse(spark, data_dir).cohort_dim


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with sales, cancellations, ratings and a tier."""
    return Warehouse(spark, data_dir).product_dim


def seller_primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's most-sold English category."""
    return Warehouse(spark, data_dir).seller_primary_category


def seller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seller with location, sales, delivery speed, activity and tier."""
    return Warehouse(spark, data_dir).seller_dim


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact table."""
    return Warehouse(spark, data_dir).order_facts


def order_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-item fact table."""
    return Warehouse(spark, data_dir).order_item_facts


FACT_PARTITION = incremental.PARTITION


# Shared models stored before the marts, in dependency order; each later
# model reads the stored tables instead of recomputing them from raw data.
SHARED_MODELS = (
    "customers", "geolocation", "order_items", "payments", "reviews", "orders", "products", "sellers",
    "enriched_orders", "sold_items", "enriched_items",
)
# Those that several tables of the star schema are computed from.
STAR_MODELS = ("enriched_orders", "sold_items", "enriched_items", "customer_dim")


def store_models(w: Warehouse, store: TableStore, names: tuple[str, ...]) -> None:
    """Store models in the given order; later ones and all tables read them from there."""
    for name in names:
        w.pin(**{name: store.replace(f"model_{name}", getattr(w, name))})


def build_warehouse(w: Warehouse, store: TableStore) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the staging tables and the enriched views, then every dimension
    and mart in dependency order (the order facts partitioned by order month),
    each computed from the stored ones before it, and run the model tests on
    the stored tables."""
    store_models(w, store, SHARED_MODELS)
    stored = {}
    for name, model in MARTS.items():
        df = getattr(w, model)
        if name in ("order_facts", "order_item_facts"):
            kept = store.replace(name, incremental.with_month(df, "order_date"), partition_by=[FACT_PARTITION])
            stored[name] = kept.drop(FACT_PARTITION)
        else:
            stored[name] = store.replace(name, df)
        w.pin(**{model: stored[name]})
    tests = quality.run_rules(quality.model_rules(), stored)
    return stored, tests


def warehouse_full_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild and store the star schema and all marts; rows per built table."""
    store = store or TableStore.create(spark, "warehouse")
    stored, tests = build_warehouse(Warehouse(spark, data_dir), store)
    store.replace("model_test_results", tests)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_count")).select(F.lit(name).alias("table_name"), "rows_count")
        for name, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Each dimension's key column, and what its rows are about.
DIMENSION_KEYS = {
    "customer_dimension": ("customer_key", "customer_unique_id"),
    "cohort_dimension": ("cohort_key", "cohort_month"),
    "product_dimension": ("product_key", "product_id"),
    "seller_dimension": ("seller_key", "seller_id"),
    "calendar_dimension": ("date_key", None),
}
# (from table, from column, to table, to column)
RELATIONSHIPS = [
    ("customer_dimension", "cohort_key", "cohort_dimension", "cohort_key"),
    ("order_facts", "customer_key", "customer_dimension", "customer_key"),
    ("order_facts", "order_date_key", "calendar_dimension", "date_key"),
    ("order_facts", "delivery_date_key", "calendar_dimension", "date_key"),
    ("order_item_facts", "customer_key", "customer_dimension", "customer_key"),
    ("order_item_facts", "product_key", "product_dimension", "product_key"),
    ("order_item_facts", "seller_key", "seller_dimension", "seller_key"),
    ("order_item_facts", "order_date_key", "calendar_dimension", "date_key"),
    ("order_item_facts", "order_id", "order_facts", "order_id"),
]


def store_star_schema(w: Warehouse, store: TableStore) -> dict[str, DataFrame]:
    """Store the dimensions and facts with the keys that join them and, but for
    the calendar, the times when their rows were written. Raises an error if a
    dimension key is missing or repeated."""
    store_models(w, store, STAR_MODELS)
    month = F.trunc("first_order_date", "month")
    tables = {
        "customer_dimension": w.customer_dim.where("customer_unique_id IS NOT NULL").withColumn(
            "cohort_key", F.when(month.isNotNull(), surrogate_key(month))
        ),
        "cohort_dimension": w.cohort_dim.where("cohort_month IS NOT NULL"),
        "product_dimension": w.product_dim,
        "seller_dimension": w.seller_dim,
        "calendar_dimension": w.calendar,
        "order_facts": w.order_facts,
        "order_item_facts": w.order_item_facts,
    }
    stored = {}
    for name, table in tables.items():
        key, subject = DIMENSION_KEYS.get(name, (None, None))
        if subject is not None:
            table = table.withColumn(key, surrogate_key(subject))
        if name != "calendar_dimension":
            table = table.withColumns({"created_at": F.current_timestamp(), "updated_at": F.current_timestamp()})
        stored[name] = store.replace(name, table)
    for name, (key, _) in DIMENSION_KEYS.items():
        wrong = stored[name].groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
        if not wrong.isEmpty():
            raise ValueError(f"{name}.{key} is missing or repeated")
    return stored


def keyed_star_schema(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the star schema with its keys; per relationship, the rows that
    find their partner and those that do not."""
    stored = store_star_schema(Warehouse(spark, data_dir), store or TableStore.create(spark, "star"))

    def joined(source: str, column: str, target: str, key: str) -> DataFrame:
        # Values are counted first, so a value that many rows share is one row of the join.
        values = stored[source].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        keys = stored[target].select(F.col(key).alias("value")).distinct().withColumn("found", F.lit(True))
        matched = F.coalesce(F.sum(F.when(F.col("found"), F.col("n"))), F.lit(0))
        rows = F.coalesce(F.sum("n"), F.lit(0))
        return values.join(keys, "value", "left").agg(rows.alias("from_rows"), matched.alias("matched_rows")).select(
            F.lit(source).alias("from_table"), F.lit(column).alias("from_column"), F.lit(target).alias("to_table"),
            "from_rows", "matched_rows", (F.col("from_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        )

    return reduce(DataFrame.unionByName, [joined(*r) for r in RELATIONSHIPS])


BACKFILL_START = dt.date(2017, 11, 1)
BACKFILL_END = dt.date(2017, 11, 30)
BACKFILL_COLUMNS = ["order_key", "order_id", "order_date", "order_status", "total_price", "total_payment_value"]


def backfill_order_facts(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BACKFILL_START,
    end: dt.date = BACKFILL_END,
    store: TableStore | None = None,
) -> DataFrame:
    """Rebuild the stored order facts of [start, end] from current inputs,
    rewriting only the order months in range; returns the rebuilt rows."""
    w = Warehouse(spark, data_dir)
    store = store or TableStore.create(spark, "backfill")
    if not store.exists("order_facts"):
        store.replace("order_facts", incremental.with_month(w.order_facts, "order_date"), [FACT_PARTITION])
    rebuilt = incremental.backfill(store, "order_facts", w.order_facts, "order_date", start, end)
    return rebuilt.filter(F.col("order_date").between(F.lit(start), F.lit(end))).select(*BACKFILL_COLUMNS)


ORDER_FACT_COLUMNS = ["order_key", "order_id", "order_date", "order_status", "total_price",
                      "total_payment_value", "review_score"]
ITEM_FACT_COLUMNS = ["order_item_key", "order_id", "order_item_id", "order_date", "item_price",
                     "item_freight", "item_total"]


def only_orders(w: Warehouse, headers: DataFrame) -> Warehouse:
    """``w`` with ``headers`` as its only orders. Their items and payments are
    cut with them, before anything is aggregated."""
    ids = headers.select(strip_ws("order_id").alias("due_id"))
    children = {
        child: w.raw[child].join(ids, strip_ws("order_id") == F.col("due_id"), "left_semi")
        for child in ("order_items", "order_payments")
    }
    return Warehouse(w.spark, w.data_dir, w.params, {**w.raw._cache, "order_headers": headers, **children})


def affected_orders(w: Warehouse, store: TableStore, name: str, lookback_days: int) -> Warehouse:
    """``w`` cut to the orders that the next load of ``name`` may change: new
    and undated ones, and those with a date after the last calendar's end."""
    latest = store.read(name).agg(F.max("order_date")).first()[0] if store.exists(name) else None
    if latest is None:
        return w

    def after(column: str, day: dt.date):
        return F.to_date(ts_ntz(column)) > F.lit(day)

    due = ts_ntz("order_purchase_timestamp").isNull() | after("order_purchase_timestamp", latest - dt.timedelta(days=lookback_days))
    for column in ("order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date"):
        due = due | after(column, latest)
    part = only_orders(w, w.raw.order_headers.where(due))
    return part.pin(calendar_bounds=w.calendar_bounds)


def load_order_facts(w: Warehouse, store: TableStore, lookback_days: int = 3) -> DataFrame:
    """One incremental load of the order facts from ``w``'s inputs."""
    due = affected_orders(w, store, "order_facts", lookback_days)
    return incremental.incremental_load(
        store, "order_facts", due.order_facts, "order_key", "order_date", lookback_days,
        ["approval_date_key", "delivery_date_key", "estimated_delivery_date_key"],
    )


def load_order_item_facts(w: Warehouse, store: TableStore, lookback_days: int = 3) -> DataFrame:
    """One incremental load of the order-item facts from ``w``'s inputs."""
    due = affected_orders(w, store, "order_item_facts", lookback_days)
    return incremental.incremental_load(
        store, "order_item_facts", due.order_item_facts, "order_item_key", "order_date", lookback_days,
        ["delivery_date_key"],
    )
