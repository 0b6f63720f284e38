"""Gated releases of the star schema and marts.

Every run builds all tables in a folder of its own and tests them there. A
table that passes is released by one appended record that names its new
folder, so readers move from one whole table to the next and never see a half
written or a broken one. A table that fails, or is computed from one that
fails, keeps its last release. Earlier builds stay until their owner deletes them.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators import quality
from mercato.plans.star import build_warehouse
from mercato.plans.warehouse import Warehouse
from mercato.sources.store import TableStore

# Every table's key columns, and the built tables that it is computed from.
TABLES = {
    "calendar_dimension": (["date"], []),
    "customer_dimension": (["customer_unique_id"], []),
    "cohort_dimension": (["cohort_month"], ["customer_dimension"]),
    "product_dimension": (["product_id"], []),
    "seller_dimension": (["seller_id"], []),
    "order_facts": (["order_id"], ["calendar_dimension"]),
    "order_item_facts": (["order_id", "order_item_id"], ["calendar_dimension"]),
    "rfm_segments": (["customer_unique_id"], ["customer_dimension"]),
    "customer_lifetime_value": (["customer_unique_id"], ["customer_dimension"]),
    "churn_risk": (["customer_unique_id"], ["customer_dimension"]),
    "cohort_retention": (["cohort_month", "period_number"], ["customer_dimension", "cohort_dimension"]),
    "order_funnel": (["month_date"], []),
    "revenue_time_series": (["date"], ["calendar_dimension"]),
    "pareto_products": (["product_id"], ["product_dimension"]),
    "payment_analysis": (["payment_type", "year_month"], []),
    "category_performance": (["product_category", "year_month"], []),
    "geo_performance": (["state", "year_month"], []),
    "market_basket": (["product_a", "product_b"], []),
}
RELEASES, RESULTS = "releases", "test_results"


def key_test(name: str, table: DataFrame, key: list[str]) -> DataFrame:
    """The table's rows and its repeated keys; NULLs compare as equal."""
    return table.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_count"), F.count_if(F.col("n") > 1).alias("failures")
    ).select(
        F.lit(name).alias("table_name"), F.lit(f"unique {', '.join(key)}").alias("test"), F.lit("error").alias("severity"),
        "failures", "rows_count",
    )


def run_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test of the built tables: their keys and row-level rules."""
    keys = reduce(DataFrame.unionByName, [key_test(name, tables[name], key) for name, (key, _) in TABLES.items()])
    rules = quality.run_rules(quality.mart_expression_rules(), tables)
    return keys.unionByName(
        rules.select(F.col("model").alias("table_name"), "test", "severity", "failures"), allowMissingColumns=True
    )


def held_tables(failed: set[str]) -> set[str]:
    """The failed tables and all that are computed from them."""
    held = set()
    for name, (_, sources) in TABLES.items():  # sources come first
        if name in failed or held.intersection(sources):
            held.add(name)
    return held


def build_and_release(w: Warehouse, store: TableStore) -> DataFrame:
    """Build, test and release all tables of ``w``; one row per table with its
    rows, failed tests and warnings, and whether it was released."""
    last = store.read(RESULTS).agg(F.max("run")).first()[0] if store.exists(RESULTS) else 0
    run = F.lit(last + 1).alias("run")
    build = TableStore.create(w.spark, "build", store.root)
    tables, _ = build_warehouse(w, build)
    store.append(RESULTS, run_tests(tables).select(run, "*").coalesce(1))
    results = store.read(RESULTS).where(F.col("run") == last + 1)
    failed = (F.col("failures") > 0) & (F.col("severity") == "error")
    held = held_tables({r[0] for r in results.where(failed).select("table_name").collect()})  # one row per test
    passed = [(name, build.path(name), tables[name].schema.json()) for name in TABLES if name not in held]
    if passed:
        records = w.spark.createDataFrame(passed, "table_name string, path string, columns string")
        store.append(RELEASES, records.select(run, "*").coalesce(1))
    return results.groupBy("table_name").agg(
        F.max("rows_count").alias("rows_count"),
        F.count_if(failed).alias("failed_tests"),
        F.count_if((F.col("failures") > 0) & (F.col("severity") == "warn")).alias("warnings"),
    ).withColumn("released", ~F.col("table_name").isin(list(held)))


def released_table(store: TableStore, name: str) -> DataFrame:
    """The last released state of a table."""
    record = F.max_by(F.struct("path", "columns"), "run")
    latest = store.read(RELEASES).where(F.col("table_name") == name).agg(record.alias("r")).first()["r"]
    if latest is None:
        raise LookupError(f"{name} has not been released yet")
    return store.spark.read.schema(StructType.fromJson(json.loads(latest["columns"]))).parquet(latest["path"])


def gated_release(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the star schema and marts and release the tables that pass their tests."""
    return build_and_release(Warehouse(spark, data_dir), store or TableStore.create(spark, "releases"))
