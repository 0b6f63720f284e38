"""Data-test jobs over raw sources, staging tables and built marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import quality, quarantine
from mercato.plans.star import build_warehouse
from mercato.plans.warehouse import Warehouse
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.store import TableStore


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and uniqueness tests on the raw sources."""
    w = Warehouse(spark, data_dir)
    return quality.source_tests({name: w.raw[name] for name in RAW_SCHEMAS if name != "order_status_feed"})


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows without a parent, per declared relationship."""
    return quality.orphan_references(Warehouse(spark, data_dir).staging())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated single and composite keys in the cleaned tables."""
    return quality.duplicate_keys(Warehouse(spark, data_dir).staging())


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted lists for status, payment type and score."""
    w = Warehouse(spark, data_dir)
    return quality.accepted_values_check(w.orders, w.payments, w.reviews)


def mart_expression_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level rules on the order facts, cohort retention and churn risk."""
    w = Warehouse(spark, data_dir)
    return quality.mart_expression_tests(
        {"order_facts": w.order_facts, "cohort_retention": w.cohort_retention, "churn_risk": w.churn}
    )


def full_test_suite(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every declared test on sources, staging tables, dimensions and marts,
    with severity and status per test. The models are built and stored once,
    and the tests read the stored tables."""
    w = Warehouse(spark, data_dir)
    stored, _ = build_warehouse(w, store or TableStore.create(spark, "tests"))
    raw = {f"raw_{name}": w.raw[name] for name in RAW_SCHEMAS if name != "order_status_feed"}
    source = [
        quality.Rule(f"raw_{r.model}", r.column, r.kind) for r in quality.source_rules()
    ]
    tables = {**raw, **w.staging(), **stored}
    return quality.run_rules(source + quality.staging_rules() + quality.model_rules(), tables)


def load_with_quarantine(w: Warehouse, store: TableStore) -> DataFrame:
    """Load the orders, items and payments of ``w`` that meet the data contract
    as ``loaded_<table>`` and store the others, with reasons, as ``quarantine``,
    which is returned. A rerun on the same store replaces all of them."""

    def load(table: str, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
        judged = store.replace(f"judged_{table}", judged)
        loaded = store.replace(f"loaded_{table}", judged.where(F.size("reasons") == 0).drop("reasons"))
        return loaded, quarantine.quarantined(table, judged)

    orders, kept_apart = load("order_headers", quarantine.judge_orders(w.orders, w.customers))
    _, items = load("order_items", quarantine.judge_items(w.order_items, orders, w.products, w.sellers))
    _, payments = load("order_payments", quarantine.judge_payments(w.payments, orders))
    return store.replace("quarantine", kept_apart.unionByName(items).unionByName(payments))


def quarantine_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows of orders, items and payments that break the data contract, after
    loading the others."""
    return load_with_quarantine(Warehouse(spark, data_dir), store or TableStore.create(spark, "quarantine"))
