"""Change-feed jobs: applying the order log to the stored snapshot, the
resulting differences and the status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import strip_ws
from mercato.operators import changes, restatement
from mercato.operators.asof import join_as_of
from mercato.operators.incremental import PARTITION, replace_rows, with_month
from mercato.plans.star import only_orders
from mercato.plans.warehouse import Warehouse
from mercato.sources.store import TableStore

SNAPSHOT = "orders_snapshot"
MONTH = "purchase_month"


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("order_purchase_timestamp", "yyyy-MM"))


def apply_order_log(snapshot: DataFrame, feed: DataFrame, store: TableStore) -> DataFrame:
    """Store the snapshot by purchase month, apply the log and rewrite only
    the months the log touches (old and new months of changed orders)."""
    store.replace(SNAPSHOT, _month(snapshot), partition_by=[MONTH])
    winners = changes.winning_records(changes.typed_feed(feed))
    remaining = _month(winners.filter(F.col("op") != "D").select(*changes.ORDER_COLUMNS))
    result = replace_rows(store, SNAPSHOT, MONTH, winners.select("order_id"), remaining)
    return result.select(*changes.ORDER_COLUMNS)


def order_change_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The order snapshot after applying the change log."""
    w = Warehouse(spark, data_dir)
    store = store or TableStore.create(spark, "order-changes")
    snapshot = changes.typed_snapshot(w.raw.order_headers)
    return apply_order_log(snapshot, w.raw.order_status_feed, store)


def order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes between the snapshot and the applied log."""
    w = Warehouse(spark, data_dir)
    old = changes.typed_snapshot(w.raw.order_headers)
    new = changes.apply_changes(old, w.raw.order_status_feed)
    return changes.snapshot_changes(old, new, "order_id")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each order's status, with a current flag."""
    return changes.status_history(Warehouse(spark, data_dir).raw.order_status_feed)


def review_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the status that its order had when it was answered."""
    w = Warehouse(spark, data_dir)
    reviews = w.reviews.select("review_id", "order_id", "score", "answer_date")
    history = changes.status_history(w.raw.order_status_feed)
    return join_as_of(reviews, "answer_date", history, "order_id").select(
        *reviews.columns, "version.order_status", F.col("version.valid_from").alias("status_since")
    )


FACTS, MONTHLY = "order_facts", "monthly_sales"
# Order times that the facts turn into calendar keys.
KEYED_DATES = ("order_date", "order_approved_at", "delivered_customer_date", "estimated_delivery_date")


def _calendar(w: Warehouse) -> tuple:
    """First and last order date of ``w``."""
    return tuple(w.orders.agg(F.min("order_date"), F.max("order_date")).first())


def _joins_or_leaves(day, old: tuple, new: tuple):
    """Whether a date lies in just one of two calendars."""
    inside = [F.coalesce(F.to_date(day).between(F.lit(a), F.lit(b)), F.lit(False)) for a, b in (old, new)]
    return inside[0] != inside[1]


def restate_sales(w: Warehouse, store: TableStore) -> DataFrame:
    """Carry the change feed of ``w`` through to the stored order facts and
    monthly sales; monthly totals before and after.

    Both tables are stored first if they are missing. Facts are then computed
    only for orders with changes, and for those whose date keys change because
    the calendar grew or shrank. Only their months are rewritten. A rerun
    gives the same tables and the same report.
    """
    if not store.exists(FACTS):
        facts = store.replace(FACTS, with_month(w.order_facts, "order_date"), partition_by=[PARTITION])
        store.replace(MONTHLY, restatement.monthly_totals(facts), partition_by=[PARTITION])
    feed = w.raw.order_status_feed
    headers = apply_order_log(changes.typed_snapshot(w.raw.order_headers), feed, store)
    changed = Warehouse(w.spark, w.data_dir, w.params, {**w.raw._cache, "order_headers": headers})
    old, new = _calendar(w), _calendar(changed)
    due = feed.select(strip_ws("order_id").alias("order_id"))
    if old != new:
        shifted = F.greatest(*[_joins_or_leaves(c, old, new) for c in KEYED_DATES])
        due = due.union(changed.orders.where(shifted).select("order_id"))
    due = store.replace("due_orders", due.where("order_id IS NOT NULL").distinct())

    def due_facts(name: str, state: Warehouse, calendar: tuple) -> DataFrame:
        ids = due.withColumnRenamed("order_id", "due_id")
        part = only_orders(state, state.raw.order_headers.join(ids, strip_ws("order_id") == F.col("due_id"), "left_semi"))
        return store.replace(name, with_month(part.pin(calendar_bounds=calendar).order_facts, "order_date"))

    before, after = due_facts("facts_before", w, old), due_facts("facts_after", changed, new)
    facts = replace_rows(store, FACTS, PARTITION, due, after)
    months = [r[0] for r in before.select(PARTITION).union(after.select(PARTITION)).distinct().collect()]
    touched = F.col(PARTITION).isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col(PARTITION).isNull()
    monthly = store.replace_partitions(MONTHLY, restatement.monthly_totals(facts.where(touched)), PARTITION, months)
    return restatement.restated_months(monthly, before, after)


def restated_sales(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Monthly sales before and after the change feed, with the orders it restates."""
    return restate_sales(Warehouse(spark, data_dir), store or TableStore.create(spark, "restated-sales"))
