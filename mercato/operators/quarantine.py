"""Loading under a data contract: rows that break a rule are kept apart, with
their reasons, and a row whose parent was kept apart follows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.quality import ORDER_STATUSES, PAYMENT_TYPES

# Per table: columns that must be filled, and the accepted values of others.
FILLED = {
    "order_headers": ("order_date",),
    "order_items": ("order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("payment_sequential", "payment_type", "payment_installments", "payment_value"),
}
ACCEPTED = {"order_headers": {"order_status": ORDER_STATUSES}, "order_payments": {"payment_type": PAYMENT_TYPES}}
LINE_NUMBER = {"order_items": "order_item_id", "order_payments": "payment_sequential"}


def with_reasons(
    df: DataFrame, filled=(), accepted: dict | None = None, parents: dict[str, DataFrame] | None = None,
    required_parents=(), unique: tuple = (),
) -> DataFrame:
    """``df`` with ``reasons``, the ascending names of the rules that a row breaks.

    ``null:COLUMN`` for a NULL in a ``filled`` column; ``value:COLUMN`` for a
    value outside the ``accepted`` ones; ``parent:COLUMN`` for a value absent
    from the first column of its table in ``parents`` (and for NULL, if the
    column is among ``required_parents``); ``copy`` for every row but the first
    with the same ``unique`` columns, where none of them is NULL.
    """
    columns = df.columns
    found = [F.when(F.col(c).isNull(), f"null:{c}") for c in filled]
    for c, values in (accepted or {}).items():
        found.append(F.when(~F.col(c).isin(list(values)), f"value:{c}"))
    if unique:
        # Rows without a whole key never share a partition's numbering.
        whole = F.lit(True)
        for c in unique:
            whole = whole & F.col(c).isNotNull()
        keyed = Window.partitionBy(*unique, F.when(~whole, F.xxhash64(*columns))).orderBy(*columns)
        df = df.withColumn("_copy", whole & (F.row_number().over(keyed) > 1))
        found.append(F.when(F.col("_copy"), "copy"))
    for c, parent in (parents or {}).items():
        keys = parent.select(F.col(parent.columns[0]).alias(f"_key_{c}")).where(F.col(f"_key_{c}").isNotNull()).distinct()
        df = df.join(keys, F.col(c) == F.col(f"_key_{c}"), "left")
        absent = F.col(f"_key_{c}").isNull()
        found.append(F.when(absent if c in required_parents else absent & F.col(c).isNotNull(), f"parent:{c}"))
    return df.select(*columns, F.array_sort(F.array_compact(F.array(*found))).alias("reasons"))


def judge_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with the reasons to quarantine them."""
    return with_reasons(
        orders, FILLED["order_headers"], ACCEPTED["order_headers"], {"customer_id": customers.select("customer_id")}
    )


def judge_items(items: DataFrame, loaded_orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Cleaned items with the reasons to quarantine them."""
    parents = {
        "order_id": loaded_orders.select("order_id"), "product_id": products.select("product_id"),
        "seller_id": sellers.select("seller_id"),
    }
    return with_reasons(
        items, FILLED["order_items"], parents=parents, required_parents=("order_id",), unique=("order_id", "order_item_id")
    )


def judge_payments(payments: DataFrame, loaded_orders: DataFrame) -> DataFrame:
    """Cleaned payments with the reasons to quarantine them."""
    return with_reasons(
        payments, FILLED["order_payments"], ACCEPTED["order_payments"], {"order_id": loaded_orders.select("order_id")},
        required_parents=("order_id",),
    )


def quarantined(table: str, judged: DataFrame) -> DataFrame:
    """The rows kept apart: table, order, line number and reasons."""
    line = F.col(LINE_NUMBER[table]) if table in LINE_NUMBER else F.lit(None)
    return judged.where(F.size("reasons") > 0).select(
        F.lit(table).alias("table_name"), "order_id", line.cast("int").alias("line_number"), "reasons"
    )
