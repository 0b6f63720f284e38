"""What changed orders do to months that were already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.incremental import PARTITION

MONEY = "decimal(20,2)"
TOTALS = ("orders", "delivered", "revenue")


def monthly_totals(order_facts: DataFrame) -> DataFrame:
    """Orders, delivered orders and revenue per order month."""
    return order_facts.groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"),
        F.coalesce(F.sum("total_payment_value"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def restated_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per order month, the orders that exist in one state only or differ in
    date, status or delivery days. An order that moves counts in both months."""
    facts = F.struct("order_date", "order_status", "delivery_days", PARTITION)
    old = before.select("order_id", facts.alias("old"))
    new = after.select("order_id", facts.alias("new"))
    states = F.filter(F.array("old", "new"), lambda s: s.isNotNull())
    return (
        old.join(new, "order_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.explode(F.array_distinct(F.transform(states, lambda s: s[PARTITION]))).alias(PARTITION))
        .groupBy(PARTITION).agg(F.count(F.lit(1)).alias("restated_orders"))
    )


def restated_months(monthly: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly totals before and after a change.

    ``monthly`` holds the totals after it; ``before`` and ``after`` hold the
    facts of the orders that it may have touched. All other orders count alike
    in both states, so the earlier totals follow without reading them again.
    """

    def part(totals: DataFrame, in_before: int, in_after: int) -> DataFrame:
        columns = [(F.col(c) * sign).alias(f"{c}_{state}") for state, sign in (("before", in_before), ("after", in_after)) for c in TOTALS]
        return totals.select(PARTITION, *columns, F.lit(0).cast("bigint").alias("restated_orders"))

    def total(column: str) -> Column:
        return F.sum(column).cast(MONEY if column.startswith("revenue") else "bigint").alias(column)

    restated = restated_orders(before, after)
    zeros = [F.lit(0).alias(f"{c}_{state}") for state in ("before", "after") for c in TOTALS]
    parts = part(monthly, 1, 1).union(part(monthly_totals(before), 1, 0)).union(part(monthly_totals(after), -1, 0))
    columns = [f"{c}_{state}" for c in TOTALS for state in ("before", "after")]
    return (
        parts.unionByName(restated.select(PARTITION, *zeros, "restated_orders"))
        .groupBy(F.col(PARTITION).alias("year_month"))
        .agg(*[total(c) for c in (*columns, "restated_orders")])
        .where("orders_before > 0 OR orders_after > 0")
    )
