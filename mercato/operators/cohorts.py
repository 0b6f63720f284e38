"""Cohort analyses built on monthly activity: churn between periods, revenue
and value-weighted retention, cohort-over-cohort change and retention by state.

Every table here is keyed by (cohort month, period), which is bounded by the
time span squared, so windows over it are cheap; the person-level inputs are
reduced by aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import as_of_col, months_between_calendar, pct
from mercato.operators.customer import cohort_activity, person_cohorts


def period_churn(retention: DataFrame) -> DataFrame:
    """Per cohort and period 1..last period, the percentage of the previous
    period's active customers lost; missing periods count 0 active."""
    spans = retention.groupBy("cohort_month").agg(F.max("period_number").alias("_last"))
    grid = spans.select(
        "cohort_month", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("period_number")
    )
    filled = grid.join(
        retention.select("cohort_month", "period_number", "active_customers"),
        ["cohort_month", "period_number"], "left",
    ).withColumn("active_customers", F.coalesce("active_customers", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("cohort_month").orderBy("period_number")
    prev = F.lag("active_customers").over(w)
    return (
        filled.withColumn("previous_active", prev)
        .filter(F.col("period_number") >= 1)
        .select(
            "cohort_month", F.col("period_number").cast("int").alias("period_number"),
            "active_customers", "previous_active",
            pct(F.col("previous_active") - F.col("active_customers"), "previous_active").alias("period_churn_pct"),
        )
    )


def revenue_retention(customer_dim: DataFrame, enriched_orders: DataFrame, as_of) -> DataFrame:
    """Cohort revenue (payments) per period as a percentage of period 0."""
    cutoff = F.trunc(as_of_col(as_of), "month")
    orders = (
        enriched_orders.select(
            "customer_unique_id", F.trunc("order_date", "month").alias("order_month"), "total_payment_value"
        )
        .filter(F.col("order_month") < cutoff)
        .join(person_cohorts(customer_dim).select("customer_unique_id", "cohort_month"), "customer_unique_id")
        .withColumn("period_number", months_between_calendar("order_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "period_number")
        .agg(F.sum("total_payment_value").cast("decimal(20,2)").alias("revenue"))
    )
    base = orders.filter(F.col("period_number") == 0).select(
        "cohort_month", F.col("revenue").alias("_base")
    )
    return orders.join(base, "cohort_month", "left").select(
        "cohort_month", "period_number", "revenue", pct("revenue", "_base").alias("revenue_retention_pct")
    )


def value_weighted_retention(
    customer_dim: DataFrame, enriched_orders: DataFrame, retention: DataFrame, as_of
) -> DataFrame:
    """Lifetime value of a period's active people over that of the whole cohort."""
    active_value = (
        cohort_activity(customer_dim, enriched_orders, as_of)
        .groupBy("cohort_month", F.col("period_number").cast("int").alias("period_number"))
        .agg(F.sum("total_revenue").cast("decimal(20,2)").alias("active_value"))
    )
    cohort_value = person_cohorts(customer_dim).groupBy("cohort_month").agg(
        F.sum("total_revenue").cast("decimal(20,2)").alias("cohort_value")
    )
    return (
        retention.select("cohort_month", "period_number")
        .join(active_value, ["cohort_month", "period_number"], "left")
        .join(cohort_value, "cohort_month", "left")
        .select(
            "cohort_month", "period_number", "active_value", "cohort_value",
            pct("active_value", "cohort_value").alias("value_retention_pct"),
        )
    )


def cohort_comparison(retention: DataFrame) -> DataFrame:
    """Retention minus that of the latest earlier cohort with the same period."""
    w = Window.partitionBy("period_number").orderBy(F.col("cohort_month").asc_nulls_last())
    return retention.select(
        "cohort_month", "period_number", "retention_rate",
        F.lag("retention_rate").over(w).alias("previous_cohort_rate"),
    ).withColumn("rate_change", F.round(F.col("retention_rate") - F.col("previous_cohort_rate"), 2))


def segmented_retention(customer_dim: DataFrame, enriched_orders: DataFrame, as_of, by: str = "state") -> DataFrame:
    """Cohort retention with the person's ``by`` attribute as an extra key;
    a NULL attribute is its own group."""
    sizes = person_cohorts(customer_dim).groupBy(by, "cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = (
        cohort_activity(customer_dim, enriched_orders, as_of)
        .groupBy(by, "cohort_month", F.col("period_number").cast("int").alias("period_number"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, [active[by].eqNullSafe(sizes[by]), active["cohort_month"] == sizes["cohort_month"]]).select(
        active[by].alias(by), active["cohort_month"], "period_number", "active_customers", "cohort_size",
        pct("active_customers", "cohort_size").alias("retention_rate"),
    )


def seller_onboarding_curve(enriched_items: DataFrame) -> DataFrame:
    """Sellers, orders and revenue per joining quarter and months since the
    first sale. A seller counts in every month up to the last month with sales
    of any seller, also while idle."""
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    months = enriched_items.where("order_date IS NOT NULL").groupBy(
        "seller_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.count_distinct("order_id").alias("orders"), F.sum(value).alias("revenue"))
    joined = F.min("month").over(Window.partitionBy("seller_id"))  # one row per seller and month
    cells = months.withColumn("joined", joined).groupBy("joined", "month").agg(
        F.count(F.lit(1)).alias("active_sellers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # All sellers sell in their first month. From here on there is one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    reach = cells.withColumn("last", last).where("month = joined").select(
        "joined", F.col("active_sellers").alias("sellers"),
        F.explode(F.sequence("joined", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    totals = reach.join(cells, ["joined", "month"], "left").groupBy(
        F.concat(F.year("joined"), F.lit("-Q"), F.quarter("joined")).alias("joining_quarter"),
        months_between_calendar("month", "joined").alias("month_number"),
    ).agg(
        F.sum("sellers").alias("sellers"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("active_sellers", "bigint"), ("orders", "bigint"), ("revenue", "decimal(21,2)"))],
    )
    return totals.withColumns({
        "orders_per_seller": F.col("orders") / F.col("sellers"),
        "revenue_per_seller": F.col("revenue").cast("double") / F.col("sellers"),
    })
