"""Time analyses over the daily revenue series: trend labels, anomalies,
weekday seasonality and period-over-period comparison.

Inputs have one row per calendar day, so global windows here are bounded by
the number of days, not by order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import safe_div


def growth_pct(current, prior) -> F.Column:
    """100 * (current - prior) / prior rounded to 2; NULL on a zero or NULL prior."""
    c = F.col(current) if isinstance(current, str) else current
    p = F.col(prior) if isinstance(prior, str) else prior
    return F.round(F.lit(100.0) * safe_div(c - p, p), 2)


def revenue_trend_label(daily: DataFrame) -> DataFrame:
    """Growing, Declining or Flat by the sign of year-over-year growth."""
    yoy = growth_pct("total_revenue", "revenue_prev_year")
    return daily.select("date", "total_revenue", yoy.alias("yoy_pct")).withColumn(
        "trend",
        F.when(F.col("yoy_pct") > 0, "Growing").when(F.col("yoy_pct") < 0, "Declining").otherwise("Flat"),
    )


def revenue_anomalies(daily: DataFrame, k: float = 1.5) -> DataFrame:
    """Days whose gross revenue exceeds ``k`` times the 7-day mean revenue
    (freight only in the numerator)."""
    ratio = safe_div("gross_revenue", "rolling_avg_revenue_7d")
    return (
        daily.select("date", "gross_revenue", "rolling_avg_revenue_7d", ratio.alias("_ratio"))
        .filter(F.col("_ratio") > k)
        .select("date", "gross_revenue", "rolling_avg_revenue_7d", F.round("_ratio", 2).alias("ratio"))
    )


def weekday_seasonality(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean daily revenue and orders per (month, weekday) and per weekday
    (month NULL); empty days count as zero."""
    days = daily.select("date", "total_revenue", "total_orders").join(
        calendar.select("date", "month", "day_of_week"), "date"
    )
    aggs = [
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_revenue"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_orders"),
    ]
    by_month = days.groupBy("month", "day_of_week").agg(*aggs)
    overall = days.groupBy("day_of_week").agg(*aggs).select(
        F.lit(None).cast("int").alias("month"), "day_of_week", "days", "avg_revenue", "avg_orders"
    )
    return by_month.unionByName(overall)


PERIOD_GRAINS = ("week", "month", "quarter")


def period_comparison(daily: DataFrame) -> DataFrame:
    """Revenue, orders and order value of each ISO week, month and quarter
    against the previous period of the same grain."""
    parts = []
    for grain in PERIOD_GRAINS:
        start = F.date_trunc(grain, "date").cast("date")
        totals = daily.groupBy(start.alias("period_start")).agg(
            F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("total_orders").cast("bigint").alias("orders"),
        )
        w = Window.orderBy("period_start")
        parts.append(
            totals.select(
                F.lit(grain).alias("grain"), "period_start", "revenue", "orders",
                safe_div("revenue", "orders").alias("aov"),
                F.lag("revenue").over(w).alias("prior_revenue"),
                F.lag("orders").over(w).alias("prior_orders"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    prior_aov = safe_div("prior_revenue", "prior_orders")
    return out.select(
        "grain", "period_start", "revenue", "orders", "aov", "prior_revenue", "prior_orders",
        growth_pct("revenue", "prior_revenue").alias("revenue_growth_pct"),
        growth_pct(F.col("aov"), prior_aov).alias("aov_growth_pct"),
    )
