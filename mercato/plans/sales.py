"""Sales jobs: funnel, daily revenue series, Pareto classes, payments, time
analyses, delivery analyses and the sales measures and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import cohorts, delivery, finance, forecast, loyalty, measures, regions, trends
from mercato.plans.warehouse import Warehouse


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly five-stage order funnel."""
    return Warehouse(spark, data_dir).funnel


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily revenue with prior periods, moving averages and running totals."""
    return Warehouse(spark, data_dir).daily_revenue


def revenue_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full daily time-series mart for orders, revenue and order value."""
    return Warehouse(spark, data_dir).time_series


def pareto_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by revenue with ABC classes."""
    return Warehouse(spark, data_dir).pareto_products


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment volume, value and instalments per type and month."""
    return Warehouse(spark, data_dir).payment_analysis


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and revenue per ABC class, with shares."""
    return finance.pareto_summary(Warehouse(spark, data_dir).pareto_products)


def pareto_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of buyers by lifetime revenue."""
    return Warehouse(spark, data_dir).pareto_customers.select(
        "customer_unique_id", "total_revenue", F.col("revenue_rank").cast("bigint"),
        "cumulative_revenue_pct", "pareto_segment",
    )


def pareto_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of sellers by revenue."""
    return Warehouse(spark, data_dir).pareto_sellers.select(
        "seller_id", "total_revenue", F.col("revenue_rank").cast("bigint"), "cumulative_revenue_pct",
        "pareto_segment",
    )


def pareto_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class A products against all products per category."""
    return finance.pareto_category_mix(Warehouse(spark, data_dir).pareto_products)


def pareto_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class A products bought by class A buyers: orders and item revenue."""
    w = Warehouse(spark, data_dir)
    return finance.pareto_cross(w.enriched_items, w.enriched_orders, w.pareto_products, w.pareto_customers)


def revenue_trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing, Declining or Flat per day by year-over-year revenue growth."""
    return trends.revenue_trend_label(Warehouse(spark, data_dir).daily_revenue)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose gross revenue exceeds 1.5 times the 7-day mean revenue."""
    return trends.revenue_anomalies(Warehouse(spark, data_dir).daily_revenue, 1.5)


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue per weekday and per month and weekday."""
    w = Warehouse(spark, data_dir)
    return trends.weekday_seasonality(w.daily_revenue, w.calendar)


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week, month and quarter against the period before."""
    return trends.period_comparison(Warehouse(spark, data_dir).daily_revenue)


def funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change in the overall delivery rate."""
    return delivery.funnel_trend(Warehouse(spark, data_dir).funnel)


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage with the largest drop-off each month."""
    return delivery.funnel_bottleneck(Warehouse(spark, data_dir).funnel)


def delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each month's mean delivery time met 14 days."""
    return delivery.delivery_sla(Warehouse(spark, data_dir).funnel, 14.0)


def funnel_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed and delivered orders and the delivery rate per buyer state."""
    return delivery.funnel_by_dimension(Warehouse(spark, data_dir).enriched_orders, "state")


def delivery_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per delivery-time band."""
    return delivery.delivery_time_distribution(Warehouse(spark, data_dir).order_facts)


def funnel_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period waterfall from placed to delivered orders."""
    return delivery.funnel_waterfall(Warehouse(spark, data_dir).funnel)


def review_delivery_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review score against delivery lateness."""
    w = Warehouse(spark, data_dir)
    return delivery.review_delivery_correlation(w.order_facts, w.enriched_orders)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite seller score from speed, reviews and volume."""
    w = Warehouse(spark, data_dir)
    return delivery.seller_scorecard(w.seller_dim, w.enriched_items, w.order_facts)


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive sales measures per order month."""
    return measures.monthly_sales_kpis(Warehouse(spark, data_dir).facts_with_buyer)


def period_over_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and buyers against a month and a year before."""
    return measures.period_over_period_kpis(Warehouse(spark, data_dir).facts_with_buyer)


def period_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily year-, quarter-, month-to-date and cumulative revenue."""
    w = Warehouse(spark, data_dir)
    return measures.period_to_date_revenue(w.order_facts, w.calendar)


def delivery_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders by delivery month."""
    return measures.delivery_date_revenue(Warehouse(spark, data_dir).order_facts)


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period funnel totals and mean monthly rates."""
    return measures.funnel_report(Warehouse(spark, data_dir).funnel)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and top-20% concentration per category."""
    return measures.product_report(Warehouse(spark, data_dir).pareto_products)


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with moving averages, quarter-to-date revenue and growth."""
    return measures.trend_report(Warehouse(spark, data_dir).time_series)


def time_series_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue cards from the daily series: sums, mean moving averages and growth."""
    return measures.time_series_kpis(Warehouse(spark, data_dir).time_series)


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten buyers, at-risk buyers, categories, product pairs and states."""
    w = Warehouse(spark, data_dir)
    return measures.leaderboards(w.buyers, w.churn, w.category_performance, w.market_basket, w.geo_performance, 10)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders, buyers, order value and the top category."""
    w = Warehouse(spark, data_dir)
    return measures.executive_summary(w.facts_with_buyer, w.category_performance)


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 sellers with the greatest revenue, with on-time rate and review."""
    w = Warehouse(spark, data_dir)
    return measures.seller_leaderboard(
        w.seller_dim, delivery.seller_scorecard(w.seller_dim, w.enriched_items, w.order_facts), 100
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures by month, state, segment and cohort with all subtotals."""
    w = Warehouse(spark, data_dir)
    return measures.sales_cube(w.facts_with_buyer, w.customer_dim)


def report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-report figures of the product, geography and trend pages."""
    w = Warehouse(spark, data_dir)
    return measures.report_cards(w.pareto_products, w.geo_performance, w.daily_revenue)


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, lateness, distance and freight per lane between states."""
    w = Warehouse(spark, data_dir)
    return regions.delivery_lanes(w.enriched_items, w.enriched_orders, w.geolocation)


def seller_rating_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and returning buyers per seller, with their correlation."""
    w = Warehouse(spark, data_dir)
    return loyalty.seller_rating_loyalty(w.enriched_items, w.enriched_orders)


FORECAST_ORIGIN = dt.date(2018, 7, 31)


def revenue_forecast(spark: SparkSession, data_dir: str, origin: dt.date = FORECAST_ORIGIN) -> DataFrame:
    """Daily revenue expected in the four weeks after ``origin``, next to what was sold."""
    return forecast.revenue_forecast(Warehouse(spark, data_dir).daily_revenue, origin)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, order value and item prices per month, reconciled."""
    w = Warehouse(spark, data_dir)
    return finance.revenue_bridge(w.payments, w.orders, w.enriched_orders)


FREE_FREIGHT_LIMITS = list(range(50, 501, 50))


def freight_free_threshold(spark: SparkSession, data_dir: str, limits: list[int] = FREE_FREIGHT_LIMITS) -> DataFrame:
    """Orders and order value on either side of candidate limits for free freight."""
    return finance.freight_free_threshold(Warehouse(spark, data_dir).enriched_orders, limits)


def seller_onboarding_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders of sellers by months since their first sale, per joining quarter."""
    return cohorts.seller_onboarding_curve(Warehouse(spark, data_dir).enriched_items)


def delivery_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest delivery promise per lane that 95 percent of shipments would have kept."""
    w = Warehouse(spark, data_dir)
    return regions.delivery_promise(w.enriched_items, w.enriched_orders)


def product_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and funnel measures by month, category and both states, with all subtotals."""
    w = Warehouse(spark, data_dir)
    return measures.product_funnel_cube(w.enriched_items, w.enriched_orders)
