"""Customer jobs: RFM, lifetime value, churn, cohorts and the analyses and
reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import backtest, cohorts, customer, drivers, lifetime, measures
from mercato.operators import active_buyers as activity
from mercato.plans.warehouse import Warehouse
from mercato.session import checkpointed
from mercato.sources.store import TableStore


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles and one of eight segments per buyer."""
    return Warehouse(spark, data_dir).rfm


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential-decay CLV forecast with deciles and tiers per buyer."""
    return Warehouse(spark, data_dir).clv


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dormancy status, additive 0-100 risk score and band per buyer."""
    return Warehouse(spark, data_dir).churn


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort active in each later month."""
    return Warehouse(spark, data_dir).cohort_retention


def period_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and period, the percentage of last period's actives lost."""
    return cohorts.period_churn(Warehouse(spark, data_dir).cohort_retention)


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort revenue per period as a percentage of the first month's."""
    w = Warehouse(spark, data_dir)
    return cohorts.revenue_retention(w.customer_dim, w.enriched_orders, w.params.as_of)


def value_weighted_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value of active people over that of the whole cohort."""
    w = Warehouse(spark, data_dir)
    return cohorts.value_weighted_retention(w.customer_dim, w.enriched_orders, w.cohort_retention, w.params.as_of)


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention minus the previous cohort's at the same period."""
    return cohorts.cohort_comparison(Warehouse(spark, data_dir).cohort_retention)


def segmented_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention split by the buyer's state."""
    w = Warehouse(spark, data_dir)
    return cohorts.segmented_retention(w.customer_dim, w.enriched_orders, w.params.as_of, "state")


def cohort_benchmark_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer value against the cohort mean, with decile and tier."""
    w = Warehouse(spark, data_dir)
    return customer.cohort_benchmark_clv(w.customer_dim, w.cohort_dim)


def simple_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value x frequency x a three-year lifespan, and an acquisition budget."""
    return customer.simple_clv(Warehouse(spark, data_dir).customer_dim)


def priority_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical-risk Platinum and Gold buyers by predicted value."""
    w = Warehouse(spark, data_dir)
    return customer.priority_outreach(w.churn, w.clv)


def winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned repeat buyers dormant 91 to 180 days."""
    return customer.winback_targets(Warehouse(spark, data_dir).churn)


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and mean score per churn risk band."""
    return customer.risk_band_summary(Warehouse(spark, data_dir).churn)


TRANSITION_CUTOFF = dt.date(2018, 4, 30)


def churn_transitions(spark: SparkSession, data_dir: str, cutoff: dt.date = TRANSITION_CUTOFF) -> DataFrame:
    """Per risk band as of ``cutoff``, how many of its buyers are Active now."""
    w = Warehouse(spark, data_dir)
    earlier = w.enriched_orders.filter(F.col("order_date") <= F.lit(cutoff))
    prior_dim = customer.customer_dimension_from(w.customers, earlier, w.params)
    prior_anchor = customer.analysis_anchor(earlier)
    prior = customer.churn_risk(prior_dim, prior_anchor, w.params)
    return customer.churn_transitions(prior, w.churn)


def engagement_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent against historical purchase rate and order value per buyer."""
    w = Warehouse(spark, data_dir)
    return customer.engagement_decline(w.enriched_orders, w.anchor)


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer counts in fixed bins of value, risk score and dormancy."""
    w = Warehouse(spark, data_dir)
    return customer.customer_histograms(w.clv, w.churn)


def satisfaction_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction mix within each churn status."""
    return customer.satisfaction_by_churn(Warehouse(spark, data_dir).churn)


def clv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean historical value per cohort and the top decile's value."""
    w = Warehouse(spark, data_dir)
    return customer.clv_by_cohort(w.clv, w.customer_dim)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 buyers with the greatest lifetime revenue."""
    return customer.top_customers(Warehouse(spark, data_dir).customer_dim, 100)


def reactivation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly buyers returning after more than 90 days, against those eligible."""
    return customer.reactivation_rate(Warehouse(spark, data_dir).enriched_orders, 90)


def bgnbd_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """BG/NBD and Gamma-Gamma forecast of purchases and value over 365 days."""
    w = Warehouse(spark, data_dir)
    return lifetime.bgnbd_clv(w.enriched_orders, w.anchor, 365)


def rfm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, revenue and averages per RFM segment with the playbook, largest first."""
    w = Warehouse(spark, data_dir)
    return measures.rfm_report(w.rfm, w.raw.segment_playbook)


def clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical and predicted value per CLV tier."""
    return measures.clv_report(Warehouse(spark, data_dir).clv)


def churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, dormancy, score and revenue at stake per churn status."""
    return measures.churn_report(Warehouse(spark, data_dir).churn)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-by-period retention grid and the blended curve."""
    return measures.retention_matrix(Warehouse(spark, data_dir).cohort_retention)


def repeat_purchase_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single and repeat buyers per order year."""
    return measures.repeat_purchase_kpis(Warehouse(spark, data_dir).facts_with_buyer)


def retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention cards: cohorts, sizes, overall and period 1, 3 and 6 retention."""
    return measures.retention_kpis(Warehouse(spark, data_dir).cohort_retention)


def repeat_purchase_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How features of a buyer's first order change the odds that they return."""
    w = Warehouse(spark, data_dir)
    return drivers.purchase_drivers(drivers.first_orders(w.facts_with_buyer, w.payments, w.anchor))


def active_buyers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """About how many buyers ordered in the 7, 28, 90 and 365 days up to each day."""
    w = Warehouse(spark, data_dir)
    summaries = activity.store_summaries(store or TableStore.create(spark, "active-buyers"), w.enriched_orders)
    return activity.active_buyers(summaries, w.calendar)


def score_backtest(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """The customer scores of ``days`` days before the last order, next to what buyers did since."""
    w = Warehouse(spark, data_dir)
    orders = checkpointed(w.enriched_orders.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL"))
    origin = F.date_sub(customer.analysis_anchor(orders), days)
    past = Warehouse(spark, data_dir).pin(enriched_orders=orders.where(F.col("order_date") <= origin))
    past.pin(customer_dim=checkpointed(past.customer_dim))
    return backtest.score_backtest(past.rfm, past.churn, past.clv, orders, origin)
