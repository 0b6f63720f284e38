"""Customer marts: RFM segments, lifetime value, churn risk and cohort retention.

RFM and CLV need exact global quantiles over all buyers. They use
:func:`mercato.functions.ranking.global_rank`, which splits the buyers into
ordered key ranges instead of ranking them in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.config import Params
from mercato.functions.columns import (
    as_of_col, ladder, months_between_calendar, pct, safe_div, scalar, strict_least, value_col,
)
from mercato.functions.ids import with_short_ids
from mercato.functions.ranking import asc, desc, global_rank, with_ntile, with_ntiles
from mercato.operators.dimensions import buyers, customer_dimension
from mercato.session import checkpointed


def analysis_anchor(enriched_orders: DataFrame) -> Column:
    """The latest order date: "now" for recency-based marts (a scalar subquery)."""
    return scalar(enriched_orders, F.max("order_date"))


def rfm_segments(
    customer_dim: DataFrame, anchor: dt.date | Column, ranges: int | None = None
) -> DataFrame:
    base = buyers(customer_dim).select(
        "customer_unique_id",
        F.datediff(value_col(anchor), "last_order_date").alias("recency"),
        F.col("total_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )
    # Recency ranks descending (most recent gets 5); ties go by person id.
    scored = with_ntiles(
        base, "customer_unique_id",
        [("r_score", desc("recency")), ("f_score", asc("frequency")), ("m_score", asc("monetary"))],
        5, ranges,
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r <= 2) & (f >= 4) & (m >= 4), "Cant Lose Them")
        .when((r >= 3) & (f >= 4), "Loyal")
        .when((r >= 4) & f.isin(2, 3), "Potential Loyalists")
        .when((r >= 4) & (f == 1), "New Customers")
        .when(r.isin(2, 3) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Hibernating")
        .otherwise("Need Attention")
    )
    return scored.select(
        "customer_unique_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("combined_score"),
        segment.alias("rfm_segment"),
    )


def customer_lifetime_value(
    customer_dim: DataFrame,
    anchor: dt.date | Column,
    params: Params,
    ranges: int | None = None,
) -> DataFrame:
    """Exponential-decay CLV forecast with cohort and global fallbacks."""
    horizon = float(params.clv_horizon_days)
    base = buyers(customer_dim).select(
        "customer_unique_id",
        F.trunc("first_order_date", "month").alias("cohort_month"),
        "total_orders",
        F.col("total_revenue").alias("historical_clv"),
        "average_order_value",
        "customer_tenure_days",
        F.datediff(value_col(anchor), "last_order_date").alias("days_since_last_order"),
        F.datediff(value_col(anchor), "first_order_date").alias("customer_age_days"),
    )
    own_gap = F.when(
        F.col("total_orders") > 1, F.col("customer_tenure_days") / (F.col("total_orders") - 1)
    )
    # Per-cohort and global fallbacks: one row per first-order month, which is
    # bounded by the time span, so the join below is broadcast.
    cohort_avgs = base.groupBy("cohort_month").agg(
        F.avg(own_gap).alias("_cohort_gap"), F.avg("average_order_value").alias("_cohort_aov")
    )
    global_gap = scalar(base, F.avg(own_gap))
    global_aov = scalar(base, F.avg("average_order_value"))
    n = F.col("total_orders")
    gap = F.when(n > 1, own_gap).otherwise(F.col("_fb_gap"))
    lam = F.when(n > 1, safe_div(n - 1, "customer_tenure_days")).otherwise(safe_div(F.lit(1.0), F.col("_fb_gap")))
    # The global means apply to buyers whose cohort has no repeat buyer, and
    # to a NULL cohort month, which matches no cohort row.
    with_rates = base.join(F.broadcast(cohort_avgs), "cohort_month", "left").select(
        "*",
        F.coalesce("_cohort_gap", global_gap.cast("double")).alias("_fb_gap"),
        F.coalesce("_cohort_aov", global_aov.cast("double")).alias("_fb_aov"),
    ).select("*", gap.alias("gap"), lam.alias("lam"))
    p = F.exp(-F.col("lam") * F.col("days_since_last_order"))
    expected = strict_least(
        p * safe_div(F.lit(horizon), "gap"),
        F.col("total_orders") * 2.0 * safe_div(F.lit(horizon), "customer_age_days"),
    )
    aov = F.coalesce("average_order_value", "_fb_aov")
    forecast = with_rates.select(
        "*", p.alias("p"), expected.alias("expected"), (expected * aov).alias("future")
    ).withColumn(
        "predicted", F.col("historical_clv").cast("double") + F.coalesce("future", F.lit(0.0))
    ).withColumn("_clv_order", F.round("predicted", 6))
    scored = with_ntile(
        forecast, [asc("_clv_order"), asc("customer_unique_id")], 10, "clv_decile", ranges
    )
    decile = F.col("clv_decile")
    return scored.select(
        "customer_unique_id",
        "total_orders",
        "average_order_value",
        "customer_age_days",
        "days_since_last_order",
        F.round("gap", 2).alias("avg_days_between_purchases"),
        F.round("lam", 6).alias("purchase_rate_lambda"),
        F.round("p", 4).alias("purchase_probability"),
        F.round("expected", 2).alias("expected_future_purchases"),
        F.round("future", 2).alias("predicted_future_value"),
        "historical_clv",
        F.round("predicted", 2).alias("predicted_clv"),
        "clv_decile",
        F.when(decile == 10, "Platinum").when(decile >= 8, "Gold").when(decile >= 5, "Silver")
        .otherwise("Bronze").alias("clv_segment"),
    )


def churn_risk(customer_dim: DataFrame, anchor: dt.date | Column, params: Params) -> DataFrame:
    days = F.datediff(value_col(anchor), "last_order_date")
    status = (
        F.when(days > params.churned_days, "Churned")
        .when(days > params.at_risk_days, "At Risk")
        .when(days > params.cooling_days, "Cooling")
        .otherwise("Active")
    )
    base = buyers(customer_dim).select(
        "customer_unique_id", "last_order_date", "total_orders", "total_revenue", "average_rating",
        days.alias("days_since_last_order"),
        status.alias("churn_status"),
        F.col("customer_satisfaction_segment").alias("customer_nps_segment"),
        (F.col("total_orders") == 1).alias("is_single_purchaser"),
    )
    st, nps = F.col("churn_status"), F.col("customer_nps_segment")
    score = (
        F.when(st == "Churned", 40).when(st == "At Risk", 30).when(st == "Cooling", 15).otherwise(0)
        + F.when(F.col("is_single_purchaser"), 25).otherwise(0)
        + F.when(nps == "detractor", 20).when(nps == "unknown", 10).otherwise(0)
        + F.when(F.col("total_revenue") < params.churn_low_value, 15).otherwise(0)
    ).cast("int")
    return base.withColumn("churn_risk_score", score).withColumn(
        "churn_risk_segment",
        ladder("churn_risk_score", [(75, "Critical"), (50, "High"), (25, "Medium")], "Low"),
    )


def customer_dimension_from(customers: DataFrame, enriched_orders: DataFrame, params: Params) -> DataFrame:
    """The customer dimension over a subset of orders (an earlier snapshot)."""
    return customer_dimension(customers, enriched_orders, params)


def monthly_activity(enriched_orders: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Distinct (person, order month) before ``as_of``'s month."""
    cutoff = F.trunc(as_of_col(as_of), "month")
    return (
        enriched_orders.select("customer_unique_id", F.trunc("order_date", "month").alias("activity_month"))
        .filter(F.col("activity_month") < cutoff)
        .distinct()
    )


def person_cohorts(customer_dim: DataFrame) -> DataFrame:
    return buyers(customer_dim).select(
        "customer_unique_id",
        F.trunc("first_order_date", "month").alias("cohort_month"),
        "state",
        "total_revenue",
    )


def cohort_activity(customer_dim: DataFrame, enriched_orders: DataFrame, as_of) -> DataFrame:
    """(person, cohort month, period number) for every active month."""
    return (
        monthly_activity(enriched_orders, as_of)
        .join(person_cohorts(customer_dim), "customer_unique_id", "inner")
        .withColumn("period_number", months_between_calendar("activity_month", "cohort_month"))
    )


def cohort_retention(
    customer_dim: DataFrame, enriched_orders: DataFrame, cohort_dim: DataFrame, as_of
) -> DataFrame:
    people, orders = (with_short_ids(df, "customer_unique_id") for df in (customer_dim, enriched_orders))
    active = (
        cohort_activity(people, orders, as_of)
        .groupBy("cohort_month", "period_number")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohort_dim.select("cohort_month", "cohort_size")
    rate = F.lit(100.0) * safe_div("active_customers", "cohort_size")
    return active.join(F.broadcast(sizes), "cohort_month", "inner").select(
        "cohort_month",
        F.col("period_number").cast("int").alias("period_number"),
        "active_customers",
        "cohort_size",
        F.round(rate, 2).alias("retention_rate"),
        F.round(F.lit(100.0) - rate, 2).alias("churn_rate"),
    )


def tier_from_decile(decile) -> "F.Column":
    """CLV tiers from deciles: 10 Platinum, 8-9 Gold, 5-7 Silver, else Bronze."""
    d = F.col(decile) if isinstance(decile, str) else decile
    return F.when(d == 10, "Platinum").when(d >= 8, "Gold").when(d >= 5, "Silver").otherwise("Bronze")


def cohort_benchmark_clv(customer_dim: DataFrame, cohort_dim: DataFrame) -> DataFrame:
    """A buyer's value against the mean value of the first-order-month cohort."""
    expected = cohort_dim.select("cohort_month", F.col("avg_customer_value").alias("expected_ltv"))
    base = buyers(customer_dim).select(
        "customer_unique_id", "total_revenue", F.trunc("first_order_date", "month").alias("cohort_month")
    ).join(F.broadcast(expected), "cohort_month", "left")
    revenue = F.col("total_revenue").cast("double")
    predicted = F.when(F.col("expected_ltv").isNull(), revenue).otherwise(F.greatest(revenue, F.col("expected_ltv")))
    scored = with_ntile(
        base.withColumn("predicted_ltv", predicted),
        [asc("predicted_ltv"), asc("customer_unique_id")], 10, "ltv_decile",
    )
    return scored.select(
        "customer_unique_id", "total_revenue", "expected_ltv", "predicted_ltv",
        F.round(safe_div("total_revenue", "expected_ltv"), 2).alias("value_vs_cohort"),
        "ltv_decile", tier_from_decile("ltv_decile").alias("ltv_segment"),
    )


def simple_clv(customer_dim: DataFrame, lifespan_years: float = 3.0, margin: float = 0.3) -> DataFrame:
    """Order value x yearly purchase frequency x lifespan, and the acquisition
    budget that margin allows."""
    tenure_years = F.greatest(F.col("customer_tenure_days") / F.lit(365.0), F.lit(1.0))
    freq = F.col("total_orders") / tenure_years
    value = F.round(F.col("average_order_value") * freq * F.lit(float(lifespan_years)), 2)
    return buyers(customer_dim).select(
        "customer_unique_id", "average_order_value", freq.alias("purchase_frequency"),
        value.alias("simple_clv"),
        # The budget scales a 2-decimal amount by a decimal margin: done in
        # exact decimal arithmetic so that halves round up (204.675 -> 204.68).
        F.round(value.cast("decimal(20,2)") * F.lit(Decimal(str(margin))), 2).cast("double").alias("acquisition_budget"),
    )


def priority_outreach(churn: DataFrame, clv: DataFrame) -> DataFrame:
    """Critical-risk buyers in the Platinum or Gold tier, by predicted value."""
    targets = churn.filter(F.col("churn_risk_segment") == "Critical").select(
        "customer_unique_id", "churn_risk_score", "days_since_last_order"
    ).join(
        clv.filter(F.col("clv_segment").isin("Platinum", "Gold")).select(
            "customer_unique_id", "clv_segment", "predicted_clv"
        ),
        "customer_unique_id",
    )
    ranked = global_rank(targets, [desc("predicted_clv"), asc("customer_unique_id")], "rank", None)
    return ranked.select(
        "customer_unique_id", "churn_risk_score", "days_since_last_order", "clv_segment",
        "predicted_clv", F.col("rank").cast("int").alias("rank"),
    )


def winback_targets(churn: DataFrame, low_days: int = 91, high_days: int = 180) -> DataFrame:
    """Churned repeat buyers dormant between ``low_days`` and ``high_days``."""
    return churn.filter(
        (F.col("churn_status") == "Churned")
        & F.col("days_since_last_order").between(low_days, high_days)
        & (F.col("total_orders") > 1)
    ).select("customer_unique_id", "last_order_date", "total_orders", "total_revenue", "days_since_last_order")


def risk_band_summary(churn: DataFrame) -> DataFrame:
    return churn.groupBy("churn_risk_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.round(F.avg("churn_risk_score"), 2).alias("avg_score")
    )


def churn_transitions(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Per earlier risk band: its people and how many are Active now."""
    now = current.select("customer_unique_id", (F.col("churn_status") == "Active").alias("_active"))
    return (
        prior.select("customer_unique_id", F.col("churn_risk_segment").alias("prior_segment"))
        .join(now, "customer_unique_id", "left")
        .groupBy("prior_segment")
        .agg(F.count(F.lit(1)).alias("prior_customers"), F.count_if(F.col("_active")).alias("now_active"))
        .withColumn("reactivation_pct", pct("now_active", "prior_customers"))
    )


def engagement_decline(enriched_orders: DataFrame, anchor: dt.date | Column, window_days: int = 90) -> DataFrame:
    """Recent (the ``window_days`` days ending on the anchor) against earlier
    purchase rate and mean order value per known buyer with a dated order."""
    start = F.date_sub(value_col(anchor), window_days - 1)
    recent = F.col("order_date") >= start
    known = enriched_orders.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL")
    per = known.groupBy("customer_unique_id").agg(
        F.min("order_date").alias("_first"),
        F.count_if(recent).alias("recent_orders"),
        F.count_if(~recent).alias("historical_orders"),
        F.sum(F.when(recent, F.col("total_payment_value"))).alias("_recent_value"),
        F.sum(F.when(~recent, F.col("total_payment_value"))).alias("_historical_value"),
    )
    recent_rate = F.col("recent_orders") / F.lit(float(window_days))
    # A first order inside the window leaves no earlier orders: the rate is 0, not -0.
    historical_rate = safe_div("historical_orders", F.abs(F.datediff(start, "_first")))
    recent_aov = F.when(F.col("recent_orders") > 0, safe_div("_recent_value", "recent_orders"))
    historical_aov = F.when(F.col("historical_orders") > 0, safe_div("_historical_value", "historical_orders"))
    return per.select(
        "customer_unique_id", "recent_orders", "historical_orders",
        recent_rate.alias("recent_rate"), historical_rate.alias("historical_rate"),
        (recent_aov - historical_aov).alias("order_value_change"),
        (recent_rate < historical_rate).alias("is_declining"),
    )


HISTOGRAM_EDGES = {
    "value": [50.0, 100.0, 200.0, 500.0],
    "score": [20.0, 50.0, 80.0],
    "dormancy": [30.0, 60.0, 90.0, 180.0],
}


def _binned(df: DataFrame, measure: str, value_col: str, edges: list[float]) -> DataFrame:
    v = F.col(value_col).cast("double")
    index = F.lit(0)
    for e in edges:
        index = index + F.when(v >= e, 1).otherwise(0)
    low = F.element_at(F.array(*[F.lit(e) for e in edges]), index)
    return (
        df.filter(v.isNotNull())
        .groupBy(index.cast("int").alias("bin_index"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            F.lit(measure).alias("measure"), "bin_index",
            F.when(F.col("bin_index") > 0, F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("bin_index")))
            .cast("double").alias("bin_low"),
            "customers",
        )
    )


def customer_histograms(clv: DataFrame, churn: DataFrame) -> DataFrame:
    """Buyer counts in fixed lower-inclusive bins of value, risk score and dormancy."""
    parts = [
        _binned(clv, "value", "historical_clv", HISTOGRAM_EDGES["value"]),
        _binned(churn, "score", "churn_risk_score", HISTOGRAM_EDGES["score"]),
        _binned(churn, "dormancy", "days_since_last_order", HISTOGRAM_EDGES["dormancy"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def satisfaction_by_churn(churn: DataFrame) -> DataFrame:
    counts = churn.groupBy("churn_status", "customer_nps_segment").agg(F.count(F.lit(1)).alias("customers"))
    totals = churn.groupBy("churn_status").agg(F.count(F.lit(1)).alias("_status_total"))
    return counts.join(F.broadcast(totals), "churn_status").select(
        "churn_status", "customer_nps_segment", "customers",
        pct("customers", "_status_total").alias("share_pct"),
    )


def clv_by_cohort(clv: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Mean historical value per first-order month and the top decile's value."""
    cohorts = buyers(customer_dim).select(
        "customer_unique_id", F.trunc("first_order_date", "month").alias("cohort_month")
    )
    return (
        clv.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("historical_clv").cast("double")).alias("avg_historical_clv"),
            F.coalesce(
                F.sum(F.when(F.col("clv_decile") == 10, F.col("historical_clv"))), F.lit(0)
            ).cast("decimal(20,2)").alias("top_decile_value"),
        )
    )


def top_customers(customer_dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` buyers with the greatest lifetime revenue, ties by id.

    ``orderBy().limit()`` is planned as a distributed top-k: each task keeps
    its own best ``k`` and only those reach the final merge.
    """
    top = buyers(customer_dim).orderBy(F.col("total_revenue").desc(), F.col("customer_unique_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("customer_unique_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_unique_id", "total_orders", "total_revenue"
    )


def reactivation_rate(enriched_orders: DataFrame, gap_days: int = 90) -> DataFrame:
    """Per calendar month: buyers who ordered again more than ``gap_days``
    after their previous order, against buyers whose last order before the
    month started was that long ago.

    The previous order date comes from an exact global rank over
    (buyer, date) and an equi-join on rank - 1, not from a per-buyer window,
    so a buyer with a huge order history is not sorted in one task.
    """
    # Orders of an unknown person or without a date cannot be placed in a
    # buyer's history and are left out.
    days = (
        enriched_orders.select("customer_unique_id", "order_date")
        .filter(F.col("customer_unique_id").isNotNull() & F.col("order_date").isNotNull())
        .distinct()
    )
    ranked = global_rank(days, [asc("customer_unique_id"), asc("order_date")], "_r", None)
    prev = ranked.select(
        F.col("customer_unique_id").alias("_p_buyer"), (F.col("_r") + 1).alias("_r"),
        F.col("order_date").alias("prev_date"),
    )
    nxt = ranked.select(
        F.col("customer_unique_id").alias("_n_buyer"), (F.col("_r") - 1).alias("_r"),
        F.col("order_date").alias("next_date"),
    )
    linked = (
        ranked.join(prev, "_r", "left")
        .join(nxt, "_r", "left")
        .select(
            "customer_unique_id", "order_date",
            F.when(F.col("_p_buyer") == F.col("customer_unique_id"), F.col("prev_date")).alias("prev_date"),
            F.when(F.col("_n_buyer") == F.col("customer_unique_id"), F.col("next_date")).alias("next_date"),
        )
    )
    linked = checkpointed(linked)
    reactivations = (
        linked.filter(F.datediff("order_date", "prev_date") > gap_days)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reactivations"),
            F.count_distinct("customer_unique_id").alias("reactivated_customers"),
        )
    )
    last_month = scalar(linked, F.trunc(F.max("order_date"), "month"))
    # A buyer whose order dates are p then d (d open-ended for the last one) is
    # eligible in every month whose first day lies in (p + gap, d].
    first_eligible = F.add_months(F.trunc(F.date_add("order_date", gap_days), "month"), 1)
    last_eligible = F.coalesce(F.trunc("next_date", "month"), last_month)
    eligible = (
        linked.filter(first_eligible <= last_eligible)
        .select(
            "customer_unique_id",
            F.explode(F.sequence(first_eligible, last_eligible, F.expr("interval 1 month"))).alias("month"),
        )
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("eligible_customers"))
    )
    return reactivations.join(eligible, "month", "left").select(
        "month", "reactivations", "reactivated_customers",
        F.coalesce("eligible_customers", F.lit(0)).cast("bigint").alias("eligible_customers"),
        safe_div("reactivated_customers", "eligible_customers").alias("rate"),
    )
