"""Lifetime value and its reports on buyers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.config import Params
from mercato.operators import customer, measures

ANCHOR = dt.date(2018, 6, 1)


def _buyer(name, orders, revenue, first_days_ago, last_days_ago):
    """A buyer whose first and last orders lie so many days before the anchor."""
    first, last = (ANCHOR - dt.timedelta(days=d) for d in (first_days_ago, last_days_ago))
    return (name, orders, Decimal(revenue), revenue / orders if orders else None, first_days_ago - last_days_ago, first, last)


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        _buyer("regular", 3, 300, 150, 50),  # 2 January
        _buyer("one day", 2, 80, 130, 130),  # 22 January
        _buyer("single", 1, 100, 140, 140),  # 12 January
        _buyer("alone", 1, 40, 20, 20),  # May, without repeat buyers
        ("visitor", 0, Decimal(0), None, None, None, None),
    ]
    return spark.createDataFrame(
        rows,
        "customer_unique_id string, total_orders long, total_revenue decimal(20,2), average_order_value double, "
        "customer_tenure_days int, first_order_date date, last_order_date date",
    )


@pytest.fixture(scope="module")
def values(people):
    return customer.customer_lifetime_value(people, ANCHOR, Params()).cache()


def test_forecast_of_each_kind_of_buyer(values):
    found = {
        r.customer_unique_id: (
            r.avg_days_between_purchases, r.purchase_rate_lambda, r.purchase_probability, r.expected_future_purchases,
            r.predicted_future_value, r.predicted_clv,
        )
        for r in values.collect()
    }
    assert found == {
        # exp(-0.02 * 50) * 365 / 50 purchases of 100
        "regular": (50.0, 0.02, 0.3679, 2.69, 268.55, 568.55),
        # no time between the orders, so no rate
        "one day": (0.0, None, None, None, None, 80.0),
        # the cohort's mean gap of 25 days: exp(-0.04 * 140) * 365 / 25
        "single": (25.0, 0.04, 0.0037, 0.05, 5.4, 105.4),
        # the same gap from all repeat buyers: exp(-0.04 * 20) * 365 / 25 = 6.56 purchases of 40
        "alone": (25.0, 0.04, 0.4493, 6.56, 262.41, 302.41),
    }


def test_deciles_and_tiers(values):
    # Four buyers fill the first four tenths in order of value.
    assert {r.customer_unique_id: (r.clv_decile, r.clv_segment) for r in values.collect()} == {
        "one day": (1, "Bronze"), "single": (2, "Bronze"), "alone": (3, "Bronze"), "regular": (4, "Bronze"),
    }


def test_reports_on_lifetime_value(values, people, spark):
    tiered = values.withColumn("clv_segment", F.when(F.col("clv_decile") > 2, "Gold").otherwise("Silver")).withColumn(
        "clv_decile", F.when(F.col("clv_decile") == 4, 10).otherwise(F.col("clv_decile"))
    )
    report = {r.clv_segment: r for r in measures.clv_report(tiered).collect()}
    gold = report["Gold"]
    assert (gold.customers, gold.total_historical_clv, gold.avg_historical_clv, gold.segment_pct) == (2, Decimal(340), 170.0, 0.5)
    assert gold.total_predicted_clv == pytest.approx(870.96) and gold.historical_revenue_pct == pytest.approx(340 / 520)

    cohorts = {r.cohort_month.month: tuple(r)[1:] for r in customer.clv_by_cohort(tiered, people).collect()}
    assert cohorts == {1: (3, 160.0, Decimal(300)), 5: (1, 40.0, Decimal(0))}

    churn = spark.createDataFrame(
        [("regular", "Critical", 90, 50), ("alone", "Critical", 80, 20), ("single", "Critical", 75, 140), ("one day", "Low", 0, 130)],
        "customer_unique_id string, churn_risk_segment string, churn_risk_score int, days_since_last_order int",
    )
    outreach = customer.priority_outreach(churn, tiered).collect()
    assert sorted((r["rank"], r.customer_unique_id, r.predicted_clv) for r in outreach) == [(1, "regular", 568.55), (2, "alone", 302.41)]

    bins = [r for r in customer.customer_histograms(tiered, churn).collect() if r.customers]
    assert sum(r.customers for r in bins) == 12
    # Values 300, 80, 100 and 40 in bins that start at 200, 50, 100 and 0.
    assert sorted(r.customers for r in bins if r.measure == "value") == [1, 1, 1, 1]
