"""Calendar, facts and retention on single cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.config import Params
from mercato.operators import customer, dimensions, facts

D = dt.date


def test_calendar_around_new_year(spark):
    orders = spark.createDataFrame([("1", D(2016, 12, 31)), ("2", D(2017, 1, 2))], "order_id string, order_date date")
    days = {r.date: r for r in dimensions.calendar_dimension(orders, D(2017, 2, 1)).collect()}
    assert sorted(days) == [D(2016, 12, 31), D(2017, 1, 1), D(2017, 1, 2)]
    sunday = days[D(2017, 1, 1)]  # still in the last ISO week of 2016
    assert (sunday.date_key, sunday.iso_year, sunday.iso_year_week, sunday.year_week) == (20170101, 2016, "2016-W52", "52-2017")
    assert (sunday.day_of_week, sunday.iso_day_of_week, sunday.is_weekend) == (0, 7, True)
    assert (sunday.day_offset, sunday.month_offset, sunday.year_offset) == (-31, -1, 0)
    assert (sunday.week_start_date, days[D(2017, 1, 2)].week_start_date) == (D(2016, 12, 26), D(2017, 1, 2))


def _enriched(spark, rows):
    """Orders as (id, person, order date, delivery time); other columns are alike."""
    full = [
        (o, p, "delivered", day, dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 3), at, D(2018, 1, 10), Decimal(10), Decimal(2), 1, Decimal(12), 1, 4.0)
        for o, p, day, at in rows
    ]
    return spark.createDataFrame(
        full,
        "order_id string, customer_unique_id string, order_status string, order_date date, order_approved_at timestamp_ntz, "
        "delivered_carrier_date timestamp_ntz, delivered_customer_date timestamp_ntz, estimated_delivery_date date, "
        "total_price decimal(10,2), total_freight_value decimal(10,2), payment_count long, total_payment_value decimal(10,2), "
        "review_count long, avg_score double",
    )


def test_order_facts_of_late_and_undelivered_orders(spark):
    orders = _enriched(spark, [
        ("on the day", "a", D(2018, 1, 1), dt.datetime(2018, 1, 10, 10)),
        ("at midnight", "a", D(2018, 1, 1), dt.datetime(2018, 1, 10)),
        ("never", "b", D(2018, 1, 1), None),
        ("after the end", "b", D(2018, 1, 1), dt.datetime(2018, 3, 1)),
    ])
    found = {r.order_id: r for r in facts.order_facts(orders, (D(2018, 1, 1), D(2018, 1, 31))).collect()}
    assert {k: r.is_on_time_delivery for k, r in found.items()} == {
        "on the day": False, "at midnight": True, "never": False, "after the end": False,
    }
    assert {k: r.delivery_date_key for k, r in found.items()} == {
        "on the day": 20180110, "at midnight": 20180110, "never": None, "after the end": None,
    }
    row = found["on the day"]
    assert (row.delivery_days, row.fulfillment_days, row.shipping_transit_days, row.gross_order_value) == (9, 8, 7, Decimal(12))
    assert row.customer_key == found["at midnight"].customer_key != found["never"].customer_key


def test_retention_of_two_january_buyers(spark):
    orders = _enriched(spark, [("1", "a", D(2018, 1, 5), None), ("2", "b", D(2018, 1, 9), None), ("3", "a", D(2018, 3, 2), None)])
    orders = orders.selectExpr("*", "4L AS total_score")
    people = spark.createDataFrame(
        [(c, p, "00001", "Town", "AA") for c, p in (("1", "a"), ("2", "b"), ("3", "nobody"))],
        "customer_id string, customer_unique_id string, zip_code string, city string, state string",
    )
    dim = dimensions.customer_dimension(people, orders, Params(as_of=D(2018, 4, 1)))
    assert {r.customer_unique_id: (r.total_orders, r.customer_segment) for r in dim.collect()} == {
        "a": (2, "returning"), "b": (1, "new"), "nobody": (0, "prospect"),
    }
    cohorts = dimensions.cohort_dimension(dim)
    found = customer.cohort_retention(dim, orders, cohorts, D(2018, 4, 1)).collect()
    assert {(r.cohort_month, r.period_number): r.retention_rate for r in found} == {(D(2018, 1, 1), 0): 100.0, (D(2018, 1, 1), 2): 50.0}
