"""Regional, loyalty and cube measures on small cases worked out by hand.

All orders and people are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import loyalty, measures, regions

D = dt.date
ORDERS = (
    "order_id string, customer_unique_id string, order_status string, order_date date, delivered_customer_date timestamp_ntz, "
    "estimated_delivery_date date, state string, zip_code string, avg_score double"
)
ITEMS = (
    "order_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2), seller_state string, "
    "seller_zip_code string, product_category_english string"
)


def _order(order_id, person, day, state="AA", zip_code="1", delivered=None, score=None, status="delivered"):
    at = dt.datetime.combine(delivered, dt.time(10)) if delivered else None
    return (order_id, person, status, day, at, D(2018, 1, 10), state, zip_code, score)


def _item(order_id, seller="s", price="10", freight="1", state="SS", zip_code="9", category="toys"):
    return (order_id, seller, Decimal(price) if price else None, Decimal(freight), state, zip_code, category)


def test_state_migration(spark):
    headers = spark.createDataFrame(
        [("1", "a1", "2018-01-01 10:00:00"), ("2", "a2", "2018-01-02 10:00:00"), ("3", "a1", "2018-01-03 10:00:00"),
         ("4", "b1", "2018-01-01 10:00:00"), ("5", "b2", "2018-01-01 10:00:00"), ("6", "c1", "2018-01-01 10:00:00"),
         ("7", "c2", None), ("8", "d1", "2018-01-05 10:00:00"), ("9", "gone", "2018-01-05 10:00:00")],
        "order_id string, customer_id string, order_purchase_timestamp string",
    )
    customers = spark.createDataFrame(
        [("a1", "a", "XX"), ("a2", "a", "YY"), ("b1", "b", "XX"), ("b2", "b", "YY"), ("c1", "c", "XX"), ("c2", "c", "YY"),
         ("d1", None, "XX")],
        "customer_id string, customer_unique_id string, state string",
    )
    # a went to YY and came back; b ordered twice at once, the larger order id last.
    found = {tuple(r) for r in regions.customer_state_migration(headers, customers).collect()}
    assert found == {("YY", "XX", 1), ("XX", "YY", 1)}


def test_delivery_lanes(spark):
    orders = spark.createDataFrame([
        _order("1", "a", D(2018, 1, 1), delivered=D(2018, 1, 5)),
        _order("2", "b", D(2018, 1, 1), delivered=D(2018, 1, 11), zip_code="no point"),
        _order("3", "c", D(2018, 1, 1)),
        _order("4", "d", D(2018, 1, 1), delivered=D(2018, 1, 5), status="canceled"),
    ], ORDERS)
    items = spark.createDataFrame([_item("1"), _item("1"), _item("1", "t"), _item("2", price=None), _item("3"), _item("4")], ITEMS)
    places = spark.createDataFrame([("1", 0.0, 0.0), ("9", 0.0, 90.0)], "zip_code string, latitude double, longitude double")
    lane, = regions.delivery_lanes(items, orders, places).collect()
    assert tuple(lane)[:3] == ("SS", "AA", 3)
    assert lane.mean_distance_km == pytest.approx(3.141592653589793 * 6371 / 2)
    assert lane.mean_delivery_days == pytest.approx((4 + 4 + 10) / 3)
    assert lane.late_rate == pytest.approx(1 / 3)
    assert (lane.price, lane.freight) == (Decimal(30), Decimal(4)) and lane.freight_rate == pytest.approx(4 / 30)


def test_untapped_markets(spark):
    orders = spark.createDataFrame([
        _order("1", "a", D(2018, 1, 1)), _order("2", "b", D(2018, 1, 1), state="BB"), _order("3", "b", D(2018, 1, 2), state="BB"),
        _order("4", "c", D(2018, 1, 1), state=None),
    ], ORDERS)
    items = spark.createDataFrame([
        _item("1", price="29"), _item("2", price="9"), _item("3", price="19", category="pens"), _item("4"), _item("1", category=None),
    ], ITEMS)
    found = {(r.state, r.product_category): r for r in regions.untapped_markets(items, orders).collect()}
    assert {k: (int(r.revenue), r.expected_revenue, r.buyers) for k, r in found.items()} == {
        ("AA", "toys"): (30, 20.0, 1), ("AA", "pens"): (0, 10.0, 0), ("BB", "toys"): (10, 20.0, 1), ("BB", "pens"): (20, 10.0, 1),
    }
    assert found["AA", "pens"].gap == 10.0


def test_seller_rating_loyalty(spark):
    orders = spark.createDataFrame([
        _order("1", "a", D(2018, 1, 1), score=5.0), _order("2", "a", D(2018, 2, 1), score=1.0), _order("3", "b", D(2018, 1, 1), score=4.0),
        _order("4", None, D(2018, 1, 1), score=3.0), _order("5", "c", None, score=1.0),
    ], ORDERS)
    items = spark.createDataFrame([_item("1", "s"), _item("1", "s"), _item("3", "s"), _item("2", "t"), _item("4", "u"), _item("5", "s")], ITEMS)
    found = {r.seller_id: tuple(r)[1:5] for r in loyalty.seller_rating_loyalty(items, orders).collect()}
    assert found == {"s": (4.5, 2, 1, 0.5), "t": (1.0, 1, 0, 0.0)}
    assert loyalty.seller_rating_loyalty(items, orders).first().correlation == pytest.approx(1.0)
    one = loyalty.seller_rating_loyalty(items.where("seller_id = 't'"), orders).collect()
    assert [r.correlation for r in one] == [None]


def test_cohort_payment_mix(spark):
    orders = spark.createDataFrame([
        _order("1", "a", D(2018, 1, 1)), _order("2", "a", D(2018, 1, 1)), _order("3", "a", D(2018, 3, 1)), _order("4", "b", D(2018, 1, 9)),
    ], ORDERS)
    people = spark.createDataFrame(
        [("a", D(2018, 1, 1), D(2018, 3, 1)), ("b", D(2018, 1, 9), D(2018, 1, 9)), (None, D(2018, 1, 9), D(2018, 1, 9))],
        "customer_unique_id string, first_order_date date, last_order_date date",
    )
    payments = spark.createDataFrame(
        [("1", "card", 1, Decimal(10)), ("2", "card", 1, Decimal(20)), ("2", "card", 3, Decimal(30)), ("3", "card", 1, Decimal(99)),
         ("4", "card", None, Decimal(40)), ("4", None, 1, None)],
        "order_id string, payment_type string, payment_installments int, payment_value decimal(10,2)",
    )
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in loyalty.cohort_payment_mix(people, orders, payments).collect()}
    assert found == {
        ("card", False): (2, Decimal(70), 0.7, 1, 0.5), ("card", True): (1, Decimal(30), 0.3, 1, 1.0), (None, False): (1, Decimal(0), 0.0, 0, 0.0),
    }


@pytest.fixture(scope="module")
def sales(spark):
    """Three orders of two people and one of nobody known."""
    facts = spark.createDataFrame(
        [("a", D(2018, 1, 1), "delivered", True, 10, 1, 5.0), ("a", D(2018, 2, 1), "delivered", False, 20, 2, None),
         ("b", D(2018, 1, 5), "shipped", False, 30, 3, 3.0), (None, D(2018, 1, 6), "delivered", True, None, None, None)],
        "customer_unique_id string, order_date date, order_status string, is_on_time_delivery boolean, total_payment_value int, "
        "total_freight_value int, review_score double",
    )
    people = spark.createDataFrame(
        [("a", "AA", "returning", D(2018, 1, 1)), ("b", None, "new", D(2018, 1, 5)), (None, "CC", "new", D(2018, 1, 6))],
        "customer_unique_id string, state string, customer_segment string, first_order_date date",
    )
    return facts, people


def test_sales_measures_take_any_grouping_and_filter(sales):
    facts, people = sales
    by_state = measures.sales_kpis(facts.join(people, "customer_unique_id", "left"), ["state"])
    assert {r.state: (int(r.total_revenue), r.total_orders, r.total_customers, r.delivery_rate) for r in by_state.collect()} == {
        "AA": (30, 2, 1, 1.0), None: (30, 2, 1, 0.5),
    }
    january, = measures.sales_kpis(facts, [], "order_date < '2018-02-01'").collect()
    assert (int(january.total_revenue), january.total_orders, january.average_review_score) == (40, 3, 4.0)
    assert january.on_time_delivery_rate == 1.0


def test_sales_cube(sales):
    rows = measures.sales_cube(*sales).collect()
    assert len({r.grouped_by for r in rows}) == 16
    total, = (r for r in rows if r.grouped_by == "")
    assert (int(total.total_revenue), total.total_orders, total.total_customers, int(total.total_freight)) == (60, 4, 2, 6)
    states = {r.state: r.total_orders for r in rows if r.grouped_by == "state"}
    assert states == {"AA": 2, None: 2}
    for grouping in {r.grouped_by for r in rows}:
        assert sum(r.total_orders for r in rows if r.grouped_by == grouping) == 4


def test_report_cards(spark):
    products = spark.createDataFrame(
        [("p1", "toys", 60.0, 20.0), ("p2", None, 30.0, 40.0), ("p3", None, 10.0, 60.0)],
        "product_id string, product_category string, total_revenue double, cumulative_product_pct double",
    )
    places = spark.createDataFrame([("AA", 2), ("AA", 3), (None, 1)], "state string, unique_cities long")
    # 3 January 2018 is a Wednesday.
    days = spark.createDataFrame(
        [(D(2017, 12, 31), 1.0), (D(2018, 1, 1), 2.0), (D(2018, 1, 3), 4.0)], "date date, total_revenue double"
    )
    card, = measures.report_cards(products, places, days).collect()
    assert tuple(card) == (3, 2, 1, Decimal(60), 0.6, 2, 6, D(2018, 1, 3), Decimal(6), Decimal(6))
    empty, = measures.report_cards(products.limit(0), places.limit(0), days.limit(0)).collect()
    assert tuple(empty) == (0, 0, 0, Decimal(0), 0.0, 0, 0, None, Decimal(0), Decimal(0))
