"""Marts on small hand-computed examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.config import Params
from mercato.operators import customer, finance, marketing, measures


def _items(spark, baskets):
    rows = []
    for i, products in enumerate(baskets):
        for j, p in enumerate(products):
            rows.append((f"o{i}", j + 1, p, "s1", Decimal("10.00"), Decimal("1.00"), "delivered",
                         dt.date(2018, 1, 1 + i), f"cat_{p}"))
    return spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2), "
        "freight_value decimal(10,2), order_status string, order_date date, product_category_english string",
    )


def test_market_basket_example(spark):
    basket = marketing.market_basket(_items(spark, [["A", "B", "C"], ["A", "B"], ["B", "C", "D"]]), 1)
    ab = basket.filter((F.col("product_a") == "A") & (F.col("product_b") == "B")).first()
    assert ab.pair_count == 2 and ab.support_pct == 66.6667
    assert ab.confidence_a_to_b_pct == 100.0 and ab.confidence_b_to_a_pct == 66.67 and ab.lift == 1.0
    assert ab.category_a == "cat_A" and ab.product_a_order_count == 2 and ab.product_b_order_count == 3
    pairs = {(r.product_a, r.product_b) for r in basket.collect()}
    assert pairs == {("A", "B"), ("A", "C"), ("B", "C"), ("B", "D"), ("C", "D")}


def test_market_basket_minimum_is_lossless(spark):
    baskets = [["A", "B"]] * 5 + [["A", "C"]] * 4 + [["A", "B", "C"]] + [["A", "A", "B"]]
    basket = marketing.market_basket(_items(spark, baskets), 5)
    rows = {(r.product_a, r.product_b): r.pair_count for r in basket.collect()}
    assert rows == {("A", "B"): 7, ("A", "C"): 5}


def test_recommendations_read_both_directions(spark):
    basket = marketing.market_basket(_items(spark, [["A", "B", "C"], ["A", "B"], ["B", "C", "D"]]), 1)
    recs = marketing.product_recommendations(basket, 2)
    b = [(r.recommended_product_id, r.rank) for r in recs.filter(F.col("product_id") == "B").orderBy("rank").collect()]
    assert len(b) == 2 and b[0][1] == 1
    assert recs.filter(F.col("product_id") == "D").count() == 2


def test_pareto_classes_example(spark):
    df = spark.createDataFrame(
        [("p1", Decimal("80.00")), ("p2", Decimal("15.00")), ("p3", Decimal("5.00")), ("p4", Decimal("0.00"))],
        "product_id string, total_revenue decimal(20,2)",
    )
    got = {r.product_id: r for r in finance.pareto_classes(df, "product_id", "total_revenue").collect()}
    assert set(got) == {"p1", "p2", "p3"}
    assert [got[p].pareto_segment for p in ("p1", "p2", "p3")] == ["A", "B", "C"]
    assert got["p2"].cumulative_revenue_pct == 95.0 and got["p3"].cumulative_product_pct == 100.0
    single = finance.pareto_classes(df.limit(1), "product_id", "total_revenue").first()
    assert single.pareto_segment == "C"


def _dim(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_unique_id string, first_order_date date, last_order_date date, total_orders bigint, "
        "total_revenue decimal(20,2), average_rating double, customer_satisfaction_segment string, "
        "average_order_value double, customer_tenure_days int",
    )


def test_churn_examples(spark):
    anchor = dt.date(2018, 10, 1)
    dim = _dim(spark, [
        ("a", dt.date(2018, 1, 1), anchor - dt.timedelta(days=91), 1, Decimal("50.00"), 2.0, "detractor", 50.0, 0),
        ("b", dt.date(2018, 1, 1), anchor - dt.timedelta(days=90), 2, Decimal("100.00"), None, "unknown", 50.0, 10),
        ("c", dt.date(2018, 1, 1), anchor, 3, Decimal("900.00"), 5.0, "promoter", 300.0, 200),
    ])
    got = {r.customer_unique_id: r for r in customer.churn_risk(dim, anchor, Params()).collect()}
    assert (got["a"].churn_risk_score, got["a"].churn_risk_segment, got["a"].churn_status) == (100, "Critical", "Churned")
    assert (got["b"].churn_risk_score, got["b"].churn_risk_segment, got["b"].churn_status) == (40, "Medium", "At Risk")
    assert (got["c"].churn_risk_score, got["c"].churn_risk_segment) == (0, "Low")


def test_rfm_segments_on_distinct_buyers(spark):
    anchor = dt.date(2018, 10, 1)
    rows = []
    for i in range(10):
        rows.append((f"p{i}", dt.date(2017, 1, 1), anchor - dt.timedelta(days=10 * i), 1 + i,
                     Decimal(100 * (i + 1)), None, "unknown", 10.0, 5))
    got = {r.customer_unique_id: r for r in customer.rfm_segments(_dim(spark, rows), anchor).collect()}
    assert got["p0"].r_score == 5 and got["p9"].r_score == 1
    assert got["p9"].f_score == 5 and got["p9"].m_score == 5 and got["p9"].combined_score == "155"
    assert got["p9"].rfm_segment == "Cant Lose Them" and got["p0"].rfm_segment == "New Customers"
    assert got["p5"].rfm_segment == "At Risk"


def test_clv_same_day_repeat_buyer_gets_no_forecast(spark):
    anchor = dt.date(2018, 10, 1)
    dim = _dim(spark, [
        ("same_day", dt.date(2018, 5, 1), dt.date(2018, 5, 1), 2, Decimal("100.00"), None, "unknown", 50.0, 0),
        ("repeat", dt.date(2018, 1, 1), dt.date(2018, 9, 1), 3, Decimal("300.00"), None, "unknown", 100.0, 243),
        ("single", dt.date(2018, 3, 1), dt.date(2018, 3, 1), 1, Decimal("40.00"), None, "unknown", 40.0, 0),
    ])
    got = {r.customer_unique_id: r for r in customer.customer_lifetime_value(dim, anchor, Params()).collect()}
    assert got["same_day"].purchase_rate_lambda is None and got["same_day"].predicted_clv == 100.0
    assert got["repeat"].avg_days_between_purchases == 121.5
    # No repeat buyer shares the single buyer's cohort month, so the gap is the
    # mean over all repeat buyers, the same-day one (gap 0) included.
    assert got["single"].avg_days_between_purchases == 60.75
    assert got["repeat"].clv_decile == 3 and got["repeat"].clv_segment == "Bronze"


def test_basket_kpis_on_empty_input(spark):
    empty = spark.createDataFrame(
        [], "product_a string, product_b string, pair_count bigint, support_pct double, "
            "confidence_a_to_b_pct double, lift double",
    )
    r = measures.basket_kpis(empty).first()
    assert r.total_pairs == 0 and r.total_pair_occurrences == 0 and r.avg_lift is None
    assert r.high_lift_pairs == 0


def test_purchase_sequences_brute_force(spark):
    # (person, order, day, product)
    bought = [
        ("u1", "o1", 1, "A"), ("u1", "o1", 1, "B"), ("u1", "o2", 3, "B"), ("u1", "o3", 3, "C"),
        ("u1", "o4", 10, "A"), ("u1", "o5", 1, "C"), ("u2", "o6", 5, "A"), ("u2", "o7", 12, "A"),
        ("u2", "o8", 13, "A"), ("u2", "o8", 13, "A"),
    ]
    base = dt.date(2018, 1, 1)
    items = spark.createDataFrame(
        [(o, p, base + dt.timedelta(days=d)) for _, o, d, p in bought], "order_id string, product_id string, d date"
    ).select("order_id", "product_id")
    orders = spark.createDataFrame(
        sorted({(o, u, base + dt.timedelta(days=d)) for u, o, d, _ in bought}),
        "order_id string, customer_unique_id string, order_date date",
    )
    got = {(r.first_product, r.next_product): (r.customers, r.occurrences)
           for r in marketing.purchase_sequences(items, orders, 7).collect()}
    distinct = {(u, o, d, p) for u, o, d, p in bought}
    want = {}
    for u1, o1, d1, p1 in distinct:
        for u2, o2, d2, p2 in distinct:
            if u1 == u2 and 1 <= d2 - d1 <= 7:
                want.setdefault((p1, p2), [set(), set()])
                want[(p1, p2)][0].add(u1)
                want[(p1, p2)][1].add((o1, o2))
    assert got == {k: (len(v[0]), len(v[1])) for k, v in want.items()}


def test_reactivation_brute_force(spark):
    base = dt.date(2017, 1, 1)
    days = {"u1": [0, 100, 105, 300], "u2": [10, 200], "u3": [50]}
    orders = spark.createDataFrame(
        [(u, base + dt.timedelta(days=d)) for u, ds in days.items() for d in ds],
        "customer_unique_id string, order_date date",
    )
    got = {r.month: r for r in customer.reactivation_rate(orders, 90).collect()}
    last_month = dt.date(2017, 10, 1)

    def month(d):
        return dt.date(d.year, d.month, 1)

    want = {}
    for u, ds in days.items():
        for prev, cur in zip(ds, ds[1:]):
            if cur - prev > 90:
                want.setdefault(month(base + dt.timedelta(days=cur)), []).append(u)
    for m, people in want.items():
        eligible = 0
        for u, ds in days.items():
            before = [d for d in ds if base + dt.timedelta(days=d) < m]
            if before and (m - (base + dt.timedelta(days=max(before)))).days > 90:
                eligible += 1
        r = got[m]
        assert r.reactivations == len(people) and r.reactivated_customers == len(set(people))
        assert r.eligible_customers == eligible
    assert set(got) == set(want) and max(want) <= last_month
