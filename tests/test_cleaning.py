"""Staging rules on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from mercato.functions.columns import round_half_up_decimal, strip_ws, title_case
from mercato.operators import cleaning


def test_title_case_and_strip(spark):
    df = spark.createDataFrame(
        [("  sao paulo\t",), ("MOGI-GUACU",), ("name / xx",), ("são joão d'aliança",), ("",), (None,),
         ("a1b c2d",), ("  double  space ",)],
        "c string",
    )
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == ["Sao Paulo", "Mogi-Guacu", "Name / Xx", "São João D'Aliança", "", None, "A1b C2d",
                   "Double  Space"]
    assert df.select(strip_ws("c")).first()[0] == "sao paulo"


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (10.0,), (None,)], "v double")
    got = [r[0] for r in df.select(round_half_up_decimal("v")).collect()]
    assert [str(v) if v is not None else None for v in got] == ["1.01", "2.68", "-1.01", "10.00", None]


def test_reviews_keep_latest_answer_and_break_ties_by_order(spark):
    raw = spark.createDataFrame(
        [
            ("r1", "o2", 3, None, None, "2018-01-01 00:00:00", "2018-01-03 10:00:00"),
            ("r1", "o1", 5, None, None, "2018-01-01 00:00:00", "2018-01-05 10:00:00"),
            ("r2", "o3", 1, " t ", " m ", "2018-02-01 00:00:00", None),
            ("r2", "o4", 2, None, None, "2018-02-01 00:00:00", "2018-02-09 00:00:00"),
            ("r3", "o6", 4, None, None, "2018-03-01 00:00:00", "2018-03-02 00:00:00"),
            ("r3", "o5", 2, None, None, "2018-03-01 00:00:00", "2018-03-02 00:00:00"),
        ],
        "review_id string, order_id string, review_score long, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    )
    got = {r.review_id: r for r in cleaning.clean_reviews(raw).collect()}
    assert got["r1"].order_id == "o1" and got["r1"].score == 5
    assert got["r2"].order_id == "o3" and got["r2"].answer_date is None and got["r2"].comment_title == "t"
    assert got["r3"].order_id == "o5"
    assert got["r1"].creation_date == dt.date(2018, 1, 1)


def test_orders_cut_purchase_time_and_keep_status_case(spark):
    raw = spark.createDataFrame(
        [("o1 ", "c1", "DELIVERED ", "2018-01-01 23:59:59", None, None, "2018-01-05 10:00:00",
          "2018-01-10 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
    )
    r = cleaning.clean_orders(raw).first()
    assert r.order_id == "o1" and r.order_status == "DELIVERED" and r.order_date == dt.date(2018, 1, 1)
    assert r.delivered_customer_date == dt.datetime(2018, 1, 5, 10) and r.order_approved_at is None


def test_products_translate_trimmed_slugs(spark):
    products = spark.createDataFrame(
        [("p1", "beleza", 10.4, 100.5, 1.0, 200.0, 1.0, 2.0, 3.0), ("p2", None, None, None, None, 0.0, 1.0, 1.0, 1.0),
         ("p3", "sem_traducao", 2.5, 3.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    )
    translation = spark.createDataFrame(
        [(" beleza ", "health_beauty")], "product_category_name string, product_category_name_english string"
    )
    got = {r.product_id: r for r in cleaning.clean_products(products, translation).collect()}
    assert got["p1"].product_category_english == "health_beauty" and got["p1"].name_length == 10
    assert got["p1"].description_length == 101 and got["p3"].name_length == 3
    assert got["p2"].product_category_english is None and got["p3"].product_category_english is None


def test_geolocation_means_repeats_and_takes_greatest_names(spark):
    raw = spark.createDataFrame(
        [(1001, -10.0, -40.0, "sao paulo", "sp"), (1001, -10.0, -40.0, "sao paulo", "sp"),
         (1001, -13.0, -43.0, "SÃO PAULO", " SP"), (22, 1.0, 2.0, None, None)],
        "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string",
    )
    got = {r.zip_code: r for r in cleaning.clean_geolocation(raw).collect()}
    assert abs(got["01001"].latitude + 11.0) < 1e-12 and got["01001"].city == "São Paulo"
    assert got["01001"].state == "SP" and got["00022"].city is None
