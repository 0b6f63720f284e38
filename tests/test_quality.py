"""Data tests catch seeded faults and pass clean data."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators import quality


def _tables(spark):
    customers = spark.createDataFrame([("c1",), ("c2",), ("c2",), (None,)], "customer_id string")
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered"), ("o2", "c9", "DELIVERED"), ("o3", None, "shipped"), ("o3", "c2", None)],
        "order_id string, customer_id string, order_status string",
    )
    return {"customers": customers, "order_headers": orders}


def test_single_checks(spark):
    t = _tables(spark)
    assert quality.check_not_null(t["customers"], "customer_id").count() == 1
    dup = quality.check_unique(t["customers"], "customer_id").collect()
    assert [(r.customer_id, r._rows) for r in dup] == [("c2", 2)]
    bad = quality.check_accepted_values(t["order_headers"], "order_status", quality.ORDER_STATUSES)
    assert [r.order_status for r in bad.collect()] == ["DELIVERED"]
    orphans = quality.check_relationship(t["order_headers"], "customer_id", t["customers"], "customer_id")
    assert [r.order_id for r in orphans.collect()] == ["o2"]
    expr = quality.check_expression(t["order_headers"], F.col("order_status") != "shipped")
    assert [r.order_id for r in expr.collect()] == ["o3"]


def test_rule_report_statuses(spark):
    t = _tables(spark)
    rules = [
        quality.Rule("customers", "customer_id", "not_null"),
        quality.Rule("customers", "customer_id", "unique"),
        quality.Rule("order_headers", "order_status", "accepted_values", values=quality.ORDER_STATUSES),
        quality.Rule("order_headers", "customer_id", "relationship", parent="customers", parent_field="customer_id"),
        quality.Rule("order_headers", "order_id, customer_id", "unique_combination"),
        quality.Rule("order_headers", "order_status", "expression", severity="warn",
                     expression=F.col("order_status") != "shipped", name="not shipped"),
    ]
    got = [(r.test, r.failures, r.status) for r in quality.run_rules(rules, t).collect()]
    assert got == [("not_null", 1, "fail"), ("unique", 1, "fail"), ("accepted_values", 1, "fail"),
                   ("relationship", 1, "fail"), ("unique_combination", 0, "pass"), ("not shipped", 1, "warn")]


def test_duplicate_keys_counts_surplus_rows(spark):
    items = spark.createDataFrame(
        [("o1", 1), ("o1", 1), ("o1", 1), ("o1", 2), ("o2", None), ("o2", None)], "order_id string, order_item_id int"
    )
    tables = {name: spark.createDataFrame([("x", "x")], f"{cols[0]} string, other string")
              for name, cols in quality.KEY_CHECKS if len(cols) == 1}
    tables["order_items"] = items
    tables["order_payments"] = spark.createDataFrame([("o1", 1)], "order_id string, payment_sequential int")
    got = {r.table_name: (r.duplicated_keys, r.surplus_rows) for r in quality.duplicate_keys(tables).collect()}
    assert got["order_items"] == (1, 2) and got["customers"] == (0, 0)
