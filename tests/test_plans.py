"""Plan properties that matter at scale, checked on the physical plans."""

from __future__ import annotations

import re

import pytest

from mercato.plans import customer, marketing, sales, star
from tests.compare import assert_same_rows, rows

# Queries over people, products, sellers or orders: none may sort a whole
# table in one task.
ENTITY_QUERIES = {
    "rfm_segments": customer.rfm_segments,
    "customer_lifetime_value": customer.customer_lifetime_value,
    "cohort_benchmark_clv": customer.cohort_benchmark_clv,
    "priority_outreach": customer.priority_outreach,
    "reactivation_rate": customer.reactivation_rate,
    "pareto_products": sales.pareto_products,
    "pareto_customers": sales.pareto_customers,
    "seller_scorecard": sales.seller_scorecard,
    "monthly_product_rank_change": marketing.monthly_product_rank_change,
    "customer_dimension": star.customer_dimension,
    "order_facts": star.order_facts,
    "market_basket": marketing.market_basket,
    "purchase_sequences": marketing.purchase_sequences,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ENTITY_QUERIES))
def test_no_python_udf_and_no_whole_table_window(spark, sf001, name):
    plan = _plan(ENTITY_QUERIES[name](spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line) and "partitionBy" not in line:
            # An unpartitioned window is allowed only over per-range statistics
            # (one row per key range of a distributed rank).
            assert "_range" in line, f"{name}: unpartitioned window {line.strip()[:160]}"


@pytest.mark.parametrize("name", ["rfm_segments", "pareto_products", "monthly_product_rank_change",
                                  "market_basket", "reactivation_rate"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    fn = {**ENTITY_QUERIES}[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(fn(spark, sf001).collect())
        # Kept apart, the partitions also give the distributed ranks 13 key ranges.
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        many = rows(fn(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_same_rows(many, one, name)


@pytest.mark.parametrize("name", ["seller_dimension", "seller_primary_category"])
def test_items_are_summed_before_they_meet_their_seller(spark, sf0001, name):
    """One seller may hold a tenth of all items; only sums of them may be
    brought together by seller."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(star, name)(spark, sf0001)).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(seller_id#\d+, \d+\)", line)]
    assert exchanges
    for i in exchanges:
        source = "\n".join(plan[i + 1 :]).split("FileScan")[0]
        # Sums of items, or the table of sellers alone.
        assert "Aggregate" in "".join(plan[i + 1 : i + 3]) or "price#" not in source, source
