"""Restated months, gated releases, the score backtest and segment baskets,
each against a full rebuild or a brute-force version."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.operators import changes as feed_operators
from mercato.plans import changes, customer, marketing, release
from mercato.plans.warehouse import Warehouse
from mercato.sources.store import TableStore
from tests.compare import assert_same_rows, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_tables_equal_a_full_rebuild(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    w = Warehouse(spark, data_dir)
    store = TableStore.create(spark, "restated-test")
    report = rows(changes.restate_sales(w, store).collect())
    headers = feed_operators.apply_changes(feed_operators.typed_snapshot(w.raw.order_headers), w.raw.order_status_feed)
    rebuilt = Warehouse(spark, data_dir, raw_overrides={"order_headers": headers}).order_facts
    stored = store.read("order_facts").select(*rebuilt.columns)
    want = rows(rebuilt.collect())
    assert_same_rows(rows(stored.collect()), want, "facts after the feed")

    def totals(facts):
        found = {}
        for r in facts.select("order_id", "order_date", "order_status", "delivery_days", "total_payment_value").collect():
            found.setdefault(r.order_date and r.order_date.strftime("%Y-%m"), []).append(r)
        return found

    old, new = totals(w.order_facts), totals(rebuilt)
    expected = []
    for month in old.keys() | new.keys():
        a, b = old.get(month, []), new.get(month, [])
        seen = [{r.order_id: tuple(r)[1:4] for r in side} for side in (a, b)]
        restated = sum(seen[0].get(i) != seen[1].get(i) for i in seen[0].keys() | seen[1].keys())
        figures = [(len(s), sum(r.order_status == "delivered" for r in s), float(sum(r.total_payment_value or 0 for r in s))) for s in (a, b)]
        expected.append((month, *[x for pair in zip(*figures) for x in pair], restated))
    assert_same_rows(report, expected, "report")
    assert any(r[-1] for r in report)
    assert_same_rows(rows(changes.restate_sales(w, store).collect()), report, "report of a rerun")
    assert_same_rows(rows(store.read("order_facts").select(*rebuilt.columns).collect()), want, "facts after a rerun")


def test_held_tables_keep_their_last_release(spark, sf0001):
    store = TableStore.create(spark, "release-test")
    w = Warehouse(spark, sf0001)
    once = w.raw.order_items.dropDuplicates(["order_id", "order_item_id"])
    clean = Warehouse(spark, sf0001, raw_overrides={"order_items": once})
    first = {r.table_name: r for r in release.build_and_release(clean, store).collect()}
    assert len(first) == 18 and all(r.released for r in first.values())
    facts = rows(release.released_table(store, "order_facts").collect())
    assert len(facts) == first["order_facts"].rows_count

    # Made up for the test: refunds booked as negative payments, and items landed twice.
    refunds = w.raw.order_payments.withColumn("payment_value", -F.col("payment_value") - 1)
    broken = Warehouse(spark, sf0001, raw_overrides={"order_payments": refunds, "order_items": once.union(once.limit(1))})
    second = {r.table_name: r for r in release.build_and_release(broken, store).collect()}
    assert {n for n, r in second.items() if not r.released} == {"order_facts", "order_item_facts"}
    assert second["order_item_facts"].failed_tests == 1
    assert_same_rows(rows(release.released_table(store, "order_facts").collect()), facts, "last release")
    assert store.read("test_results").select("run").distinct().count() == 2


def test_tables_computed_from_a_held_table_are_held():
    assert release.held_tables({"customer_dimension"}) == {
        "customer_dimension", "cohort_dimension", "rfm_segments", "customer_lifetime_value", "churn_risk", "cohort_retention"}
    assert release.held_tables(set()) == set()


def test_score_backtest_uses_only_earlier_orders(spark, sf0001):
    got = {(r.score, r.band): r for r in customer.score_backtest(spark, sf0001).collect()}
    orders = [r for r in Warehouse(spark, sf0001).enriched_orders.collect() if r.customer_unique_id and r.order_date]
    origin = max(r.order_date for r in orders) - dt.timedelta(days=365)
    headers = Warehouse(spark, sf0001).raw.order_headers
    cut = headers.where(F.to_date(F.to_timestamp_ntz("order_purchase_timestamp")) <= F.lit(origin))
    past = Warehouse(spark, sf0001, raw_overrides={"order_headers": cut})
    later = Counter()
    returned = set()
    for r in orders:
        if r.order_date > origin:
            returned.add(r.customer_unique_id)
            later[r.customer_unique_id] += r.total_payment_value or 0
    for score, table in (("rfm_segment", past.rfm), ("churn_risk_segment", past.churn), ("clv_decile", past.clv)):
        people = {}
        for r in table.collect():
            people.setdefault(str(r[score]), []).append(r.customer_unique_id)
        assert {band for s, band in got if s == score} == set(people)
        for band, ids in people.items():
            r = got[score, band]
            assert (r.buyers, r.returned_buyers) == (len(ids), len(returned.intersection(ids)))
            assert r.actual_value == sum(later[i] for i in ids)


def test_segment_baskets_match_brute_force(spark, sf0001):
    w = Warehouse(spark, sf0001)
    segments = {r.customer_unique_id: r.rfm_segment for r in w.rfm.collect()}
    buyers = {r.order_id: segments.get(r.customer_unique_id) for r in w.enriched_orders.collect()}
    baskets = {}
    for r in w.enriched_items.where("product_category_english IS NOT NULL").collect():
        if buyers.get(r.order_id):
            baskets.setdefault(r.order_id, set()).add(r.product_category_english)

    def lifts(ids):
        held = [baskets[i] for i in ids]
        single = Counter(c for b in held for c in b)
        pairs = Counter(p for b in held for p in itertools.combinations(sorted(b), 2))
        return {
            (a, b): (n, 100 * n / len(held), 100 * n / single[a], 100 * n / single[b], n * len(held) / (single[a] * single[b]))
            for (a, b), n in pairs.items()
        }

    market = lifts(baskets)
    want = []
    for segment in set(segments.values()):
        own = lifts([i for i in baskets if buyers[i] == segment])
        want += [(segment, *pair, *figures, market[pair][-1]) for pair, figures in own.items()]
    assert want
    assert_same_rows(rows(marketing.segment_baskets(spark, sf0001).collect()), want, "segment baskets")
