"""Sketches, regression, forecast, as-of join, visits and the hourly stream, on the
tables and on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest

from mercato.operators import active_buyers, drivers
from mercato.operators.asof import join_as_of
from mercato.operators.forecast import revenue_forecast
from mercato.operators.visits import site_visits
from mercato.plans import sales
from mercato.plans.warehouse import Warehouse
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.store import TableStore
from mercato.streaming.hourly import count_order_changes

DAY = dt.date(2018, 1, 1)


def test_new_orders_change_only_their_day(spark, scratch):
    schema = "order_date date, customer_unique_id string"
    orders = [(DAY + dt.timedelta(i), f"b{j}") for i in range(0, 60, 3) for j in range(i, i + 5)] + [(None, "x"), (DAY, None)]
    store = TableStore.create(spark, "sketches", base=scratch)
    before = {r.date: r.buyers for r in active_buyers.store_summaries(store, spark.createDataFrame(orders, schema)).collect()}
    orders += [(DAY + dt.timedelta(3), "new"), (DAY + dt.timedelta(3), "new"), (DAY + dt.timedelta(4), "b3")]
    days = spark.createDataFrame([(DAY + dt.timedelta(3),), (DAY + dt.timedelta(4),)], "date date")
    stored = active_buyers.store_summaries(store, spark.createDataFrame(orders, schema), days)
    after = {r.date: r.buyers for r in stored.collect()}
    assert {d for d in after if after[d] != before.get(d)} == {DAY + dt.timedelta(3), DAY + dt.timedelta(4)}
    asked = lambda first, last: active_buyers.buyers_between(stored, DAY + dt.timedelta(first), DAY + dt.timedelta(last)).first()[0]
    assert (asked(0, 4), asked(1, 2), asked(3, 3)) == (9, 0, 6)


def test_drivers_without_an_outcome(spark):
    schema = ", ".join(f"{name} boolean" for name in (*drivers.FEATURES, "returned"))
    for rows in ([], [(True,) * 7 + (False,)] * 3):
        got = drivers.purchase_drivers(spark.createDataFrame(rows, schema)).collect()
        assert len(got) == 8 and all(r.coefficient is None and r.buyers == len(rows) for r in got)


@pytest.mark.parametrize("origin", [dt.date(2018, 7, 31), dt.date(2018, 5, 31), dt.date(2018, 3, 31)])
def test_forecast_beats_the_repeated_week(spark, data_root, origin):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = sorted(sales.revenue_forecast(spark, data_dir, origin).collect())
    series = {r.date: float(r.total_revenue) for r in Warehouse(spark, data_dir).daily_revenue.collect()}
    assert [r.date for r in rows] == [origin + dt.timedelta(i) for i in range(1, 29)]
    repeated = [series[origin - dt.timedelta(6 - i % 7)] for i in range(28)]
    error = lambda guesses: sum(abs(g - float(r.actual_revenue)) for g, r in zip(guesses, rows))
    assert error([r.forecast_revenue for r in rows]) < error(repeated)


def test_forecast_learns_only_from_the_past(spark):
    def forecast(days):
        series = spark.createDataFrame([(DAY + dt.timedelta(i), v) for i, v in days], "date date, total_revenue double")
        return [(r.forecast_revenue, r.actual_revenue) for r in sorted(revenue_forecast(series, DAY).collect())]

    assert forecast([(0, 70.0), (1, 5.0)])[:2] == [(70.0, 5.0), (70.0, None)]
    assert forecast([(1, 5.0)])[0] == (0.0, 5.0) and forecast([(0, 0.0)])[3] == (0.0, None)


def test_join_as_of(spark):
    rng = random.Random(3)
    at = lambda n: None if n is None else dt.datetime(2018, 1, 1) + dt.timedelta(hours=n)
    cuts = {k: sorted(rng.sample(range(50), rng.randint(2, 9))) for k in "abcd"}
    history = [(k, f"{k}{a}", at(a), at(b)) for k, c in cuts.items() for a, b in zip(c, [*c[1:], None]) if a % 5]
    rows = [(i, rng.choice("abcdz"), at(rng.randint(-2, 52))) for i in range(300)] + [(300, None, at(5)), (301, "a", None), (302, "a", None)]
    joined = join_as_of(
        spark.createDataFrame(rows, "id int, k string, seen timestamp_ntz"), "seen",
        spark.createDataFrame(history, "k string, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"), "k",
    )
    expected = {
        i: next((n for k2, n, a, b in history if k2 == k and t and a <= t and (b is None or b > t)), None) for i, k, t in rows
    }
    got = joined.select("id", "version.name").collect()
    assert len(got) == len(rows) and dict(map(tuple, got)) == expected


def test_visits_at_the_edge_of_a_pause(spark):
    at = lambda minutes, micros=0: dt.datetime(2024, 1, 1, 23, 0) + dt.timedelta(minutes=minutes, microseconds=micros)
    events = [
        (1, at(0), 1, "view", 1.0), (2, at(30, -1), 1, "purchase", 2.5), (3, at(60, -1), 1, "VIEW", 1.0),  # a pause of exactly 30 minutes
        (4, at(75), 1, "purchase", None), (4, at(80), 1, "click", None), (5, at(104), 1, None, 7.0), (6, None, 1, "view", 1.0), (7, at(0), None, "view", 1.0),
    ]
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
    got = sorted(tuple(r)[1:] for r in site_visits(spark.createDataFrame(events, schema)).collect())
    assert got == [(at(0), at(30, -1), 2, 1, 0, 0, 0, 1, 2.5), (at(60, -1), at(104), 3, 0, 0, 0, 0, 1, 0.0)]


def _flow(records) -> Counter:
    """Hour, status, changes and last arrival, from plain Python."""
    counted = {}
    for change, op, *_, status, changed, received in records:
        record = (received, changed, status.strip(), op)
        counted[change] = min(record, counted.get(change, record))
    hours: dict = {}
    for received, changed, status, op in counted.values():
        key = (changed.replace(minute=0, second=0, microsecond=0), "deleted" if op == "D" else status)
        n, last = hours.get(key, (0, received))
        hours[key] = (n + 1, max(last, received))
    return Counter((*key, *value) for key, value in hours.items())


def test_hourly_flow_in_any_order_and_after_a_restart(spark, scratch):
    rng = random.Random(9)
    start, records = dt.datetime(2018, 1, 30), []
    for change in range(300):
        changed = start + dt.timedelta(minutes=rng.randrange(5000), microseconds=rng.randrange(10))
        received = changed + dt.timedelta(minutes=rng.choice([1, 2, 9000]))
        records.append((change, rng.choice("IUUD"), rng.choice(["created", " shipped "]), changed, received))
        if change % 5 == 0:  # sent again, later; sometimes with another time in another month
            moved = changed + dt.timedelta(days=rng.choice([0, 0, 20]))
            records.append((change, "U", "approved", moved, received + dt.timedelta(minutes=rng.choice([-30, 0, 30]))))
    schema = RAW_SCHEMAS["order_status_feed"]
    values = [
        {"change_id": c, "op": op, "order_id": "o", "order_status": status, "changed_at": changed, "received_at": received}
        for c, op, status, changed, received in records
    ]
    expected = _flow([(c, op, status, changed, received) for c, op, status, changed, received in records])
    rng.shuffle(values)
    store = TableStore.create(spark, "flow", base=scratch)
    landing = store.path("landing")
    published = []
    for part in (values[:200], values[200:]):
        rows = [tuple(v.get(f.name) for f in schema.fields) for v in part]
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(landing)
        # Each run stands for a new process: it knows no table of the one before.
        again = TableStore(spark, store.root, allow_replace=True)
        flow = count_order_changes(spark, landing, again, store.path("checkpoint"), max_files_per_trigger=1)
        published.append(Counter(map(tuple, flow.collect())))
    assert published[1] == expected and published[0] != expected
    assert sum(row[2] for row in published[1]) == 300
