"""The order change feed against brute-force Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from mercato.operators import changes
from mercato.plans.changes import apply_order_log
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.store import TableStore
from mercato.streaming.monitor import monitor_landing_feed
from mercato.streaming.orders import append_batch, current_orders, fold_batches, ingest_order_feed

FEED_SCHEMA = RAW_SCHEMAS["order_status_feed"]
STATUSES = ["created", "approved", "shipped", "delivered", "canceled "]


def make_feed(n_orders=12, seed=5):
    """Random feed records, made up for the test: repeated changes per order,
    re-sent copies, late arrivals, ties on changed_at and deletes."""
    rng = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    recs, cid = [], 0
    for o in range(n_orders):
        t = base + dt.timedelta(days=o)
        for k in range(rng.randint(1, 5)):
            cid += 1
            op = "I" if k == 0 else rng.choice(["U", "U", "U", "D"])
            if rng.random() < 0.3:
                t = t + dt.timedelta(hours=rng.randint(1, 30))
            status = rng.choice(STATUSES)
            recv = t + dt.timedelta(days=rng.choice([0, 0, 0, 5]))
            rec = (cid, op, f"o{o:02d}", f"c{o}", status, "2018-01-01 10:00:00", None, None, None,
                   "2018-02-01 00:00:00", t, recv, f"f{recv:%Y%m%d}")
            recs.append(rec)
            if rng.random() < 0.2:
                recs.append(rec[:11] + (recv + dt.timedelta(hours=6),) + (rec[12] + "-resent",))
    return recs


def brute_winners(recs):
    best = {}
    for r in recs:
        key = (r[10], r[0])
        if r[2] not in best or key > best[r[2]][0]:
            best[r[2]] = (key, r)
    return {o: r for o, (_, r) in best.items()}


def test_apply_changes_brute_force(spark):
    recs = make_feed()
    feed = spark.createDataFrame(recs, FEED_SCHEMA)
    snapshot_rows = [(f"o{o:02d}", f"c{o}", "delivered", dt.datetime(2018, 1, 1, 10), None, None, None,
                      dt.datetime(2018, 2, 1)) for o in range(0, 20, 2)]
    snapshot = spark.createDataFrame(
        snapshot_rows, "order_id string, customer_id string, order_status string, order_purchase_timestamp "
        "timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    got = {r.order_id: r.order_status for r in changes.apply_changes(snapshot, feed).collect()}
    win = brute_winners(recs)
    want = {r[0]: r[2] for r in snapshot_rows if r[0] not in win}
    want.update({o: r[4].strip() for o, r in win.items() if r[1] != "D"})
    assert got == want
    diff = {r.order_id: r.change_type for r in changes.snapshot_changes(snapshot, changes.apply_changes(snapshot, feed)).collect()}
    for o in set(want) | {r[0] for r in snapshot_rows}:
        in_old = any(r[0] == o for r in snapshot_rows)
        if o not in want:
            assert diff[o] == "delete"
        elif not in_old:
            assert diff[o] == "insert"


def test_status_history_brute_force(spark):
    recs = make_feed(seed=11)
    got = sorted(((r.order_id, r.order_status, r.valid_from, r.valid_to, r.is_current)
                  for r in changes.status_history(spark.createDataFrame(recs, FEED_SCHEMA)).collect()), key=str)
    at_time = {}
    for r in recs:
        rank = (r[0], r[1], r[4].strip())
        at_time[r[2], r[10]] = max(at_time.get((r[2], r[10]), rank), rank)
    want = []
    for order in {o for o, _ in at_time}:
        opened = None  # (status, since)
        for (_, time), (_, op, status) in sorted((k, v) for k, v in at_time.items() if k[0] == order):
            if opened and (op == "D" or status != opened[0]):
                want.append((order, *opened, time, False))
                opened = None
            if op != "D" and not opened:
                opened = (status, time)
        if opened:
            want.append((order, *opened, None, True))
    assert got == sorted(want, key=str)


def test_stream_result_does_not_depend_on_batching(spark, scratch):
    recs = make_feed(seed=17)
    expected = {o: (r[4].strip(), r[0]) for o, r in brute_winners(recs).items() if r[1] != "D"}
    feed = spark.createDataFrame(recs, FEED_SCHEMA)
    for files, per_trigger in ((1, None), (6, 1), (6, 4)):
        store = TableStore.create(spark, "stream", base=scratch)
        landing = store.path("landing")
        feed.repartition(files).write.parquet(landing)
        out = ingest_order_feed(spark, landing, store, store.path("checkpoint"), max_files_per_trigger=per_trigger)
        got = {r.order_id: (r.order_status, r.change_id) for r in out.collect()}
        assert got == expected, (files, per_trigger)
        # A restart with nothing new changes nothing.
        again = ingest_order_feed(spark, landing, store, store.path("checkpoint"))
        assert {r.order_id: (r.order_status, r.change_id) for r in again.collect()} == expected
        fold_batches(store)
        assert {r.order_id: (r.order_status, r.change_id) for r in current_orders(store).collect()} == expected
        assert store.read("current_orders").select("batch_id").distinct().count() == 1


def test_a_batch_replayed_after_folding_loses_nothing(spark, scratch):
    recs = make_feed(seed=23)
    expected = {o: r[0] for o, r in brute_winners(recs).items() if r[1] != "D"}
    store = TableStore.create(spark, "replay", base=scratch)
    batches = [spark.createDataFrame(recs[i::3], FEED_SCHEMA) for i in range(3)]
    live = lambda: {r.order_id: r.change_id for r in current_orders(store).collect()}
    for number, batch in enumerate(batches):
        append_batch(store, batch, number)
    for _ in range(2):
        fold_batches(store)
        append_batch(store, batches[2], 2)
        assert live() == expected
    append_batch(store, batches[0], 3)
    fold_batches(store)
    assert live() == expected


def test_a_deleted_order_leaves_its_month(spark, scratch):
    day = dt.datetime(2018, 5, 1)
    snapshot = spark.createDataFrame(
        [("o1", "c1", "created", dt.datetime(2018, 1, 1)), ("o2", "c2", "created", dt.datetime(2018, 2, 1))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    for column in changes.ORDER_COLUMNS[4:]:
        snapshot = snapshot.withColumn(column, F.lit(None).cast("timestamp_ntz"))
    feed = spark.createDataFrame([(1, "D", "o1", "c1", "created", "2018-01-01 00:00:00", None, None, None, None, day, day, "f")], FEED_SCHEMA)
    left = apply_order_log(snapshot, feed, TableStore.create(spark, "log", base=scratch))
    assert [r.order_id for r in left.collect()] == ["o2"]


def test_conform_batches(spark):
    batch1 = spark.createDataFrame([(1, "o1", "a")], "change_id long, order_id string, order_status string")
    batch2 = spark.createDataFrame([("2", "o2", "b")], "change_id string, order_id string, status string")
    batch3 = spark.createDataFrame([("x", "o3")], "change_id string, order_id string")
    schema = FEED_SCHEMA
    got = changes.conform_batches([batch1, batch2, batch3], schema, {"status": "order_status"})
    assert got.schema == schema
    rows = sorted(((r.change_id, r.order_id, r.order_status) for r in got.collect()), key=lambda r: r[1])
    assert rows == [(1, "o1", "a"), (2, "o2", "b"), (None, "o3", None)]


def test_landing_monitor(spark, scratch):
    def record(change_id, changed, received):
        at = [dt.datetime(2018, 1, 1) + dt.timedelta(hours=h) for h in (changed, received)]
        return (change_id, "U", "o", "c", "created", None, None, None, None, None, *at, "f")

    # Change 1 comes again the next day, change 2 is four days late, change 3 just in time.
    recs = [record(1, 0, 1), record(1, 0, 25), record(2, 2, 98), record(3, 26, 98), record(1, 0, 1)]
    store = TableStore.create(spark, "monitor", base=scratch)
    for part in (recs[3:], recs[:3]):
        spark.createDataFrame(part, FEED_SCHEMA).write.mode("append").parquet(store.path("landing"))
        report = monitor_landing_feed(spark, store.path("landing"), store, store.path("checkpoint"), 1)
    assert {(r.arrival_date.day, *tuple(r)[1:]) for r in report.collect()} == {
        (1, 2, 1, 1, 0, 3600), (2, 1, 0, 1, 0, None), (5, 2, 2, 0, 1, 96 * 3600),
    }
