"""Stored tables: landed CSV, raw loads, incremental upserts and backfills."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from mercato.operators import incremental
from mercato.plans import star
from mercato.plans.warehouse import Warehouse
from mercato.sources import load
from mercato.sources.landing import read_landing_csv, write_landing_csv
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.store import TableStore
from tests.compare import assert_same_rows, rows

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("a", "b", "c")])


def test_landing_csv_round_trip(spark, scratch):
    store = TableStore.create(spark, "csv", base=scratch)
    # Made-up values: quotes, commas, padding and line breaks inside fields.
    data = [("x", 'say "hi"', "  padded "), ("y,z", "NULL", None), ("null", None, "multi\nline"), ("", "e", "f")]
    written = [tuple(v if v is not None else "" for v in r) for r in data]
    df = spark.createDataFrame(data, SCHEMA)
    path = store.path("landing")
    write_landing_csv(df, path)
    got = rows(read_landing_csv(spark, path, SCHEMA).collect())
    want = [tuple(None if v in ("NULL", "null", "") else v for v in r) for r in written]
    assert_same_rows(got, want, "csv")


def test_raw_load_counts_and_refuses_partial_input(spark, scratch, sf0001):
    store = TableStore.create(spark, "raw", base=scratch)
    audit = {r.table_name: r.rows_count for r in load.raw_load_audit(spark, sf0001, store).collect()}
    assert audit["TOTAL"] == sum(v for k, v in audit.items() if k != "TOTAL")
    assert audit["ORDER_HEADERS"] == spark.read.parquet(os.path.join(sf0001, "order_headers.parquet")).count()
    empty = TableStore.create(spark, "raw", base=scratch)
    with pytest.raises(load.MissingSourceError):
        load.raw_load_audit(spark, os.path.join(scratch, "no-such-folder"), empty)
    assert not empty.exists("raw_customers")


def _facts(spark, rows_):
    return spark.createDataFrame(rows_, "order_key string, order_date date, value int")


def test_incremental_upsert_equals_full_load_and_is_idempotent(spark, scratch):
    d = dt.date
    first = _facts(spark, [("k1", d(2018, 1, 5), 1), ("k2", d(2018, 2, 27), 1), ("k3", d(2018, 3, 1), 1)])
    current = _facts(spark, [("k1", d(2018, 1, 5), 1), ("k2", d(2018, 2, 27), 1), ("k3", d(2018, 3, 1), 2),
                             ("k4", d(2018, 3, 2), 1), ("k5", d(2018, 4, 9), 1)])
    store = TableStore.create(spark, "inc", base=scratch)
    incremental.incremental_load(store, "facts", first, "order_key", "order_date", 3)
    after = incremental.incremental_load(store, "facts", current, "order_key", "order_date", 3)
    want = rows(current.collect())
    assert_same_rows(rows(after.drop("order_month").select("order_key", "order_date", "value").collect()), want, "2nd")
    again = incremental.incremental_load(store, "facts", current, "order_key", "order_date", 3)
    assert_same_rows(rows(again.select("order_key", "order_date", "value").collect()), want, "3rd")


def test_incremental_keeps_rows_outside_lookback(spark, scratch):
    d = dt.date
    store = TableStore.create(spark, "inc", base=scratch)
    incremental.incremental_load(store, "facts", _facts(spark, [("k1", d(2018, 1, 1), 1), ("k2", d(2018, 3, 1), 1)]),
                                 "order_key", "order_date", 3)
    # k1 changed, but lies before the look-back window: the stored row stays.
    changed = _facts(spark, [("k1", d(2018, 1, 1), 9), ("k2", d(2018, 3, 1), 1)])
    got = {r.order_key: r.value for r in incremental.incremental_load(store, "facts", changed, "order_key",
                                                                       "order_date", 3).collect()}
    assert got == {"k1": 1, "k2": 1}


def test_empty_stored_table_loads_everything(spark, scratch):
    d = dt.date
    store = TableStore.create(spark, "inc", base=scratch)
    empty = _facts(spark, [])
    store.replace("facts", incremental.with_month(empty, "order_date"), partition_by=["order_month"])
    src = _facts(spark, [("k1", d(2018, 1, 1), 1), ("k2", d(2018, 3, 1), 1)])
    got = incremental.incremental_load(store, "facts", src, "order_key", "order_date", 3)
    assert got.count() == 2


def test_backfill_rewrites_only_the_range(spark, scratch):
    d = dt.date
    store = TableStore.create(spark, "bf", base=scratch)
    old = _facts(spark, [("k1", d(2017, 10, 31), 1), ("k2", d(2017, 11, 10), 1), ("k3", d(2017, 12, 1), 1)])
    store.replace("facts", incremental.with_month(old, "order_date"), partition_by=["order_month"])
    fresh = _facts(spark, [("k1", d(2017, 10, 31), 7), ("k2", d(2017, 11, 10), 7), ("k3", d(2017, 12, 1), 7),
                           ("k4", d(2017, 11, 20), 7)])
    out = incremental.backfill(store, "facts", fresh, "order_date", d(2017, 11, 1), d(2017, 11, 30))
    got = {r.order_key: r.value for r in out.collect()}
    assert got == {"k1": 1, "k2": 7, "k3": 1, "k4": 7}
    again = incremental.backfill(store, "facts", fresh, "order_date", d(2017, 11, 1), d(2017, 11, 30))
    assert {r.order_key: r.value for r in again.collect()} == got


def test_a_month_that_loses_its_only_row_is_emptied(spark, scratch):
    d = dt.date
    old = _facts(spark, [("k1", d(2018, 1, 5), 1), ("k2", d(2018, 2, 27), 1), ("k3", None, 1)])
    moved = _facts(spark, [("k1", d(2018, 3, 1), 2), ("k3", d(2018, 3, 2), 2)])
    store = TableStore.create(spark, "moved", base=scratch)
    store.replace("facts", incremental.with_month(old, "order_date"), partition_by=["order_month"])
    after = incremental.merge_upsert(store, "facts", moved, "order_key", "order_date")
    assert sorted((r.order_key, r.value) for r in after.collect()) == [("k1", 2), ("k2", 1), ("k3", 2)]
    after = incremental.backfill(store, "facts", old.limit(0), "order_date", d(2018, 2, 1), d(2018, 2, 28))
    assert sorted(r.order_key for r in after.collect()) == ["k1", "k3"]


def test_incremental_facts_equal_a_full_build(spark, scratch, sf0001):
    headers = spark.read.parquet(os.path.join(sf0001, "order_headers.parquet"))
    earlier = Warehouse(spark, sf0001, raw_overrides={"order_headers": headers.where("order_purchase_timestamp < '2018-04'")})
    for load_facts, model in ((star.load_order_facts, "order_facts"), (star.load_order_item_facts, "order_item_facts")):
        store = TableStore.create(spark, "facts", base=scratch)
        load_facts(earlier, store)
        now = Warehouse(spark, sf0001)
        stored = load_facts(now, store)
        full = getattr(now, model)
        assert_same_rows(rows(stored.select(*full.columns).collect()), rows(full.collect()), model)


def empty_warehouse(spark) -> Warehouse:
    raw = {
        name: spark.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
        for name, schema in RAW_SCHEMAS.items()
    }
    return Warehouse(spark, "", raw_overrides=raw)


def test_star_schema_reads_shared_models_from_the_store(spark, tmp_path):
    w = empty_warehouse(spark)
    star.store_models(w, TableStore(spark, str(tmp_path / "star")), star.STAR_MODELS)
    for table, model in ((w.order_facts, "enriched_orders"), (w.order_item_facts, "enriched_items"), (w.seller_dim, "sold_items")):
        assert any(f"model_{model}/" in file for file in table.inputFiles()), model


def test_full_build_stores_each_table_once_and_reads_it_later(spark, tmp_path):
    w, store = empty_warehouse(spark), TableStore(spark, str(tmp_path / "build"))
    star.build_warehouse(w, store)
    assert not store.exists("model_customer_dim")
    for model, table in (("cohort_dim", "cohort_dimension"), ("product_dim", "product_dimension"), ("buyers", "customer_dimension")):
        assert all(f"/{table}/" in file for file in getattr(w, model).inputFiles()), model


def test_stored_star_schema_joins_by_key(spark, scratch, sf0001):
    store = TableStore.create(spark, "star", base=scratch)
    found = {(r.from_table, r.from_column): r for r in star.keyed_star_schema(spark, sf0001, store).collect()}
    assert len(found) == 9
    for table, column in found:
        row = found[table, column]
        assert row.from_rows == store.read(table).count()
        if column in ("order_date_key", "product_key", "seller_key", "cohort_key"):
            assert row.unmatched_rows == store.read(table).where(f"{column} IS NULL").count()
    facts, people = store.read("order_facts"), store.read("customer_dimension")
    known = facts.join(people, "customer_key").count()
    assert known == found["order_facts", "customer_key"].matched_rows > 0
    assert {"created_at", "updated_at"} <= set(facts.columns) & set(people.columns)


def test_ingest_dataset_from_csv_round_trip(spark, scratch, sf0001):
    store = TableStore.create(spark, "csv-load", base=scratch)
    folder = store.path("files")
    tables = {"sellers": "sellers.csv", "order_payments": "payments.csv"}
    originals = {}
    for table, file_name in tables.items():
        df = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        originals[table] = df
        (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, file_name)))
    audit = load.ingest_dataset(spark, folder, {f: t for t, f in tables.items()}, store)
    counts = {r.table_name: r.rows_count for r in audit.collect()}
    for table, df in originals.items():
        stored = store.read(f"raw_{table}")
        assert counts[table.upper()] == df.count()
        assert_same_rows(rows(stored.collect()), rows(df.collect()), table)
    inferred = load.ingest_csv(spark, os.path.join(folder, tables["order_payments"]))
    assert dict(inferred.dtypes)["payment_value"] == "double"
    with pytest.raises(load.MissingSourceError):
        load.ingest_dataset(spark, folder, {"absent.csv": "sellers"}, store)


def test_store_replaces_only_its_own_tables(spark, scratch):
    first = TableStore.create(spark, "own", base=scratch)
    df = spark.createDataFrame([(1,)], "v int")
    first.replace("t", df)
    first.replace("t", df)
    other = TableStore(spark, first.root)
    with pytest.raises(FileExistsError):
        other.replace("t", df)
    assert other.read("t").count() == 1
    TableStore(spark, first.root, allow_replace=True).replace("t", spark.createDataFrame([(2,), (3,)], "v int"))
    assert other.read("t").count() == 2
