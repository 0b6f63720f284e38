"""Streaming ingest of the order change feed into a current-orders table.

Landed files are read as a stream with a declared schema; the checkpoint
records which files were processed, so a restart resumes where the last run
stopped. Each micro-batch is reduced to one winning record per order and
appended to the stored table as a partition of its own, so a small batch
writes little; readers pick the latest record of each order. Now and then the
partitions are folded into one of their own. The table keeps deleted orders as tombstones,
so a late, older record can never bring a deleted order back.

The winner is, per order, the record with the greatest (``changed_at``,
``change_id``). That choice is associative, commutative and idempotent, so the
result does not depend on file order, batch boundaries, folding or a batch
being replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.changes import ORDER_COLUMNS, typed_feed, winning_records
from mercato.sources.schemas import RAW_SCHEMAS, ORDER_TIME_COLUMNS
from mercato.sources.store import TableStore

TABLE = "current_orders"
BATCH = "batch_id"
BATCHES_TO_FOLD = 50

STATE_COLUMNS = ["op", *ORDER_COLUMNS, "changed_at", "change_id"]


def append_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Add the winners of one micro-batch of raw feed records. A replayed
    batch replaces its own partition."""
    winners = winning_records(typed_feed(batch)).select(*STATE_COLUMNS, F.lit(batch_id).cast("long").alias(BATCH))
    if store.exists(TABLE):
        store.replace_partitions(TABLE, winners, BATCH, [batch_id])
    else:
        store.replace(TABLE, winners, partition_by=[BATCH])


def fold_batches(store: TableStore) -> None:
    """Fold all partitions into a new one below zero, which no batch ever
    writes, so a replayed batch cannot replace it. The others are emptied after
    it is written: a failure in between leaves copies, which change nothing."""
    table = store.read(TABLE)
    batches = [r[0] for r in table.select(BATCH).distinct().collect()]
    if len(batches) > 1:
        staging = f"{TABLE}__folded"
        folded = winning_records(table).withColumn(BATCH, F.lit(min(0, *batches) - 1).cast("long"))
        store.replace(staging, folded, partition_by=[BATCH])
        store.replace_partitions(TABLE, store.read(staging), BATCH, batches)


def feed_schema() -> T.StructType:
    return RAW_SCHEMAS["order_status_feed"]


def ingest_order_feed(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Process every file landed so far (``availableNow``) and return the live orders.

    A restart in a new process resumes from ``checkpoint_dir``; open ``store``
    on the same root with ``allow_replace=True`` so it may update the table
    written by the earlier run.
    """
    reader = spark.readStream.schema(feed_schema()).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(store, batch, batch_id)
        if (batch_id + 1) % BATCHES_TO_FOLD == 0:
            fold_batches(store)

    query = (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_orders(store)


def current_orders(store: TableStore) -> DataFrame:
    """Live orders: the latest record of each, unless it is a delete."""
    return (
        winning_records(store.read(TABLE))
        .filter(F.col("op") != "D")
        .select(
            "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, "changed_at",
            F.col("change_id").cast("bigint"),
        )
    )
