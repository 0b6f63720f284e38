"""Order changes per hour and status, published while they arrive.

Changes are counted in the hour they happened. Late records therefore change
hours that were published before, and a copy that arrives out of turn may even
move a change to another hour. A streaming aggregate keeps, for every change,
the record that counts and the months that its records named; each micro-batch
then rewrites those months alone.

Progress and state lie in the checkpoint. A batch that is replayed after a
failure gives the same rows again, and rewriting a month with them changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import strip_ws, year_month
from mercato.sources.store import TableStore
from mercato.streaming.orders import feed_schema

CHANGES, FLOW, MONTH = "counted_changes", "hourly_flow", "month"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def counted_changes(records: DataFrame) -> DataFrame:
    """One row per ``change_id``: ``counted``, its first record to arrive (then
    the earliest change, the smallest status and operation), and ``months``, all
    months in which its records say that it happened. Works on streams, too."""
    first = F.min(F.struct("received_at", "changed_at", strip_ws("order_status").alias("order_status"), "op"))
    return records.groupBy("change_id").agg(first.alias("counted"), F.collect_set(year_month("changed_at")).alias("months"))


def hourly_flow(changes: DataFrame) -> DataFrame:
    """Changes per hour and status, with the last arrival among them."""
    at = F.col("changed_at")
    into_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.extract(F.lit("SECOND"), at))
    return changes.groupBy(
        MONTH, (at - into_hour).alias("hour_start"), F.when(F.col("op") == "D", "deleted").otherwise(F.col("order_status")).alias("order_status")
    ).agg(F.count(F.lit(1)).alias("changes"), F.max("received_at").alias("settled_at"))


def by_month(rows: DataFrame) -> DataFrame:
    """``rows`` with each month in one task, or in a few if it is large, so that
    its folder gets few files."""
    return rows.hint("rebalance", F.col(MONTH))


def publish_batch(store: TableStore, batch: DataFrame) -> None:
    """Rewrite the months that a batch of :func:`counted_changes` touches."""
    batch = store.replace("latest_batch", batch)
    months = [r[0] for r in batch.select(F.explode("months")).distinct().collect()]
    if not months:
        return
    fresh = batch.select("change_id", "counted.*", year_month("counted.changed_at").alias(MONTH))
    if store.exists(CHANGES):
        kept = store.read(CHANGES).where(F.col(MONTH).isin(months)).join(batch, "change_id", "left_anti")
        fresh = store.replace("rewritten_months", by_month(fresh.unionByName(kept.select(*fresh.columns))), partition_by=[MONTH])
        changes = store.replace_partitions(CHANGES, by_month(fresh), MONTH, months)
    else:
        changes = store.replace(CHANGES, by_month(fresh), partition_by=[MONTH])
    flow = by_month(hourly_flow(changes.where(F.col(MONTH).isin(months))))
    if store.exists(FLOW):
        store.replace_partitions(FLOW, flow, MONTH, months)
    else:
        store.replace(FLOW, flow, partition_by=[MONTH])


def count_order_changes(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str, max_files_per_trigger: int = 1000,
    state_partitions: int = 32,
) -> DataFrame:
    """Take in every file landed since the last run and return all hours so far.

    To go on in a new process, open ``store`` on the same root with
    ``allow_replace=True``. The state holds one row per change; on large feeds
    keep it in the RocksDB state store. Every micro-batch opens and saves each of
    the ``state_partitions``, whose number is fixed when the checkpoint is first
    used: choose it by the size of the state, not of the cluster's largest shuffle.
    """
    stream = spark.readStream.schema(feed_schema()).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    writer = (
        counted_changes(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: publish_batch(store, batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    # A stream copies the session's settings when it starts.
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions)
    query.awaitTermination()
    schema = "hour_start timestamp_ntz, order_status string, changes bigint, settled_at timestamp_ntz"
    if not store.exists(FLOW):
        return spark.createDataFrame([], schema)
    return store.read(FLOW).select("hour_start", "order_status", "changes", "settled_at")
