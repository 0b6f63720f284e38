"""Monitoring of the landing folder of order changes.

Landed files are read as a stream into a stored table of arrival times; the
checkpoint and the table's own log keep a restart from losing or repeating
records. The daily report is computed from that table, so it depends neither
on the order of the files nor on the batches they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import ntz_seconds_between
from mercato.sources.store import TableStore
from mercato.streaming.orders import feed_schema

TABLE = "landed_records"
LATE_SECONDS = 3 * 86_400  # the look-back of the incremental loads


def arrivals_per_day(records: DataFrame) -> DataFrame:
    """Per day of arrival: all records, changes that arrived for the first
    time, copies sent again, and the late ones among the first with their
    greatest delay. Needs ``change_id``, ``changed_at`` and ``received_at``."""
    first = records.groupBy("change_id").agg(F.min(F.struct("received_at", "changed_at")).alias("a")).select("a.*")
    delay = ntz_seconds_between("changed_at", "received_at")
    new = first.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("new_changes"),
        F.count_if(delay > LATE_SECONDS).alias("late_changes"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )
    days = records.groupBy(F.to_date("received_at").alias("arrival_date")).agg(F.count(F.lit(1)).alias("records"))
    new_changes = F.coalesce("new_changes", F.lit(0))
    return days.join(new, "arrival_date", "left").select(
        "arrival_date", "records", new_changes.alias("new_changes"),
        (F.col("records") - new_changes).alias("resent_records"),
        F.coalesce("late_changes", F.lit(0)).alias("late_changes"), "max_delay_seconds",
    )


def monitor_landing_feed(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Take in every file landed since the last run and report all days so far."""
    stream = spark.readStream.schema(feed_schema()).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    query = (
        stream.select("change_id", "changed_at", "received_at")
        .writeStream.format("parquet")
        .option("path", store.path(TABLE))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return arrivals_per_day(spark.read.schema("change_id long, changed_at timestamp_ntz, received_at timestamp_ntz").parquet(store.path(TABLE)))
