"""The order change feed: winning records, applying the log to a snapshot,
snapshot differences, status history and batches whose columns drift.

Every record carries the whole order as it stood after the change. The
winning record of an order is the one with the greatest ``changed_at``, then
the greatest ``change_id``; re-sent copies share a ``change_id`` and so count
once. ``max_by`` over that ordering is a partial aggregate, so an order with
many changes is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import ntz_micros, strip_ws, ts_ntz
from mercato.sources.schemas import ORDER_TIME_COLUMNS

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed records with the status trimmed and the order times parsed."""
    return feed.select(
        "change_id", "op", "order_id", "customer_id",
        strip_ws("order_status").alias("order_status"),
        *[ts_ntz(c).alias(c) for c in ORDER_TIME_COLUMNS],
        "changed_at", "received_at", "source_file",
    )


def typed_snapshot(order_headers: DataFrame) -> DataFrame:
    """Raw order headers in the feed's shape: status trimmed, times parsed."""
    return order_headers.select(
        "order_id", "customer_id", strip_ws("order_status").alias("order_status"),
        *[ts_ntz(c).alias(c) for c in ORDER_TIME_COLUMNS],
    )


def winning_records(feed: DataFrame) -> DataFrame:
    """One row per order: its latest record (by changed_at, then change_id).

    Copies of one change share every field but the arrival time, so the
    ordering continues with the earliest arrival and then the record itself,
    which makes the choice deterministic even for conflicting copies.
    """
    fields = ["op", *ORDER_COLUMNS, "changed_at", "change_id"]
    arrival = F.col("received_at") if "received_at" in feed.columns else F.lit(None).cast("timestamp_ntz")
    order = F.struct(
        F.col("changed_at"), F.col("change_id"), (-ntz_micros(arrival)).alias("_first_arrival"),
        *[F.col(c) for c in fields],
    )
    record = F.struct(*[F.col(c) for c in fields])
    return feed.groupBy(F.col("order_id").alias("_oid")).agg(F.max_by(record, order).alias("w")).select("w.*")


def unique_changes(feed: DataFrame) -> DataFrame:
    """One record per change_id: the first to arrive (the original of any
    re-sent copy); conflicting copies that arrived together keep the latest
    changed_at, then the greatest record."""
    fields = [c for c in feed.columns if c != "change_id"]
    order = F.struct(
        (-ntz_micros("received_at")).alias("_first_arrival"),
        *[F.col(c) for c in ["changed_at", *[f for f in fields if f not in ("received_at", "changed_at")]]],
    )
    return feed.groupBy("change_id").agg(F.max_by(F.struct(*fields), order).alias("r")).select(
        "change_id", "r.*"
    ).select(*feed.columns)


def apply_changes(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """The snapshot after the log: winning inserts and updates replace or add
    orders, winning deletes remove them, orders without records stay."""
    winners = winning_records(typed_feed(feed))
    untouched = snapshot.join(winners.select("order_id"), "order_id", "left_anti")
    upserts = winners.filter(F.col("op") != "D").select(*ORDER_COLUMNS)
    return untouched.select(*ORDER_COLUMNS).unionByName(upserts)


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "order_id") -> DataFrame:
    """Per key that differs: 'insert' (only new), 'delete' (only old) or
    'update' (any column different, NULLs equal to NULLs)."""
    cols = [c for c in old.columns if c != key]
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    kind = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(~same, "update")
    )
    return o.join(n, key, "full_outer").select(key, kind.alias("change_type")).filter(
        F.col("change_type").isNotNull()
    )


def status_history(feed: DataFrame) -> DataFrame:
    """Validity intervals of each order's status (slowly changing history).

    Of records with equal times the one with the greatest (change_id, op,
    status) counts. A record whose status is that of the open interval adds
    nothing; a delete closes the open interval, and the next record opens one
    whatever its status. An order has a handful of records, so the per-order
    window is small whatever the feed's size.
    """
    latest = F.max(F.struct("change_id", "op", "order_status")).alias("r")
    records = typed_feed(feed).groupBy("order_id", "changed_at").agg(latest).select("order_id", "changed_at", "r.*")
    w = Window.partitionBy("order_id").orderBy("changed_at")
    previous = F.lag(F.struct("op", "order_status")).over(w)
    marked = records.withColumn("_previous", previous)
    kept = marked.filter(
        (F.col("op") == "D")
        | F.col("_previous").isNull()
        | (F.col("_previous.op") == "D")
        | ~F.col("order_status").eqNullSafe(F.col("_previous.order_status"))
    )
    versions = kept.withColumn("valid_to", F.lead("changed_at").over(w)).filter(F.col("op") != "D")
    return versions.select(
        "order_id", "order_status", F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def conform_batches(
    batches: list[DataFrame], schema: T.StructType, renames: dict[str, str] | None = None
) -> DataFrame:
    """Align batches whose columns drift to one declared ``schema``.

    Known old names are renamed (``renames`` maps old to declared), columns
    missing from a batch become NULL, extra columns are dropped, and values
    are cast with ``try_cast`` so an unparseable value becomes NULL instead of
    failing the load. The batches are then unioned by name.
    """
    renames = renames or {}
    out = None
    for batch in batches:
        for old, new in renames.items():
            if old in batch.columns and new not in batch.columns:
                batch = batch.withColumnRenamed(old, new)
        cols = []
        for f in schema.fields:
            if f.name in batch.columns:
                cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        aligned = batch.select(*cols)
        out = aligned if out is None else out.unionByName(aligned)
    return out
