"""Incremental loads of month-partitioned fact tables.

A load recomputes only rows newer than the stored maximum date less a
look-back, upserts them by key and rewrites only the month partitions it
touches. Merged partitions are staged in the store before they replace the
live ones, because Spark cannot overwrite a path it is reading in the same
job. Reruns on unchanged input rewrite the same rows, so they are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.sources.store import TableStore

PARTITION = "order_month"


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format(F.col(date_col), "yyyy-MM"))


def incremental_cutoff(stored: DataFrame, date_col: str, lookback_days: int) -> dt.date | None:
    """Stored maximum date less the look-back; None when the table is empty."""
    latest = stored.agg(F.max(date_col)).first()[0]
    return None if latest is None else latest - dt.timedelta(days=lookback_days)


def incremental_slice(
    source: DataFrame, date_col: str, cutoff: dt.date | None, latest: dt.date | None = None, date_keys: list[str] = ()
) -> DataFrame:
    """Rows dated strictly after ``cutoff`` (all rows when there is none), rows
    without a date, which no cutoff can tell from new ones, and rows with one
    of ``date_keys`` after ``latest``: the calendar of the stored table ended
    there, so it holds NULL for those keys."""
    if cutoff is None:
        return source
    due = F.col(date_col).isNull() | (F.col(date_col) > F.lit(cutoff))
    for key in date_keys:
        due = due | (F.col(key) > int(latest.strftime("%Y%m%d")))
    return source.filter(due)


def replace_rows(store: TableStore, name: str, partition: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace the stored rows that match ``keys`` by ``rows``, whose keys are
    among them. Only partitions that lose or gain a row are read in full and
    rewritten."""
    stored, key = store.read(name), keys.columns
    old = stored.join(keys, key, "left_semi").select(partition)
    touched = [r[0] for r in old.union(rows.select(partition)).distinct().collect()]
    # A list of values reaches the scan as a partition filter.
    in_touched = F.col(partition).isin([v for v in touched if v is not None])
    if None in touched:
        in_touched = in_touched | F.col(partition).isNull()
    kept = stored.filter(in_touched).join(keys, key, "left_anti")
    staging = f"{name}__staging"
    store.replace(staging, kept.unionByName(rows.select(*kept.columns)), partition_by=[partition])
    return store.replace_partitions(name, store.read(staging).select(*stored.columns), partition, touched)


def merge_upsert(store: TableStore, name: str, updates: DataFrame, key: str, date_col: str) -> DataFrame:
    """Replace every stored row whose key is in ``updates`` by the update rows
    of that key, in whichever month they now lie, and insert new keys."""
    return replace_rows(store, name, PARTITION, updates.select(key).distinct(), with_month(updates, date_col))


def incremental_load(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: str,
    date_col: str = "order_date",
    lookback_days: int = 3,
    date_keys: list[str] = (),
) -> DataFrame:
    """First run (no table): store every row, partitioned by order month.
    Later runs: upsert rows after the stored maximum date less
    ``lookback_days``, and those whose ``date_keys`` the calendar now reaches;
    an existing but empty table loads every row."""
    if not store.exists(name):
        return store.replace(name, with_month(source, date_col), partition_by=[PARTITION])
    cutoff = incremental_cutoff(store.read(name), date_col, lookback_days)
    latest = cutoff and cutoff + dt.timedelta(days=lookback_days)
    return merge_upsert(store, name, incremental_slice(source, date_col, cutoff, latest, date_keys), key, date_col)


def backfill(
    store: TableStore, name: str, source: DataFrame, date_col: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Rebuild rows with ``date_col`` in [start, end] from ``source``,
    rewriting only the month partitions in the range; rows of those months
    outside the range keep their stored values."""
    in_range = F.col(date_col).between(F.lit(start), F.lit(end))
    fresh = with_month(source.filter(in_range), date_col)
    stored = store.read(name)
    months = [m.strftime("%Y-%m") for m in _month_starts(start, end)]
    kept = stored.filter(F.col(PARTITION).isin(months) & ~in_range)
    merged = kept.unionByName(fresh.select(*stored.columns))
    staging = f"{name}__backfill"
    store.replace(staging, merged, partition_by=[PARTITION])
    return store.replace_partitions(name, store.read(staging).select(*stored.columns), PARTITION, months)


def _month_starts(start: dt.date, end: dt.date):
    m = dt.date(start.year, start.month, 1)
    while m <= end:
        yield m
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
