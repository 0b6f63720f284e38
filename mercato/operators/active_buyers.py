"""Active buyers over any range of days, from one small summary per day.

A day's summary is a sketch of the set of its buyers. Sketches of several days
merge into that of the whole range, in which a buyer counts once however often
they ordered, so the orders are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.incremental import replace_rows, with_month
from mercato.sources.store import TableStore

TABLE = "buyers_by_day"
# 2^14 registers: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def day_summaries(orders: DataFrame) -> DataFrame:
    """``date`` and ``buyers``, the sketch of that day's buyers. Orders without a
    date or a known buyer are left out."""
    known = orders.where("order_date IS NOT NULL AND customer_unique_id IS NOT NULL")
    return known.groupBy(F.col("order_date").alias("date")).agg(
        F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers")
    )


def store_summaries(store: TableStore, orders: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Store the summaries of all days, or compute those of ``days`` (one column
    ``date``) anew from ``orders`` and leave the others as they are."""
    if days is None:
        return store.replace(TABLE, with_month(day_summaries(orders), "date"), partition_by=["order_month"])
    days = days.select("date").distinct()
    changed = orders.join(days, orders.order_date == days.date, "left_semi")
    return replace_rows(store, TABLE, "order_month", days, with_month(day_summaries(changed), "date"))


def buyers_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: about how many buyers ordered from ``start`` to ``end``."""
    return summaries.where(F.col("date").between(F.lit(start), F.lit(end))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers")
    )


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_buyers(summaries: DataFrame, calendar: DataFrame, ranges=(7, 28, 90, 365)) -> DataFrame:
    """Per calendar day, about how many buyers ordered in the ``ranges`` of days
    that end on it, as ``buyers_<n>d``.

    Merging a day twice changes nothing, so any range is the union of two
    overlapping ones whose length is a power of two. These double from day to
    day, and no range is merged day by day. The calendar has no gaps and one
    row a day, so its one window stays small.
    """
    days = Window.orderBy("date")
    spans = calendar.select("date").join(summaries.select("date", F.col("buyers").alias("_1")), "date", "left")
    length, columns = 1, {}
    for days_back in sorted(ranges):
        while 2 * length <= days_back:
            spans = spans.withColumn(f"_{2 * length}", _merged(F.col(f"_{length}"), F.lag(f"_{length}", length).over(days)))
            length *= 2
        span = F.col(f"_{length}")
        earlier = F.lag(span, days_back - length).over(days) if days_back > length else span
        columns[days_back] = F.coalesce(F.hll_sketch_estimate(_merged(span, earlier)), F.lit(0)).cast("double")
    return spans.select("date", *[columns[n].alias(f"buyers_{n}d") for n in ranges])
