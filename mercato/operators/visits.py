"""Visits: a user's site events, cut where they paused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import ntz_micros

PAUSE_MINUTES = 30
EVENT_COUNTS = {"views": "view", "clicks": "click", "signups": "signup", "errors": "error", "purchases": "purchase"}


def unique_events(events: DataFrame) -> DataFrame:
    """Events with a time and a user, one per ``event_id``: the earliest, then
    the smallest user, type and value, NULLs last."""
    type_, value = F.col("event_type"), F.col("value")
    order = F.struct("ts", "user_id", type_.isNull().alias("no_type"), "event_type", value.isNull().alias("no_value"), "value")
    known = events.where("ts IS NOT NULL AND user_id IS NOT NULL")
    return known.groupBy("event_id").agg(F.min(order).alias("e")).select("event_id", "e.ts", "e.user_id", "e.event_type", "e.value")


def site_visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: its first and last event, counts by type and the value
    of its purchases. An event ``pause_minutes`` or more after the user's
    previous one starts a new visit.

    Two events in the same slot of that length are always of one visit. Slots
    are summed first, which leaves a user at most one row per slot, whatever
    their number of events; only these rows are put in order.
    """
    pause = pause_minutes * 60_000_000
    bought = F.when(F.col("event_type") == "purchase", F.coalesce("value", F.lit(0.0)))
    slots = unique_events(events).groupBy("user_id", F.floor(ntz_micros("ts") / pause).alias("slot")).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.coalesce(F.col("event_type") == kind, F.lit(False))).alias(name) for name, kind in EVENT_COUNTS.items()],
        F.coalesce(F.sum(bought), F.lit(0.0)).alias("purchase_value"),
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    waited = ntz_micros("visit_start") - ntz_micros(F.lag("visit_end").over(by_time))
    visits = slots.withColumn("_new", F.coalesce(waited >= pause, F.lit(True)).cast("int"))
    visits = visits.withColumn("_visit", F.sum("_new").over(by_time))
    sums = ("events", *EVENT_COUNTS, "purchase_value")
    return visits.groupBy("user_id", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *[F.sum(c).alias(c) for c in sums]
    ).drop("_visit")
