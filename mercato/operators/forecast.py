"""Forecast of daily revenue for budget planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
LEVEL_DAYS = 28
PROFILE_DAYS = 84


def revenue_forecast(daily_revenue: DataFrame, origin: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``forecast_revenue`` of each of the ``horizon`` days after ``origin``, next
    to ``actual_revenue`` where the series reaches that far.

    The level is the mean of the last :data:`LEVEL_DAYS` days; each weekday's
    share of it comes from the last :data:`PROFILE_DAYS`. Only days up to
    ``origin`` are learnt from; without any the forecast is 0.
    """
    last = F.lit(origin)
    series = daily_revenue.select("date", F.col("total_revenue").alias("actual_revenue"))
    past = series.where(F.col("date").between(F.date_sub(last, PROFILE_DAYS - 1), last))
    revenue = F.col("actual_revenue").cast("double")
    level = past.where(F.col("date") > F.date_sub(last, LEVEL_DAYS)).agg(F.avg(revenue)).scalar()
    mean = past.agg(F.avg(revenue)).scalar()
    # Each weekday's mean is drawn to the overall one as if it held two more such days.
    weekdays = past.groupBy(F.weekday("date").alias("weekday")).agg(
        ((F.sum(revenue) + 2 * mean) / (F.count(F.lit(1)) + 2)).alias("usual")
    )
    ahead = daily_revenue.sparkSession.range(1, horizon + 1).select(F.date_add(last, F.col("id").cast("int")).alias("date"))
    return ahead.join(weekdays, F.weekday("date") == F.col("weekday"), "left").join(series, "date", "left").select(
        "date", F.greatest(F.lit(0.0), F.coalesce(level * F.try_divide("usual", mean), level, F.lit(0.0))).alias("forecast_revenue"),
        "actual_revenue",
    )
