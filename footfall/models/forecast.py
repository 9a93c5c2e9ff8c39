"""Forecast hourly entries per area."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, date_of, time_literal
from footfall.operators.traffic import (
    hour_start,
    count_hourly_entries,
    fill_missing_hours,
)
from footfall.session import materialize


def forecast_entries(
    events: DataFrame, start: datetime, hours_ahead: int = 168
) -> DataFrame:
    """Return (area_id, hour_start, actual, predicted) from `start`, which must be on the hour.

    The model is fitted only on scans before `start`. It multiplies the area's baseline for the hour of
    day by a park-wide weekday factor. The baseline is the median across days, each normalised to an
    average day, which makes it robust to one-off traffic spikes and reader outages.
    """
    hourly_entries = materialize(
        count_hourly_entries(events).filter(F.col("entries") > 0)
    )
    history = hourly_entries.filter(hour_start() < time_literal(start))

    daily = history.groupBy("event_date").agg(F.sum("entries").alias("park_entries"))
    avg_daily_entries = daily.agg(F.avg("park_entries")).scalar()
    daily = daily.select(
        "event_date", (F.col("park_entries") / avg_daily_entries).alias("busyness")
    )
    weekday_factors = daily.groupBy(F.weekday("event_date").alias("weekday")).agg(
        F.avg("busyness").alias("busyness")
    )
    baseline = (
        fill_missing_hours(history)
        .join(daily, "event_date")
        .groupBy("area_id", "hour_of_day")
        .agg(F.median(F.col("entries") / F.col("busyness")).alias("usual"))
    )

    hour_offsets = F.explode(F.sequence(F.lit(0), F.lit(hours_ahead - 1)))
    time = time_literal(start) + F.lit(HOUR) * F.col("hours_ahead")
    forecast_grid = (
        history.select("area_id")
        .distinct()
        .withColumn("hours_ahead", hour_offsets)
        .withColumns(
            {
                "event_date": date_of(time),
                "hour_of_day": F.hour(time),
                "weekday": F.weekday(date_of(time)),
            }
        )
    )
    return (
        forecast_grid.join(
            hourly_entries, ["area_id", "event_date", "hour_of_day"], "left"
        )
        .join(baseline, ["area_id", "hour_of_day"], "left")
        .join(weekday_factors, "weekday", "left")
        .fillna({"entries": 0, "usual": 0.0, "busyness": 1.0})
        .withColumn("predicted", F.col("usual") * F.col("busyness"))
        .select("area_id", hour_start(), F.col("entries").alias("actual"), "predicted")
    )
