"""Entry and exit counts per tumbling window. Windows are start-inclusive and end-exclusive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    format_duration,
    floor_time,
    start_of_day,
)
from footfall.functions.scans import is_entry, located, entry_exit_counts, step


def aggregate_per_period(
    events: DataFrame,
    keys: Sequence[str],
    period: timedelta,
    *aggregates: Column,
    time: str = "event_time"
) -> DataFrame:
    """Aggregate scans by key and tumbling window, identifying each window by its `window_end`."""
    grouped = events.groupBy(*keys, F.window(time, format_duration(period))).agg(
        *aggregates
    )
    agg_columns = grouped.columns[len(keys) + 1 :]
    return grouped.select(*keys, F.col("window.end").alias("window_end"), *agg_columns)


def compute_area_traffic(events: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Return (area_id, window_end, in_count, out_count) for each area and window with at least one scan."""
    return aggregate_per_period(
        located(events), ["area_id"], period, *entry_exit_counts()
    )


def net_change(events: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Return entries minus exits per area and window as (area_id, window_end, net_change)."""
    return aggregate_per_period(
        located(events), ["area_id"], period, F.sum(step()).alias("net_change")
    )


def sum_traffic_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("in_count", "out_count")]


def with_park_totals(traffic: DataFrame) -> DataFrame:
    """Return area traffic plus a park-wide total row for each window, flagged by `is_park`."""
    return traffic.groupingSets(
        [["area_id", "window_end"], ["window_end"]], "area_id", "window_end"
    ).agg(F.grouping("area_id").cast("int").alias("is_park"), *sum_traffic_counts())


def count_hourly_entries(events: DataFrame) -> DataFrame:
    """Return (area_id, event_date, hour_of_day, entries) for each area and hour with at least one scan."""
    hourly = aggregate_per_period(
        located(events), ["area_id"], HOUR, F.count_if(is_entry()).alias("entries")
    )
    start = F.col("window_end") - F.lit(HOUR)
    return hourly.select(
        "area_id",
        date_of(start).alias("event_date"),
        F.hour(start).alias("hour_of_day"),
        "entries",
    )


def fill_missing_hours(hourly_entries: DataFrame) -> DataFrame:
    """Zero-fill `count_hourly_entries` output so each observed (area, hour of day) appears on every observed date."""
    dates = hourly_entries.agg(F.collect_set("event_date")).scalar()
    time_spine = (
        hourly_entries.select("area_id", "hour_of_day")
        .distinct()
        .withColumn("event_date", F.explode(dates))
    )
    return time_spine.join(
        hourly_entries, ["area_id", "event_date", "hour_of_day"], "left"
    ).fillna(0, "entries")


def hour_start() -> Column:
    """Return the start timestamp of a `count_hourly_entries` row."""
    return (start_of_day("event_date") + F.lit(HOUR) * F.col("hour_of_day")).alias(
        "hour_start"
    )


def compute_weekly_profile(hourly_entries: DataFrame) -> DataFrame:
    """Compute total, mean and maximum entries per area, weekday (1 is Monday) and hour of day.

    The mean is over all dates of that weekday on which the park had any scan.
    """
    hourly_entries = hourly_entries.withColumn("weekday", F.weekday("event_date") + 1)
    open_date_counts = hourly_entries.groupBy("weekday").agg(
        F.count_distinct("event_date").alias("open_dates")
    )
    entry_stats = (
        hourly_entries.filter(F.col("entries") > 0)
        .groupBy("area_id", "weekday", "hour_of_day")
        .agg(F.sum("entries").alias("entries"), F.max("entries").alias("max_entries"))
    )
    avg_entries = F.col("entries") / F.col("open_dates")
    return entry_stats.join(open_date_counts, "weekday").select(
        "area_id",
        "weekday",
        "hour_of_day",
        "entries",
        avg_entries.alias("avg_entries"),
        "max_entries",
    )


def find_anomalous_hours(
    hourly_entries: DataFrame, min_score: float = 5.0
) -> DataFrame:
    """Find hourly entry counts at least `min_score` median absolute deviations (MAD) from the median.

    Both statistics are computed per area and hour of day. The MAD is clamped to at least 1 so that a single
    visitor does not trigger an anomaly in a low-traffic area.
    """
    area_hour_window = Window.partitionBy("area_id", "hour_of_day")
    deviation = F.col("entries") - F.col("usual")
    return (
        fill_missing_hours(hourly_entries)
        .withColumn("usual", F.median("entries").over(area_hour_window))
        .withColumn(
            "score",
            deviation
            / F.greatest(F.median(F.abs(deviation)).over(area_hour_window), F.lit(1.0)),
        )
        .filter(F.abs("score") >= min_score)
        .select("area_id", hour_start(), "entries", "usual", "score")
    )


def to_rollup_periods(traffic: DataFrame) -> DataFrame:
    """Convert per-minute traffic to the input and output schema of `roll_up`."""
    return traffic.select(
        "area_id",
        (F.col("window_end") - F.lit(MINUTE)).alias("period_start"),
        F.lit("minute").alias("grain"),
        "in_count",
        "out_count",
        F.col("in_count").alias("peak_minute_in"),
    )


def roll_up(
    periods: DataFrame, minute_retention_days: int = 2, hour_retention_days: int = 8
) -> DataFrame:
    """Downsample traffic by age, measured in days from the latest date in the data.

    Rows move to hourly grain at `minute_retention_days` and to daily grain at `hour_retention_days`.
    Totals and peak per-minute entries are preserved. Rows never return to a finer grain.
    """
    start = F.col("period_start")
    age_days = F.datediff(periods.agg(F.max(date_of(start))).scalar(), date_of(start))
    grain = F.col("grain")
    target_grain = (
        F.when((age_days >= hour_retention_days) | (grain == "day"), "day")
        .when((age_days >= minute_retention_days) | (grain == "hour"), "hour")
        .otherwise("minute")
    )
    truncated_start = (
        F.when(grain == "day", floor_time(start, DAY))
        .when(grain == "hour", floor_time(start, HOUR))
        .otherwise(start)
    )
    return (
        periods.withColumn("grain", target_grain)
        .groupBy("area_id", truncated_start.alias("period_start"), "grain")
        .agg(*sum_traffic_counts(), F.max("peak_minute_in").alias("peak_minute_in"))
    )
