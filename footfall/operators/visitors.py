"""Visitor-level metrics: presence, dwell time and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    HOUR,
    date_of,
    floor_time,
    minutes_between,
    time_literal,
)
from footfall.functions.scans import (
    EVENT_ORDER,
    entries,
    identified,
    is_entry,
    is_exit,
    located,
    passages,
)
from footfall.operators.orderings import visitor_area_timeline, lead_measures
from footfall.operators.ranking import last_row_per_key
from footfall.operators.timeline import preceding_max

PARK_CROWDING_THRESHOLD = 150


def get_latest_passages(events: DataFrame) -> DataFrame:
    """Return each visitor's latest entry or exit from a batch or streaming DataFrame."""
    return last_row_per_key(
        passages(events).select("user_id", *EVENT_ORDER, "area_id", "action"),
        ["user_id"],
        EVENT_ORDER,
    )


def count_active_visitors(
    latest_passages: DataFrame, threshold: int = PARK_CROWDING_THRESHOLD
) -> DataFrame:
    """Return one row with the entry count in `get_latest_passages` output and whether it exceeds `threshold`."""
    active_count = F.count_if(is_entry())
    return latest_passages.agg(
        active_count.alias("active_visitors"),
        (active_count > threshold).alias("over_threshold"),
    )


def get_visitors_inside(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return visitors whose latest passage at or before `as_of` is an entry, with their area and time since entry."""
    cutoff = time_literal(as_of)
    return (
        get_latest_passages(events.filter(F.col("event_time") <= cutoff))
        .filter(is_entry())
        .select(
            "user_id",
            "area_id",
            F.col("event_time").alias("entry_time"),
            minutes_between("event_time", cutoff).alias("minutes_inside"),
            (date_of("event_time") == date_of(cutoff)).alias("entered_today"),
        )
    )


def compute_avg_time_in_park(events: DataFrame) -> DataFrame:
    """Return one row with the mean time from first entry to last exit and the number of visitors included.

    Durations are in whole minutes. Only visitors with an exit at or after their first entry are included.
    """
    event_time = F.col("event_time")
    return (
        passages(events)
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_entry(), event_time)).alias("first_in"),
            F.max(F.when(is_exit(), event_time)).alias("last_out"),
        )
        .filter(F.col("last_out") >= F.col("first_in"))
        .agg(
            F.avg(minutes_between("first_in", "last_out")).alias("avg_minutes"),
            F.count("*").alias("users"),
        )
    )


def count_hourly_admissions(events: DataFrame) -> DataFrame:
    """Count park admissions and departures per area and hour.

    A visitor's first entry of the day is an admission. Their last passage of the day is a departure if it is an exit.
    """
    scan = F.struct(*EVENT_ORDER, "area_id", "action")
    visits = (
        passages(events)
        .groupBy("user_id", date_of("event_time"))
        .agg(F.min(F.when(is_entry(), scan)).alias("first"), F.max(scan).alias("last"))
    )
    departure = F.when(is_exit("last.action"), F.col("last"))
    gate_scans = visits.select(F.inline(F.array("first", departure))).dropna(
        subset="action"
    )
    area_day_window = Window.partitionBy("area_id", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        gate_scans.groupBy(
            "area_id", floor_time("event_time", HOUR).alias("hour_start")
        )
        .agg(
            F.count_if(is_entry()).alias("admissions"),
            F.count_if(is_exit()).alias("departures"),
        )
        .withColumn("admitted_so_far", F.sum("admissions").over(area_day_window))
    )


def compute_return_cohorts(events: DataFrame) -> DataFrame:
    """Compute retention by first-visit date: the count and share of each cohort that visits `days_later`."""
    visit_dates = (
        entries(events)
        .groupBy("user_id")
        .agg(F.collect_set(date_of("event_time")).alias("dates"))
    )
    visits = visit_dates.select(
        F.array_min("dates").alias("cohort_date"),
        F.explode("dates").alias("visit_date"),
    )
    return (
        visits.groupBy(
            "cohort_date", F.datediff("visit_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "share",
            F.col("visitors")
            / F.max("visitors").over(Window.partitionBy("cohort_date")),
        )
    )


def daily_report(events: DataFrame) -> DataFrame:
    """Report entries, distinct visitors, stays started, rank by entries and week-over-week change per area and date."""
    keys = ["area_id", "event_date"]
    events = events.withColumn("event_date", date_of("event_time"))
    daily_entries = (
        located(events).groupBy(*keys).agg(F.count_if(is_entry()).alias("entries"))
    )

    # Compute stays and distinct visitors in one ordered pass: each visitor has one first entry per area and date.
    user_events = identified(events).withColumn(
        "entry_date", F.when(is_entry(), F.col("event_date"))
    )
    enriched_events = visitor_area_timeline(user_events).scan(
        user_events,
        entered_before=preceding_max("entry_date"),
        **lead_measures("action", "event_time")
    )
    stay_minutes = F.when(
        is_exit("next_action"), minutes_between("event_time", "next_event_time")
    )
    stay_stats = (
        enriched_events.filter(is_entry())
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("entered_before").eqNullSafe(F.col("event_date"))).alias(
                "visitors"
            ),
            F.count(stay_minutes).alias("stays"),
            F.avg(stay_minutes).alias("avg_minutes"),
        )
    )
    week_ago_window = (
        Window.partitionBy("area_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-7, -7)
    )
    return (
        daily_entries.join(stay_stats, keys, "left")
        .fillna(0, ["visitors", "stays"])
        .withColumn(
            "entries_rank",
            F.rank().over(Window.partitionBy("event_date").orderBy(F.desc("entries"))),
        )
        .withColumn(
            "week_change",
            F.try_divide("entries", F.max("entries").over(week_ago_window)) - 1,
        )
    )
