"""Analyse the sources of crowding and its impact on visitors by combining headcounts with stays and moves."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    micros_to_seconds,
    micros_between,
    time_literal,
    units_between,
)
from footfall.functions.levels import RED, classify_level, warning_threshold_or_default
from footfall.functions.scans import identified, located
from footfall.operators.headcount import headcount_per_scan
from footfall.operators.orderings import area_timeline, visitor_area_timeline
from footfall.operators.routes import find_moves
from footfall.operators.stays import find_stays
from footfall.operators.thresholds import with_thresholds
from footfall.operators.timeline import preceding_max, running_sum
from footfall.session import materialize


def inflow_sources(
    events: DataFrame,
    thresholds: DataFrame,
    lead_time: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Count the moves into each area within `lead_time` before an alert onset, grouped by origin.

    Time is split into buckets of `lead_time`. A move qualifies if and only if the last onset in its
    bucket or the first onset in the next follows it within `lead_time`. Each move therefore joins
    at most one row, even when the alert is flapping.
    """
    events = located(events)

    def to_bucket(time_col: str) -> Column:
        return units_between(time_literal(datetime.min), time_col, lead_time)

    is_onset = (F.col("previous_visitors") <= warning_threshold_or_default()) & (
        F.col("current_visitors") > warning_threshold_or_default()
    )
    onsets = with_thresholds(headcount_per_scan(events), thresholds).filter(is_onset)
    onset_bucket = to_bucket("event_time")
    onset_time = F.col("event_time")
    bucketed_onsets = materialize(
        onsets.withColumn("slot", F.explode(F.array(onset_bucket, onset_bucket - 1)))
        .groupBy("area_id", "slot")
        .agg(
            F.max(F.when(F.col("slot") == onset_bucket, onset_time)).alias("last_here"),
            F.min(F.when(F.col("slot") < onset_bucket, onset_time)).alias("first_next"),
        )
    )
    arrivals = find_moves(events).select(
        F.col("to_area").alias("area_id"),
        "from_area",
        "route_time",
        to_bucket("route_time").alias("slot"),
    )
    arrival_time = F.col("route_time")
    return (
        arrivals.join(bucketed_onsets, ["area_id", "slot"])
        .filter(
            (F.col("last_here") >= arrival_time)
            | (F.col("first_next") <= arrival_time + F.lit(lead_time))
        )
        .groupBy("area_id", "from_area")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("area_id"))
        )
    )


def red_exposure(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each visitor's number of stays that overlapped a red alert and the total overlap in seconds.

    Each scan is annotated with its area's cumulative red time. A stay's exposure is the difference
    between the values at exit and entry, which avoids a range join between stays and alert periods.
    """
    events = located(events)
    timeline = area_timeline(events)
    scan_headcounts = with_thresholds(
        headcount_per_scan(events, timeline, since=preceding_max("event_time")),
        thresholds,
    )
    was_red = (F.col("place") > 1) & (classify_level("previous_visitors") == RED)
    red_duration = F.when(was_red, micros_between("since", "event_time")).otherwise(0)
    annotated_scans = timeline.scan(
        scan_headcounts, red_micros=running_sum(red_duration)
    )
    exposure = F.col("exit_red_micros") - F.col("entry_red_micros")
    return (
        find_stays(
            annotated_scans,
            visitor_area_timeline(identified(events)),
            keep=["red_micros"],
        )
        .filter(exposure > 0)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("exposed_stays"),
            micros_to_seconds(F.sum(exposure)).alias("red_seconds"),
        )
    )


def stays_by_level(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the count and mean duration of stays, grouped by area and alert level at entry."""
    scan_levels = with_thresholds(headcount_per_scan(events), thresholds).withColumn(
        "level", classify_level("current_visitors")
    )
    return (
        find_stays(
            scan_levels, visitor_area_timeline(identified(events)), keep=["level"]
        )
        .groupBy("area_id", "entry_level")
        .agg(
            F.count("*").alias("stays"), F.avg("duration_minutes").alias("avg_minutes")
        )
    )
