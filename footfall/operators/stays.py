"""Stays in an area. A stay is an entry whose next scan for the same pass and area is an exit.

Any intervening scan in that area breaks the pair, so entry, entry, exit yields one stay, starting at the second entry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import minutes_between
from footfall.functions.scans import EVENT_ORDER, identified, is_entry, is_exit, step
from footfall.operators.orderings import (
    visitor_area_timeline,
    lead_measures,
    lag_measures,
)
from footfall.operators.timeline import Timeline, running_sum


def find_stays(
    events: DataFrame, timeline: Timeline | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stay, with the times and event ids of both scans and the duration in whole minutes.

    If `events` is expensive to compute, pass a `timeline` planned on its source table.
    Each column named in `keep` is taken from both scans, as `entry_<name>` and `exit_<name>`.
    """
    scans = identified(events)
    if timeline:
        scans = timeline.prepared(scans, "action", *keep)
    lagged_scans = (timeline or visitor_area_timeline(scans)).scan(
        scans, **lag_measures("action", *EVENT_ORDER, *keep)
    )
    return extract_completed_stays(lagged_scans, keep)


def ends_a_stay() -> Column:
    return is_entry("previous_action") & is_exit()


def extract_completed_stays(
    lagged_scans: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract stays from scans that have the previous action, time and id of their pass and area (see `lag_measures`)."""
    passthrough_cols = ["event_id", *keep]
    return lagged_scans.filter(ends_a_stay()).select(
        "user_id",
        "area_id",
        F.col("previous_event_time").alias("entry_time"),
        F.col("event_time").alias("exit_time"),
        minutes_between("previous_event_time", "event_time").alias("duration_minutes"),
        *(
            F.col(f"previous_{name}").alias(f"entry_{name}")
            for name in passthrough_cols
        ),
        *(F.col(name).alias(f"exit_{name}") for name in passthrough_cols),
    )


def compute_avg_stay_per_area(stays: DataFrame) -> DataFrame:
    return stays.groupBy("area_id").agg(
        F.avg("duration_minutes").alias("avg_minutes"), F.count("*").alias("stays")
    )


def build_duration_histogram(
    stays: DataFrame, bucket_width: int = 5, last_bucket: int = 120
) -> DataFrame:
    """Count stays per area in buckets of `bucket_width` minutes, with the cumulative share of the area's stays."""
    duration = F.col("duration_minutes")
    bucket = F.least(duration - duration % bucket_width, F.lit(last_bucket)).cast("int")
    area_window = Window.partitionBy("area_id")
    return (
        stays.groupBy("area_id", bucket.alias("from_minutes"))
        .agg(F.count("*").alias("stays"))
        .withColumn(
            "cumulative_share",
            F.sum("stays").over(area_window.orderBy("from_minutes"))
            / F.sum("stays").over(area_window),
        )
    )


def find_unpaired_scans(events: DataFrame) -> DataFrame:
    """Find entries and exits that are not part of a stay, classifying each `fault` from the adjacent scan."""
    events = identified(events)
    with_neighbours = visitor_area_timeline(events).scan(
        events,
        **lag_measures("action", "event_id"),
        **lead_measures("action", "event_id"),
    )
    entry_fault = (
        F.when(F.col("next_event_id").isNull(), "still_open")
        .when(is_entry("next_action"), "double_entry")
        .when(~is_exit("next_action"), "interrupted")
    )
    exit_fault = (
        F.when(F.col("previous_event_id").isNull(), "no_entry")
        .when(is_exit("previous_action"), "double_exit")
        .when(~is_entry("previous_action"), "interrupted")
    )
    fault = F.when(is_entry(), entry_fault).when(is_exit(), exit_fault)
    return with_neighbours.filter(fault.isNotNull()).select(
        "event_id", "user_id", "area_id", "event_time", fault.alias("fault")
    )


def find_shared_passes(events: DataFrame) -> DataFrame:
    """Find passes with overlapping stays, with their stay count, peak concurrency and earliest peak time.

    A sweep line over the stay endpoints avoids pairwise comparison. Exits sort first at equal
    timestamps, so a stay that ends exactly when another begins does not overlap it.
    """
    events = identified(events)
    endpoints = F.array(
        *(
            F.struct(
                F.col(f"{endpoint}_time").alias("event_time"),
                F.lit(delta).alias("step"),
                F.col(f"{endpoint}_event_id").alias("event_id"),
            )
            for endpoint, delta in (("entry", 1), ("exit", -1))
        )
    )
    timeline = Timeline(
        events.withColumn("step", step()),
        ["user_id"],
        ["event_time", "step", "event_id"],
    )
    deltas = timeline.prepared(
        find_stays(events).select("user_id", F.inline(endpoints))
    )
    open_counts = timeline.scan(deltas, open=running_sum(F.col("step")))
    peak_sort_key = F.struct((-F.col("open")).alias("depth"), "event_time")
    return (
        open_counts.filter(F.col("step") == 1)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("stays"),
            F.max("open").alias("peak_open"),
            F.min(peak_sort_key)["event_time"].alias("peak_time"),
        )
        .filter(F.col("peak_open") >= 2)
    )
