"""Detect late and out-of-order events row by row, in arrival order.

Spark's built-in watermark only advances between micro-batches, so the rows it drops depend on batch boundaries.
Here each row is compared with all earlier arrivals, so the result is independent of batching.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import (
    MINUTE,
    SECOND,
    micros_to_seconds,
    floor_time,
    micros_between,
    minute_end,
    minutes_between,
    time_literal,
)
from footfall.functions.scans import ARRIVAL_ORDER, filter_not_null, located
from footfall.operators.orderings import arrival_timeline
from footfall.operators.timeline import Timeline, preceding_max, running_min
from footfall.session import materialize

WATERMARK_DELAY = timedelta(seconds=5)
CANDIDATE_DELAY_SECONDS = (0, 1, 5, 30, 60, 300, 3600)


def with_prior_max_event_time(
    events: DataFrame, initial_max_time: datetime | None = None
) -> DataFrame:
    """Add `newest_before`, the maximum of `initial_max_time` and the event times of all earlier arrivals."""
    with_prior_max = arrival_timeline(events).scan(
        events, newest_before=preceding_max("event_time")
    )
    return with_prior_max.withColumn(
        "newest_before", F.greatest("newest_before", time_literal(initial_max_time))
    )


def watermark(delay: timedelta) -> Column:
    return F.col("newest_before") - F.lit(delay)


def is_behind_watermark(delay: timedelta) -> Column:
    """Return whether the watermark had reached the row's event time when the row arrived."""
    return F.coalesce(F.col("event_time") <= watermark(delay), F.lit(False))


def is_window_closed(delay: timedelta) -> Column:
    """Return whether the watermark had reached the end of the row's one-minute window when the row arrived."""
    return F.coalesce(minute_end("event_time") <= watermark(delay), F.lit(False))


def _minute_closings(events: DataFrame, delay: timedelta) -> DataFrame:
    """Return (window_end, closed_by): the arrival position of the first scan at least `delay` past each window end."""
    window_end = minute_end("event_time")
    closed_window_end = floor_time(F.col("event_time") - F.lit(delay), MINUTE)
    windows = materialize(
        events.groupBy(window_end.alias("own"), closed_window_end.alias("passed"))
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
        .withColumn("window_end", F.explode(F.array("own", "passed")))
        .groupBy("window_end")
        .agg(
            F.min(
                F.when(F.col("window_end") == F.col("passed"), F.col("arrival"))
            ).alias("first_to_pass")
        )
    )
    # A scan that closes a window also closes all earlier windows.
    windows = windows.withColumn(
        "latest_first", minutes_between("window_end", time_literal(datetime.max))
    )
    closings = Timeline(windows, [], ["latest_first"]).scan(
        windows, closed_by=running_min("first_to_pass")
    )
    return materialize(closings.select("window_end", "closed_by"))


def with_minute_closed(
    events: DataFrame, delay: timedelta, initial_max_time: datetime | None = None
) -> DataFrame:
    """Add `minute_closed`, equivalent to `is_window_closed` but computed without sorting the scans."""
    already_closed = minute_end("event_time") + F.lit(delay) <= time_literal(
        initial_max_time
    )
    is_closed = (
        already_closed | (F.col("closed_by") < F.struct(*ARRIVAL_ORDER))
    ).eqNullSafe(True)
    return (
        events.withColumn("window_end", minute_end("event_time"))
        .join(_minute_closings(events, delay), "window_end")
        .select(*events.columns, is_closed.alias("minute_closed"))
    )


def late_events(events: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Return scans that arrived behind the watermark, with their lateness and whether their window had closed."""
    return (
        with_prior_max_event_time(filter_not_null(events, "event_time"))
        .filter(is_behind_watermark(delay))
        .select(
            "event_id",
            "area_id",
            "event_time",
            watermark(delay).alias("watermark"),
            micros_to_seconds(micros_between("event_time", watermark(delay))).alias(
                "seconds_behind"
            ),
            is_window_closed(delay).alias("minute_closed"),
        )
    )


def losses_by_delay(
    events: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Count the dropped rows and affected windows in per-minute traffic for each watermark delay (in seconds)."""
    time_past_window_end = F.col("newest_before") - F.col("window_end")
    dropped_counts = (
        F.count_if(time_past_window_end >= F.lit(delay * SECOND)).alias(f"lost_{delay}")
        for delay in delays
    )
    window_counts = (
        with_prior_max_event_time(located(events))
        .withColumn("window_end", minute_end("event_time"))
        .groupBy("area_id", "window_end")
        .agg(F.count("*").alias("scans"), *dropped_counts)
    )
    delay_metrics = (
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(f"lost_{delay}"), F.lit(0)).alias("dropped_rows"),
            (F.sum(f"lost_{delay}") / F.sum("scans")).alias("dropped_share"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("minutes_affected"),
        )
        for delay in delays
    )
    return window_counts.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
