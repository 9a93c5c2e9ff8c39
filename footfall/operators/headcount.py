"""Compute current, per-minute and per-scan headcounts for each area.

An area's balance is a running sum of +1 per entry and -1 for any other scan. The headcount is the
balance clamped to zero. The balance itself can go negative, so out, out, in gives 0, not 1.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import date_of
from footfall.functions.scans import clamp_to_zero, located, entry_exit_counts, step
from footfall.operators.orderings import area_timeline
from footfall.operators.timeline import Measure, Timeline, row_number, running_sum
from footfall.operators.traffic import net_change


def area_balances(events: DataFrame) -> DataFrame:
    """Return (area_id, scans, balance, last_scan_time) for batch or streaming input."""
    aggregates = (
        F.count("*").alias("scans"),
        F.sum(step()).alias("balance"),
        F.max("event_time").alias("last_scan_time"),
    )
    return located(events).groupBy("area_id").agg(*aggregates)


def as_headcounts(balances: DataFrame) -> DataFrame:
    return balances.select(
        "area_id", clamp_to_zero("balance").alias("current_visitors")
    )


def area_headcounts(events: DataFrame) -> DataFrame:
    """Return (area_id, current_visitors) for batch or streaming input."""
    return as_headcounts(area_balances(events))


def park_headcount(headcounts: DataFrame) -> DataFrame:
    """Return a single row with the total headcount across all areas."""
    return headcounts.agg(
        F.coalesce(F.sum("current_visitors"), F.lit(0)).alias("current_visitors")
    )


def headcount_per_minute(events: DataFrame) -> DataFrame:
    """Return (area_id, window_end, current_visitors) at the end of each minute that has scans.

    Scans are pre-aggregated by minute, so the running sum scales with the time range rather than the scan volume.
    """
    cumulative_window = (
        Window.partitionBy("area_id")
        .orderBy("window_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    headcount = clamp_to_zero(F.sum("net_change").over(cumulative_window))
    return net_change(events).select(
        "area_id", "window_end", headcount.alias("current_visitors")
    )


def headcount_per_scan(
    events: DataFrame,
    timeline: Timeline | None = None,
    opening: DataFrame | None = None,
    **measures: Measure
) -> DataFrame:
    """Add the area's headcount before and after each `located` scan, and its row number within the area (`place`).

    `timeline` orders the scans within an area and defaults to event-time order. `opening` resumes from a
    previous run: it is joined on `area_id`, its `opening_balance` is added, and its other columns are retained.
    Any additional `measures` are computed in the same pass.
    """
    events = located(events)
    balances = (timeline or area_timeline(events)).scan(
        events, balance=running_sum(step()), place=row_number(), **measures
    )
    if opening is not None:
        balances = balances.join(opening, "area_id", "left")
        balances = balances.withColumn(
            "balance", F.col("balance") + F.coalesce("opening_balance", F.lit(0))
        )
    return balances.withColumns(
        {
            "current_visitors": clamp_to_zero("balance"),
            "previous_visitors": clamp_to_zero(F.col("balance") - step()),
        }
    )


def daily_peaks(events: DataFrame) -> DataFrame:
    """Return the peak post-scan headcount, when it was first reached, and the closing headcount per area and date."""
    peak_sort_key = F.struct((-F.col("current_visitors")).alias("depth"), "event_time")
    # Taking the min of a struct forces a sort-based aggregation, so pre-aggregate to one row per headcount.
    return (
        headcount_per_scan(events)
        .groupBy(
            "area_id", date_of("event_time").alias("event_date"), "current_visitors"
        )
        .agg(F.min("event_time").alias("event_time"), F.max("place").alias("place"))
        .groupBy("area_id", "event_date")
        .agg(
            F.max("current_visitors").alias("peak_visitors"),
            F.min(peak_sort_key)["event_time"].alias("peak_time"),
            F.max_by("current_visitors", "place").alias("closing_visitors"),
        )
    )


def count_drift(events: DataFrame) -> DataFrame:
    """Compare the headcount balance with the balance of entries and exits alone, per area and date.

    The two diverge by one for each scan whose action is neither `in` nor `out`.
    """
    daily_totals = (
        located(events)
        .groupBy("area_id", date_of("event_time").alias("event_date"))
        .agg(
            *entry_exit_counts(),
            F.count("*").alias("scans"),
            F.sum(step()).alias("day_net")
        )
    )
    cumulative_window = (
        Window.partitionBy("area_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_count = F.col("in_count")
    out_count = F.col("out_count")
    return daily_totals.select(
        "area_id",
        "event_date",
        in_count,
        out_count,
        (F.col("scans") - in_count - out_count).alias("other_count"),
        "day_net",
        F.sum("day_net").over(cumulative_window).alias("counter_balance"),
        F.sum(in_count - out_count).over(cumulative_window).alias("traffic_balance"),
    )
