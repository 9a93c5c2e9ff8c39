"""Validity filters and headcount expressions for scan events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, on_or_after

ENTRY = "in"
EXIT = "out"

EVENT_ORDER = ("event_time", "event_id")
ARRIVAL_ORDER = ("arrived_at", "event_id")

# Rows that match on these columns are duplicate deliveries of the same scan.
SCAN_DEDUP_KEYS = ("event_time", "area_id", "action", "user_id")


def is_entry(action: str = "action") -> Column:
    return F.col(action).eqNullSafe(ENTRY)


def is_exit(action: str = "action") -> Column:
    return F.col(action).eqNullSafe(EXIT)


def step() -> Column:
    """Return the headcount delta: +1 for an entry and -1 otherwise, including for unknown and null actions."""
    return F.when(is_entry(), 1).otherwise(-1)


def clamp_to_zero(balance: Column | str) -> Column:
    """Convert a signed balance to a non-negative headcount for display. The underlying balance is never clamped."""
    return F.greatest(balance, F.lit(0).cast("bigint"))


def entry_exit_counts() -> list[Column]:
    """Return the `in_count` and `out_count` aggregates. Unlike `step`, they ignore other actions."""
    return [
        F.count_if(is_entry()).alias("in_count"),
        F.count_if(is_exit()).alias("out_count"),
    ]


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null, using a predicate that is pushed down to the file scan."""
    return events.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_date_range(
    events: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Keep scans from `start_date` through the optional `end_date`, inclusive. Prunes partitions on an archive."""
    events = events.filter(on_or_after("event_time", start_date))
    if end_date:
        events = events.filter(~on_or_after("event_time", end_date + DAY))
    if "event_date" in events.columns:
        events = events.filter(
            F.col("event_date").between(
                start_date.isoformat(), (end_date or date.max).isoformat()
            )
        )
    return events


def located(events: DataFrame) -> DataFrame:
    """Keep scans with a non-null event time and area id, as required for headcounts."""
    return filter_not_null(events, "event_time", "area_id")


def tracked(events: DataFrame) -> DataFrame:
    """Keep scans with a non-null event time and user id, as required to order a visitor's history."""
    return filter_not_null(events, "event_time", "user_id")


def identified(events: DataFrame) -> DataFrame:
    """Keep scans with a non-null event time, area id and user id."""
    return filter_not_null(events, "event_time", "area_id", "user_id")


def entries(events: DataFrame) -> DataFrame:
    """Keep entries with a non-null event time, area id and user id."""
    return identified(events).filter(is_entry())


def passages(events: DataFrame) -> DataFrame:
    """Keep entries and exits with a non-null event time, area id and user id."""
    return identified(events).filter(F.col("action").isin(ENTRY, EXIT))
