"""Batch jobs for the stay and route logs: full backfills from the archive and incremental daily loads."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    DAY,
    date_of,
    minutes_between,
    time_literal,
    on_or_after,
)
from footfall.functions.scans import (
    EVENT_ORDER,
    filter_date_range,
    identified,
    is_entry,
)
from footfall.operators.orderings import (
    visitor_area_timeline,
    lead_measures,
    lag_measures,
)
from footfall.operators.routes import find_moves
from footfall.operators.stays import extract_completed_stays, ends_a_stay, find_stays
from footfall.schemas import ROUTES, SCAN_COLUMNS, STAYS, Layout
from footfall.session import cached
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import Store, Table


def pending_scans_layout(name: str) -> Layout:
    """Return the table spec for scans with no same-day successor, partitioned by `until`, the successor's date."""
    return Layout(name, {**SCAN_COLUMNS, "until": "date"}, split_by="until")


OPEN_ENTRIES = pending_scans_layout("open_entries")
STAY_BALANCES = Layout(
    "daily_stay_balance",
    {
        "area_id": "string",
        "event_date": "date",
        "stays_closed": "bigint",
        "closed_from_earlier": "bigint",
        "total_minutes": "bigint",
        "open_at_end": "bigint",
    },
    split_by="event_date",
)


def backfill_stays(events: DataFrame, store: Store) -> None:
    """Overwrite the stay log with all stays in `events`, including late scans."""
    store.table(STAYS).replace(find_stays(events))


def backfill_routes(events: DataFrame, store: Store) -> None:
    """Overwrite the route log with all moves in `events`, including late scans."""
    store.table(ROUTES).replace(find_moves(events))


def left_overnight(scans: DataFrame) -> DataFrame:
    """Build `pending_scans_layout` rows from scans with `next_event_time`. If it is null, `until` is `date.max`."""
    pending_until = F.coalesce(
        date_of("next_event_time"), date_of(F.lit(date.max.isoformat()))
    )
    return scans.withColumn("until", pending_until).filter(
        F.col("until") > date_of("event_time")
    )


def get_pending_scans(pending_table: Table, day: date) -> DataFrame:
    """Return the scans that had no successor yet at the start of `day`."""
    return (
        pending_table.read(since=day)
        .filter(~on_or_after("event_time", day))
        .drop("until")
    )


class DatedScans(NamedTuple):
    """Scans together with the latest arrival time for each event date."""

    events: DataFrame
    last_arrivals: dict[date, datetime | None]


def with_last_arrivals(events: DataFrame, after: datetime | None = None) -> DatedScans:
    """Return the scans that can form a stay and their latest arrival per event date, computed in one pass.

    If `after` is set, only later arrivals are listed.
    """
    events = identified(events)
    arrivals = (
        events.filter(F.col("arrived_at") > time_literal(after)) if after else events
    )
    return DatedScans(
        events,
        dict(
            arrivals.groupBy(date_of("event_time")).agg(F.max("arrived_at")).collect()
        ),
    )


def close_stays(
    events: DataFrame | DatedScans, store: ParquetStore, through: date
) -> None:
    """Incrementally process the event dates since the last run, up to and including `through`.

    Updates the stay log and the daily balance, and persists open entries for the next run. If late scans
    have arrived for dates already processed, reprocessing starts from the earliest affected date. Runs are
    idempotent, and a failed run can be retried.

    Detecting late scans requires a full pass over `events`. To share that pass between runs over the same
    scans, give each run the result of `with_last_arrivals`.
    """
    open_entries = store.table(OPEN_ENTRIES)
    checkpoint = open_entries.note()
    next_date = date.fromisoformat(checkpoint.get("next_date", date.min.isoformat()))
    arrival_watermark = datetime.fromisoformat(
        checkpoint.get("last_arrival", datetime.min.isoformat())
    )
    events, last_arrivals = (
        events
        if isinstance(events, DatedScans)
        else with_last_arrivals(events, after=arrival_watermark)
    )
    new_arrivals = {
        day: last_arrival
        for day, last_arrival in last_arrivals.items()
        if last_arrival and last_arrival > arrival_watermark
    }
    start_date = min([next_date, *new_arrivals])
    next_date = max(next_date, through + DAY)
    if start_date == next_date:
        return

    new_scans = filter_date_range(events, start_date, next_date - DAY).select(
        *SCAN_COLUMNS
    )
    scans = new_scans.unionByName(get_pending_scans(open_entries, start_date))
    checkpoint = {
        "next_date": next_date.isoformat(),
        "last_arrival": max([arrival_watermark, *new_arrivals.values()]).isoformat(),
    }
    lag_lead_measures = {
        **lag_measures("action", *EVENT_ORDER),
        **lead_measures("event_time"),
    }
    with cached(
        visitor_area_timeline(new_scans)
        .scan(scans, **lag_lead_measures)
        .select(*SCAN_COLUMNS, *lag_lead_measures)
    ) as paired_scans:
        store.table(STAY_BALANCES).replace(
            _daily_open_stays(paired_scans).filter(
                on_or_after("event_date", start_date)
            ),
            since=start_date,
        )
        store.table(STAYS).replace(
            extract_completed_stays(paired_scans), since=start_date
        )
        open_entries.replace(
            left_overnight(paired_scans.filter(is_entry())),
            since=start_date,
            note=checkpoint,
        )


def _daily_open_stays(paired_scans: DataFrame) -> DataFrame:
    """Aggregate closed and open stays per area and event date.

    Each scan opens or closes at most one stay, so the open count is a running sum over dates.
    """
    closes_stay = ends_a_stay()
    entry_time = F.col("previous_event_time")
    cumulative_window = Window.partitionBy("area_id").orderBy("event_date")
    return (
        paired_scans.groupBy("area_id", date_of("event_time").alias("event_date"))
        .agg(
            F.count_if(closes_stay).alias("stays_closed"),
            F.count_if(
                closes_stay & (date_of(entry_time) < date_of("event_time"))
            ).alias("closed_from_earlier"),
            F.sum(
                F.when(
                    closes_stay, minutes_between(entry_time, "event_time")
                ).otherwise(0)
            ).alias("total_minutes"),
            (F.count_if(is_entry()) - F.count_if(is_entry("previous_action"))).alias(
                "opened"
            ),
        )
        .withColumn("open_at_end", F.sum("opened").over(cumulative_window))
    )
