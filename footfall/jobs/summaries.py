"""Daily summary tables: the management report and visitor sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY
from footfall.functions.scans import filter_date_range
from footfall.operators.sketches import build_daily_visitor_sketches
from footfall.operators.visitors import daily_report
from footfall.schemas import Layout
from footfall.session import materialize
from footfall.sinks.table import Table, replace_matching

DAILY_REPORT = Layout(
    "daily_area_report",
    {
        "area_id": "string",
        "event_date": "date",
        "entries": "bigint",
        "visitors": "bigint",
        "stays": "bigint",
        "avg_minutes": "double",
        "entries_rank": "int",
        "week_change": "double",
    },
    split_by="event_date",
)
VISITOR_SKETCHES = Layout(
    "visitor_sketches",
    {
        "area_id": "string",
        "event_date": "date",
        "entries": "bigint",
        "sketch": "binary",
    },
    keys=("area_id", "event_date"),
    split_by="event_date",
)


def write_daily_report(
    events: DataFrame, table: Table, since: date | None = None
) -> None:
    """Overwrite the report for each date in `events`, starting at `since` if given. Other dates are preserved."""
    if since:
        # The preceding week is read only for the week-over-week comparison.
        report = daily_report(filter_date_range(events, since - 7 * DAY))
        report = report.filter(F.col("event_date") >= since.isoformat())
    else:
        report = daily_report(events)
    report = materialize(report)
    replace_matching(table, report, report.select("event_date"), since)


def store_visitor_sketches(events: DataFrame, table: Table) -> None:
    """Upsert one sketch per area and date. `events` must contain complete data for each date it covers."""
    table.upsert(build_daily_visitor_sketches(events))
