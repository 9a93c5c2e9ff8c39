"""Build the four dashboard panels from an event archive. A running deployment uses `control_room` instead."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import levels
from footfall.functions.clock import MINUTE, date_before, minutes_between, time_literal
from footfall.functions.scans import clamp_to_zero, filter_date_range, located, step
from footfall.operators.headcount import area_balances, as_headcounts, park_headcount
from footfall.operators.thresholds import with_thresholds
from footfall.schemas import TIMESTAMP_TYPE, Layout
from footfall.session import materialize
from footfall.sinks.table import Table

TREND_MINUTES = 60

PANEL_COLUMNS = {
    "park_total": ("as_of", "current_visitors"),
    "gauges": ("as_of", "area_id", "current_visitors", "level", "percent"),
    "trend": ("as_of", "area_id", "shown_time", "current_visitors"),
    "alerts": ("as_of", "area_id", "current_visitors", "level", "alert_message"),
}
# All panels share one table, partitioned by panel, so that a single write replaces them all.
DASHBOARD = Layout(
    "dashboard",
    {
        "panel": "string",
        "as_of": TIMESTAMP_TYPE,
        "area_id": "string",
        "shown_time": TIMESTAMP_TYPE,
        "current_visitors": "bigint",
        "level": "string",
        "percent": "double",
        "alert_message": "string",
    },
    split_by="panel",
)


def refresh(events: DataFrame, thresholds: DataFrame, table: Table) -> None:
    """Overwrite all panels with the state as of the latest event time. Only dates in the trend are read twice."""
    balances = materialize(area_balances(events))
    latest_scan_time = balances.agg(F.max("last_scan_time")).collect()[0][0]
    as_of = time_literal(latest_scan_time)
    recent_events = filter_date_range(
        located(events),
        date_before(latest_scan_time or datetime.max, TREND_MINUTES * MINUTE),
    )
    minutes_ago = minutes_between("event_time", as_of).alias("minutes_ago")
    net_per_minute = recent_events.groupBy("area_id", minutes_ago).agg(
        F.sum(step()).alias("change")
    )

    minute_offsets = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(TREND_MINUTES))
    )
    later_minutes_window = (
        Window.partitionBy("area_id")
        .orderBy("minutes_ago")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    historical_balance = F.col("balance") - F.coalesce(
        F.sum("change").over(later_minutes_window), F.lit(0)
    )
    trend = (
        balances.withColumn("minutes_ago", minute_offsets)
        .join(net_per_minute, ["area_id", "minutes_ago"], "left")
        .withColumn("current_visitors", clamp_to_zero(historical_balance))
        .withColumn("shown_time", as_of - F.lit(MINUTE) * F.col("minutes_ago"))
    )
    headcounts = as_headcounts(balances)
    level = levels.classify_level("current_visitors")
    gauges = with_thresholds(headcounts, thresholds).withColumns(
        {
            "level": level,
            "percent": levels.percent_of_capacity(),
            "alert_message": levels.alert_message(level),
        }
    )
    panels_by_name = {
        "park_total": park_headcount(headcounts),
        "gauges": gauges,
        "trend": trend,
        "alerts": gauges.filter(F.col("level") != levels.NORMAL),
    }
    panels = (
        df.withColumn("as_of", as_of).select(
            F.lit(name).alias("panel"), *PANEL_COLUMNS[name]
        )
        for name, df in panels_by_name.items()
    )
    table.replace(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            panels,
        )
    )


def read_panels(table: Table) -> dict[str, DataFrame]:
    """Return the panels keyed by name, all from the same refresh."""
    snapshot = table.read()
    return {
        name: snapshot.filter(F.col("panel") == name).select(*columns)
        for name, columns in PANEL_COLUMNS.items()
    }


def overview(table: Table) -> DataFrame:
    """Return one row per area with its gauge, its headcount at the start of the trend, and the park total."""
    panels = read_panels(table)
    is_trend_start = F.col("shown_time") == F.col("as_of") - F.lit(
        TREND_MINUTES * MINUTE
    )
    hour_ago_visitors = F.col("current_visitors").alias("hour_ago_visitors")
    hour_ago_headcounts = (
        panels["trend"].filter(is_trend_start).select("area_id", hour_ago_visitors)
    )
    park_total = (
        panels["park_total"].select("current_visitors").scalar().alias("park_visitors")
    )
    return (
        panels["gauges"]
        .join(hour_ago_headcounts, "area_id")
        .select(
            "area_id",
            "current_visitors",
            "level",
            "percent",
            "hour_ago_visitors",
            park_total,
            "as_of",
        )
    )
