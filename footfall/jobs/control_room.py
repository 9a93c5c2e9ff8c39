"""Build the control room panels from the monitoring application's result tables, without reading raw scans."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import levels
from footfall.functions.clock import MINUTE, date_before, minute_end, time_literal
from footfall.functions.scans import clamp_to_zero
from footfall.jobs.dashboard import TREND_MINUTES
from footfall.operators.alerts import park_levels
from footfall.operators.headcount import as_headcounts
from footfall.operators.thresholds import with_thresholds
from footfall.schemas import (
    ALERT_LOG,
    BALANCES,
    VALIDATED_THRESHOLDS,
    NET_PER_MINUTE,
    PARK_THRESHOLDS,
    TIMESTAMP_TYPE,
    Layout,
)
from footfall.session import ScratchSpace
from footfall.sinks.table import Store

# All panels share one table so that a single write replaces them all. `subject` is an area or operating plan id.
PANELS = Layout(
    "control_room",
    {
        "panel": "string",
        "subject": "string",
        "shown_time": TIMESTAMP_TYPE,
        "visitors": "bigint",
        "level": "string",
        "percent": "double",
        "alert_message": "string",
    },
    split_by="panel",
)


def refresh(result_store: Store, alert_span: timedelta | None = None) -> None:
    """Overwrite the `gauge`, `park`, `trend` and `alert` panels with the state as of the latest scan.

    If `alert_span` is set, the alert panel starts on the date of the latest scan time minus `alert_span`, and a
    refresh reads only recent partitions, regardless of how long the application has been running.
    """
    panel_table = result_store.table(PANELS)
    balances = result_store.table(BALANCES).read()
    panel_table.create()
    with ScratchSpace(balances.sparkSession) as scratch:
        # Snapshot the balances so that all panels stay consistent while the jobs keep writing.
        balances = scratch.keep(balances)
        latest_scan_time = balances.agg(F.max("last_scan_time")).collect()[0][0]
        panels = (
            _build_panels(result_store, balances, latest_scan_time, alert_span)
            if latest_scan_time
            else PANELS.empty(balances.sparkSession)
        )
        panel_table.replace(panels)


def _build_panels(
    result_store: Store,
    balances: DataFrame,
    latest_scan_time: datetime,
    alert_span: timedelta | None,
) -> DataFrame:
    def add_crowding_metrics(headcounts: DataFrame) -> DataFrame:
        metrics = {
            "level": levels.classify_level("current_visitors"),
            "percent": levels.percent_of_capacity(),
        }
        return with_thresholds(
            headcounts, result_store.table(VALIDATED_THRESHOLDS).read()
        ).withColumns(metrics)

    headcounts = as_headcounts(balances)
    net_per_minute = result_store.table(NET_PER_MINUTE).read(
        since=date_before(latest_scan_time, TREND_MINUTES * MINUTE)
    )
    alert_log = result_store.table(ALERT_LOG).read(
        since=None if alert_span is None else date_before(latest_scan_time, alert_span)
    )
    alerts = alert_log.withColumnsRenamed(
        {"alert_time": "shown_time", "alert_level": "level"}
    )
    panels_by_name = {
        "gauge": add_crowding_metrics(headcounts).withColumn(
            "shown_time", time_literal(latest_scan_time)
        ),
        "park": park_levels(
            headcounts, result_store.table(PARK_THRESHOLDS).read()
        ).withColumn("shown_time", time_literal(latest_scan_time)),
        "trend": add_crowding_metrics(
            _build_trend(balances, net_per_minute, latest_scan_time)
        ),
        "alert": alerts.filter(F.col("level") != levels.NORMAL),
    }
    column_renames = {
        "area_id": "subject",
        "plan_id": "subject",
        "current_visitors": "visitors",
    }
    panels = (
        df.withColumnsRenamed(column_renames).withColumn("panel", F.lit(name))
        for name, df in panels_by_name.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )


def _build_trend(
    balances: DataFrame, net_per_minute: DataFrame, latest_scan_time: datetime
) -> DataFrame:
    """Compute each area's headcount at the end of each trend minute: its current balance minus later net changes."""
    last_window_end = minute_end(time_literal(latest_scan_time))
    window_ends = F.transform(
        F.sequence(F.lit(0), F.lit(TREND_MINUTES - 1)),
        lambda minutes_ago: last_window_end - F.lit(MINUTE) * minutes_ago,
    )
    later_minutes_window = (
        Window.partitionBy("area_id")
        .orderBy(F.desc("window_end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    headcount = clamp_to_zero(
        F.col("balance")
        - F.coalesce(F.sum("net_change").over(later_minutes_window), F.lit(0))
    )
    return (
        balances.withColumn("window_end", F.explode(window_ends))
        .join(net_per_minute, ["area_id", "window_end"], "left")
        .select(
            "area_id",
            F.col("window_end").alias("shown_time"),
            headcount.alias("current_visitors"),
        )
    )
