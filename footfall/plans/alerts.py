"""Queries for alert history and the causes and effects of overcrowding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import alerts, crowding
from footfall.operators.headcount import (
    area_balances,
    as_headcounts,
    headcount_per_scan,
)
from footfall.session import materialize
from footfall.sources.tables import (
    read_area_thresholds,
    read_events,
    read_park_thresholds,
    read_threshold_changes,
)


def area_current_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert level and message for each area with an active alert as of the latest archived scan."""
    balances = materialize(area_balances(read_events(spark, data_dir)))
    as_of = balances.agg(F.max("last_scan_time")).scalar()
    states = alerts.alert_states(
        as_headcounts(balances), read_area_thresholds(spark, data_dir), as_of
    )
    return states.filter(F.col("alert_level").isNotNull())


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every area alert level transition in the archive, including returns to normal."""
    headcounts = headcount_per_scan(read_events(spark, data_dir))
    return alerts.alert_log_entries(
        alerts.with_levels(headcounts, read_area_thresholds(spark, data_dir))
    )


def alert_log_changing_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert log using the thresholds in effect at the time of each scan."""
    return alerts.point_in_time_alert_log(
        read_events(spark, data_dir),
        read_area_thresholds(spark, data_dir),
        read_threshold_changes(spark, data_dir),
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overcrowding episode with its start, end, peak headcount and first red alert time."""
    return alerts.episodes(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir)
    )


def time_in_alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds spent at the yellow and red alert levels per area and date."""
    return alerts.seconds_per_level(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir)
    )


def park_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every park-wide alert level transition for each operating plan."""
    return alerts.park_log(
        read_events(spark, data_dir), read_park_thresholds(spark, data_dir)
    )


def congestion_inflow_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source areas of inflow in the 15 minutes before an alert, showing where to limit visitor flow."""
    return crowding.inflow_sources(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir)
    )


def visitor_red_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each visitor spent in areas under a red alert."""
    return crowding.red_exposure(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir)
    )


def stay_by_crowding_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay count and mean duration by area and alert level at entry."""
    return crowding.stays_by_level(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir)
    )
