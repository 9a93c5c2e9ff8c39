"""Queries for entry and exit counts over time."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import SECOND
from footfall.operators import traffic, visitors
from footfall.session import materialize
from footfall.sources.tables import read_events


def area_traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits per area and minute."""
    return traffic.compute_area_traffic(read_events(spark, data_dir))


def area_net_flow_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's net change per ten-second window."""
    return traffic.net_change(read_events(spark, data_dir), 10 * SECOND)


def traffic_area_and_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits per minute for each area and for the whole park."""
    return traffic.with_park_totals(area_traffic_per_minute(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's mean and maximum entries by weekday and hour, for staff planning."""
    return traffic.compute_weekly_profile(
        materialize(traffic.count_hourly_entries(read_events(spark, data_dir)))
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an area's entry count is an outlier relative to its median for that hour of day."""
    return traffic.find_anomalous_hours(
        materialize(traffic.count_hourly_entries(read_events(spark, data_dir)))
    )


def park_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count park admissions and departures per area and hour, excluding moves between areas."""
    return visitors.count_hourly_admissions(read_events(spark, data_dir))
