"""Queries for area headcounts and capacity utilisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import alerts, headcount, thresholds
from footfall.sources.tables import (
    read_area_thresholds,
    read_events,
    read_park_thresholds,
)


def area_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's headcount at the end of the archive, floored at zero."""
    return headcount.area_headcounts(read_events(spark, data_dir))


def area_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's signed net flow at the end of the archive."""
    balances = headcount.area_balances(read_events(spark, data_dir))
    return balances.select("area_id", F.col("balance").alias("current_visitors"))


def area_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's headcount, warning and alert thresholds, and alert level."""
    return alerts.saturation(
        area_occupancy(spark, data_dir), read_area_thresholds(spark, data_dir)
    )


def area_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's occupancy as a percentage of capacity, with gauge colour and comfort flag."""
    return alerts.gauges(
        area_occupancy(spark, data_dir), read_area_thresholds(spark, data_dir)
    )


def park_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the park's total headcount and status colour under each operating plan."""
    return alerts.park_colours(
        area_occupancy(spark, data_dir), read_park_thresholds(spark, data_dir)
    )


def area_occupancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's headcount at the end of every minute in which it had scans."""
    return headcount.headcount_per_minute(read_events(spark, data_dir))


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak headcount, peak time and closing headcount per area and date."""
    return headcount.daily_peaks(read_events(spark, data_dir))


def nightly_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift that invalid actions cause between each area's counter and its entries minus exits."""
    return headcount.count_drift(read_events(spark, data_dir))


def threshold_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend thresholds from percentiles of each area's per-minute headcounts."""
    return thresholds.recommend_thresholds(
        area_occupancy_trend(spark, data_dir), read_area_thresholds(spark, data_dir)
    )
