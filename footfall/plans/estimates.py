"""Approximate counts and quantiles from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.summaries import VISITOR_SKETCHES, store_visitor_sketches
from footfall.operators import sketches
from footfall.operators.stays import find_stays
from footfall.sinks.parquet import ParquetStore
from footfall.sources.tables import read_events


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per area and date, per area, per date and overall in one pass over the scans."""
    return sketches.estimate_visitors_cube(
        sketches.build_daily_visitor_sketches(read_events(spark, data_dir))
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day distinct visitors per area from stored daily sketches."""
    table = ParquetStore.scratch(spark, "visitor-sketches").table(VISITOR_SKETCHES)
    store_visitor_sketches(read_events(spark, data_dir), table)
    return sketches.estimate_rolling_visitors(table.read())


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of stay duration per area and date."""
    return sketches.estimate_stay_percentiles(find_stays(read_events(spark, data_dir)))


def approx_heavy_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter passes, including all with at least 0.2% of scans and none with less than 0.1%."""
    return sketches.find_heavy_hitter_passes(read_events(spark, data_dir))
