"""Data quality checks for missing, duplicate, late and malformed scans."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import lateness, quality, stays
from footfall.sources.tables import read_area_thresholds, read_events, read_messages


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the collector landed every offset of every partition exactly once."""
    return quality.offset_coverage(read_messages(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations and duplicate rows per arrival date."""
    return quality.daily_violations(read_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans that arrived behind the five-second watermark, and flag whether their one-minute window had closed."""
    return lateness.late_events(read_events(spark, data_dir))


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that per-minute traffic would drop under watermark delays from zero to one hour."""
    return lateness.losses_by_delay(read_events(spark, data_dir))


def unpaired_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries and exits not paired into a stay, which suggest missed or duplicate scans."""
    return stays.find_unpaired_scans(read_events(spark, data_dir))


def shared_pass_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passes with overlapping stays in different areas, which distort stay and route data."""
    return stays.find_shared_passes(read_events(spark, data_dir))


def silent_area_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more in an area's scans while the park was active, which suggest a reader outage."""
    return quality.find_area_outages(read_events(spark, data_dir))


def reader_timing_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an area's reader had a fast clock or was offline and uploaded late, so it can be serviced."""
    return quality.find_timing_anomalies(read_events(spark, data_dir))


def unknown_area_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area ids that have no thresholds and so trigger no alerts, and suggest a matching known area."""
    return quality.find_unknown_areas(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir)
    )
