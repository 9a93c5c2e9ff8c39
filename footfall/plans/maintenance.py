"""Scheduled jobs that initialise, backfill and incrementally load stored tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.scans import identified
from footfall.jobs import dashboard, logs, restatement, setup, summaries, traffic
from footfall.operators.traffic import compute_area_traffic
from footfall.schemas import VALIDATED_THRESHOLDS, EVENTS, ROUTES, STAYS
from footfall.sinks.archive import Archive
from footfall.sinks.parquet import ParquetStore
from footfall.sources.tables import (
    read_area_thresholds,
    read_events,
    read_threshold_changes,
)


def result_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the result tables and load the thresholds with their validation status."""
    store = ParquetStore.scratch(spark, "results")
    setup.load_thresholds(store, read_area_thresholds(spark, data_dir))
    setup.create_result_tables(store)
    return store.table(VALIDATED_THRESHOLDS).read()


def threshold_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upserts and deletes made by staff into the stored thresholds."""
    store = ParquetStore.scratch(spark, "thresholds")
    setup.load_thresholds(store, read_area_thresholds(spark, data_dir))
    setup.apply_threshold_changes(store, read_threshold_changes(spark, data_dir))
    return setup.read_thresholds_with_edit_time(store)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the park total, gauges, last-hour trend and alert list, and return a per-area summary."""
    table = ParquetStore.scratch(spark, "dashboard").table(dashboard.DASHBOARD)
    dashboard.refresh(
        read_events(spark, data_dir), read_area_thresholds(spark, data_dir), table
    )
    return dashboard.overview(table)


def stay_duration_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stay log from the full archive, partitioned by exit date."""
    store = ParquetStore.scratch(spark, "stay-backfill")
    logs.backfill_stays(read_events(spark, data_dir), store)
    return store.table(STAYS).read()


def route_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the route log from the full archive, partitioned by route date."""
    store = ParquetStore.scratch(spark, "route-backfill")
    logs.backfill_routes(read_events(spark, data_dir), store)
    return store.table(ROUTES).read()


def stay_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close stays in daily incremental runs, carrying open entries forward, and return the daily balances.

    The scans are first partitioned by date, as in a production archive, so that each run reads only the scans it needs.
    """
    store = ParquetStore.scratch(spark, "daily-stays")
    archive = Archive(spark, f"{store.path}/{EVENTS.name}", EVENTS)
    archive.add(identified(read_events(spark, data_dir)))
    events = archive.read()
    scans = logs.with_last_arrivals(events)
    for run_date in sorted(scans.last_arrivals):
        logs.close_stays(scans, store, through=run_date)
    return store.table(logs.STAY_BALANCES).read()


def late_scan_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stay and route logs by arrival date, and return the loads that inserted and retracted each row."""
    store = ParquetStore.scratch(spark, "restated-logs")
    restatement.restate_logs(read_events(spark, data_dir), store)
    return restatement.get_pair_history(store)


def traffic_incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the traffic table incrementally by arrival date, merging late rows into the stored per-minute counts."""
    table = ParquetStore.scratch(spark, "traffic-loads").table(traffic.LOADED_TRAFFIC)
    traffic.load_traffic(read_events(spark, data_dir), table)
    return table.read()


def traffic_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain two days of traffic at minute grain, and roll up the rest of the week by hour and older traffic by day."""
    history = ParquetStore.scratch(spark, "traffic-retention").table(
        traffic.TRAFFIC_HISTORY
    )
    traffic.store_minutes(compute_area_traffic(read_events(spark, data_dir)), history)
    traffic.apply_retention(history)
    return history.read()


def daily_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the management report: entries, visitors, stays, rank and week-over-week change per area and date."""
    table = ParquetStore.scratch(spark, "daily-report").table(summaries.DAILY_REPORT)
    summaries.write_daily_report(read_events(spark, data_dir), table)
    return table.read()
