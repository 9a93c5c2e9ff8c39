"""Streaming jobs on decoded scans, each run to completion over the event archive."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.scans import clamp_to_zero
from footfall.operators.headcount import area_headcounts
from footfall.schemas import BALANCES, EVENTS, OCCUPANCY, PARK_TOTAL, Layout
from footfall.sinks.parquet import ParquetStore
from footfall.sources.tables import read_area_thresholds, read_events, read_table_stream
from footfall.sources.topic import filter_from_start_position
from footfall.streaming import counts, rules, strict, windows
from footfall.streaming.ingest import DeduplicationJob
from footfall.streaming.job import StreamJob
from footfall.streaming.ordered import OrderedJob, Rule
from footfall.streaming.trending import RankedRouteLog


def _run_job(data_dir: str, job: StreamJob) -> None:
    spark = job.workspace.spark
    job.run_to_end(
        read_table_stream(spark, data_dir, EVENTS), read_events(spark, data_dir)
    )


def _run_single_table_job(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    table_spec: Layout,
    **options
) -> DataFrame:
    """Run a job that writes one table, and return that table."""
    store = ParquetStore.scratch(spark, table_spec.name)
    table = store.table(table_spec)
    _run_job(data_dir, job_class(store, table, **options))
    return table.read()


def _run_rule(
    spark: SparkSession, data_dir: str, rule: Rule, table_spec: Layout
) -> DataFrame:
    store = ParquetStore.scratch(spark, table_spec.name)
    log_table = store.table(table_spec)
    _run_job(data_dir, OrderedJob(store, rule, log_table))
    return log_table.read()


def park_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain total park occupancy as the sum of the area headcounts."""
    store = ParquetStore.scratch(spark, "park-occupancy")
    occupancy_table = store.table(OCCUPANCY)
    total_table = store.table(PARK_TOTAL)
    views = counts.make_occupancy_view(occupancy_table), counts.make_park_total_view(
        total_table, occupancy_table
    )
    _run_job(data_dir, counts.HeadcountJob(store, *views))
    return total_table.read()


def park_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count of visitors whose latest passage is an entry, and flag when the park is crowded."""
    store = ParquetStore.scratch(spark, "active-visitors")
    total_table = store.table(counts.ACTIVE_TOTAL)
    _run_job(
        data_dir,
        counts.ActiveVisitorsJob(store, store.table(counts.PASSES_INSIDE), total_table),
    )
    return total_table.read()


def occupancy_from_start_position(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 9, 27, 5)
) -> DataFrame:
    """Compute occupancy from `start` with no prior state, and report the error against a full replay."""
    store = ParquetStore.scratch(spark, "late-start")
    balances_table = store.table(BALANCES)
    stream = filter_from_start_position(
        read_table_stream(spark, data_dir, EVENTS), start, store.path
    )
    counts.HeadcountJob(store, balances_table.upsert).catch_up(stream)

    replay = area_headcounts(read_events(spark, data_dir)).withColumnRenamed(
        "current_visitors", "replay_visitors"
    )
    return (
        replay.join(balances_table.read(), "area_id", "left")
        .fillna(0, ["scans", "balance"])
        .select(
            "area_id",
            F.col("scans").alias("seen_rows"),
            F.col("balance").alias("seen_net"),
            clamp_to_zero("balance").alias("current_visitors"),
            "replay_visitors",
            (clamp_to_zero("balance") - F.col("replay_visitors")).alias("error"),
        )
    )


def park_traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert park-wide entry and exit counts per minute. A move between areas counts as one exit and one entry."""
    return _run_single_table_job(
        spark, data_dir, windows.TrafficJob, windows.PARK_TRAFFIC
    )


def inflow_surge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an area's net inflow over five minutes exceeds its comfort threshold."""
    load_thresholds = partial(read_area_thresholds, spark, data_dir)
    return _run_single_table_job(
        spark, data_dir, windows.SurgeJob, windows.SURGES, thresholds=load_thresholds
    )


def visit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's scans, starting a new visit after more than two hours of inactivity."""
    return _run_single_table_job(spark, data_dir, windows.VisitJob, windows.VISITS)


def traffic_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-minute traffic with five seconds of allowed lateness, and count the dropped late scans."""
    return _run_single_table_job(
        spark, data_dir, strict.LateDropTrafficJob, strict.STRICT_TRAFFIC
    )


def stays_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log stays, reordering scans within five seconds of allowed lateness and excluding later arrivals."""
    return _run_single_table_job(
        spark, data_dir, strict.LateDropStayJob, strict.STRICT_STAYS
    )


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store scans, regardless of how late a reader resends them."""
    job = DeduplicationJob(ParquetStore.scratch(spark, "resend-filter"))
    _run_job(data_dir, job)
    return EVENTS.conform(job.cleaned.read())


def current_alert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each insert, update and delete on the live alert table for downstream replication."""
    rule = rules.AlertChangelogRule(lambda: read_area_thresholds(spark, data_dir))
    return _run_rule(spark, data_dir, rule, rules.ALERT_CHANGELOG).drop("arrived_at")


def steady_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log alerts with hysteresis to prevent flapping.

    Alerts are raised above the warning threshold and cleared at or below the comfort threshold.
    """
    rule = rules.SteadyAlertRule(lambda: read_area_thresholds(spark, data_dir))
    return _run_rule(spark, data_dir, rule, rules.STEADY_ALERTS)


def overstay_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a visitor enters an area and has no further scans in any area for three hours."""
    return _run_rule(spark, data_dir, rules.OverstayRule(), rules.OVERSTAYS)


def trending_routes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top three routes by trip count for each hour."""
    store = ParquetStore.scratch(spark, "trending-routes")
    route_log = RankedRouteLog(store)
    _run_job(data_dir, OrderedJob(store, rules.RouteRule(), route_log))
    return route_log.ranking.read()
