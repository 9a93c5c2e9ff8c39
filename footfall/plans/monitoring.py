"""Streaming jobs on the JSON topic, each run until all landed messages are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import control_room
from footfall.jobs.setup import load_plans, load_thresholds
from footfall.operators.decoding import FIELDS, decode, get_rejected_messages
from footfall.schemas import (
    ALERT_LOG,
    CURRENT_ALERTS,
    MESSAGES,
    OCCUPANCY,
    ROUTES,
    STAYS,
    TRAFFIC,
    Layout,
)
from footfall.sinks.console import ConsoleStore
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import Table
from footfall.sinks.topic import to_topic_messages
from footfall.sources.tables import (
    read_area_thresholds,
    read_events,
    read_export,
    read_messages,
    read_park_thresholds,
    read_parquet_stream,
    read_table_stream,
)
from footfall.streaming import app, counts
from footfall.streaming.ingest import IngestJob
from footfall.streaming.job import StreamJob
from footfall.streaming.ordered import OrderedJob, Rule
from footfall.streaming.rules import AlertLogRule, RouteRule, StayRule
from footfall.streaming.windows import NET_CHANGES, NetChangeJob, TrafficJob


def _run_on_topic(data_dir: str, job: StreamJob) -> None:
    """Decode and validate the topic, quarantine invalid messages, and run `job` on the valid events."""
    messages = read_table_stream(job.workspace.spark, data_dir, MESSAGES)
    app.TopicApp(messages, IngestJob(job.workspace.part("ingest")), [job]).finish()


def _run_with_restart(
    root: ParquetStore, data_dir: str, app_factory: Callable[[DataFrame], app.TopicApp]
) -> None:
    """Split the topic at its arrival-time midpoint, process the first half, then resume in a new app instance."""
    landing_path = root.part("landing").path

    def land_batch_and_build_app(batch: DataFrame) -> app.TopicApp:
        batch.write.mode("append").parquet(landing_path)
        return app_factory(read_parquet_stream(root.spark, landing_path, MESSAGES))

    messages = read_messages(root.spark, data_dir)
    min_arrival = F.min("arrived_at")
    max_arrival = F.max("arrived_at")
    is_first_half = (
        F.col("arrived_at")
        <= messages.agg(min_arrival + (max_arrival - min_arrival) / 2).scalar()
    )
    land_batch_and_build_app(messages.filter(is_first_half)).catch_up()
    land_batch_and_build_app(messages.filter(~is_first_half)).finish()


def _restore_table(
    store: ParquetStore, spec: Layout, data_dir: str, export_name: str
) -> Table:
    """Return a table seeded from a previous deployment's export."""
    table = store.table(spec)
    table.replace(read_export(store.spark, data_dir, export_name, spec))
    return table


def _run_rule_on_topic(
    spark: SparkSession, data_dir: str, rule: Rule, spec: Layout
) -> DataFrame:
    store = ParquetStore.scratch(spark, spec.name)
    log_table = store.table(spec)
    _run_on_topic(data_dir, OrderedJob(store, rule, log_table))
    return log_table.read()


def _read_archived_events(job: IngestJob) -> DataFrame:
    return job.archive.read().select(F.col("event_id").alias("message_id"), *FIELDS)


def _run_quarantine_only(spark: SparkSession, data_dir: str) -> IngestJob:
    job = IngestJob(ParquetStore.scratch(spark, "quarantine"))
    job.quarantine.add(
        get_rejected_messages(decode(read_messages(spark, data_dir))).distinct()
    )
    return job


def ingest_visitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive valid messages, partitioned by event date, and quarantine invalid ones."""
    job = IngestJob(ParquetStore.scratch(spark, "ingest"))
    job.catch_up(read_table_stream(spark, data_dir, MESSAGES))
    return _read_archived_events(job)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw payload and rejection reason, for repair and replay."""
    quarantine = _run_quarantine_only(spark, data_dir).quarantine
    return quarantine.read().select(
        "message_id", "topic_partition", "topic_offset", "reason", "payload"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and archive the scans that were quarantined only for their timestamp format."""
    job = _run_quarantine_only(spark, data_dir)
    job.replay()
    return _read_archived_events(job)


def replay_events_as_messages(
    spark: SparkSession, data_dir: str, num_partitions: int = 4
) -> DataFrame:
    """Serialise archived events as topic messages, so that the streaming jobs can be tested on historical data."""
    return to_topic_messages(read_events(spark, data_dir), num_partitions)


def occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each area's live headcount into the occupancy table."""
    store = ParquetStore.scratch(spark, "occupancy")
    table = _restore_table(store, OCCUPANCY, data_dir, "prior_occupancy")
    _run_on_topic(
        data_dir, counts.HeadcountJob(store, counts.make_occupancy_view(table))
    )
    return table.read()


def net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each area's net flow, which is negative where more people left than entered."""
    store = ParquetStore.scratch(spark, "net-flow")
    table = store.table(OCCUPANCY)
    _run_on_topic(
        data_dir, counts.HeadcountJob(store, counts.make_net_flow_view(table))
    )
    return table.read()


def occupancy_resume_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume counting without a checkpoint, starting from the headcounts in the occupancy table."""
    store = ParquetStore.scratch(spark, "resumed-occupancy")
    count_table = store.table(counts.RESUMED_COUNTS)
    view = counts.make_resumed_occupancy_view(
        _restore_table(store, OCCUPANCY, data_dir, "prior_occupancy"), count_table
    )
    _run_on_topic(data_dir, counts.HeadcountJob(store, view))
    return count_table.read()


def current_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one alert row per crowded area, and delete it when the area returns to normal."""
    store = ParquetStore.scratch(spark, "current-alerts")
    table = _restore_table(store, CURRENT_ALERTS, data_dir, "prior_alerts")
    view = counts.make_alert_view(table, lambda: read_area_thresholds(spark, data_dir))
    _run_on_topic(data_dir, counts.HeadcountJob(store, view))
    return table.read()


def traffic_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert entry and exit counts per area and minute into the traffic table."""
    store = ParquetStore.scratch(spark, "traffic")
    table = _restore_table(store, TRAFFIC, data_dir, "prior_traffic")
    _run_on_topic(data_dir, TrafficJob(store, table))
    return table.read()


def net_flow_10s_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each area's net change per ten-second window to the log once the window closes."""
    store = ParquetStore.scratch(spark, "net-change")
    log_table = store.table(NET_CHANGES)
    _run_on_topic(data_dir, NetChangeJob(store, log_table))
    return log_table.read()


def stay_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each completed stay to the stay log."""
    return _run_rule_on_topic(spark, data_dir, StayRule(), STAYS)


def route_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each move between two areas to the route log."""
    return _run_rule_on_topic(spark, data_dir, RouteRule(), ROUTES)


def alert_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each change in an area's alert level, including a return to normal, to the alert log."""
    rule = AlertLogRule(lambda: read_area_thresholds(spark, data_dir))
    return _run_rule_on_topic(spark, data_dir, rule, ALERT_LOG).withColumnRenamed(
        "event_id", "message_id"
    )


def monitoring_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five streaming computations across a restart, and summarise their tables per area."""
    root = ParquetStore.scratch(spark, "monitoring")
    results = root.part("results")
    load_thresholds(results, read_area_thresholds(spark, data_dir))
    _run_with_restart(
        root,
        data_dir,
        lambda topic: app.build_monitoring_app(topic, results, root.part("work")),
    )
    return app.build_area_summary(results)


def control_room_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the app across a restart, and populate the gauge, park, trend and alert panels from its tables."""
    root = ParquetStore.scratch(spark, "control-room")
    results = root.part("results")
    workspace = root.part("work")
    load_thresholds(results, read_area_thresholds(spark, data_dir))
    load_plans(results, read_park_thresholds(spark, data_dir))
    _run_with_restart(
        root,
        data_dir,
        lambda topic: app.build_monitoring_app(
            topic, results, workspace, log_alerts=True
        ),
    )
    control_room.refresh(results)
    return results.table(control_room.PANELS).read().drop("percent", "alert_message")


def print_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print ten-second net changes, headcounts and stays instead of storing them, and return the final rows."""
    root = ParquetStore.scratch(spark, "dry-run")
    console = ConsoleStore(root.part("console"))
    _run_with_restart(
        root,
        data_dir,
        lambda topic: app.build_dry_run_app(topic, console, root.part("work")),
    )
    net_changes, occupancy, stays = (
        console.table(spec).printed() for spec in (NET_CHANGES, OCCUPANCY, STAYS)
    )
    return (
        stays.selectExpr(
            "'stay'", "area_id", "user_id", "exit_time", "duration_minutes"
        )
        .union(
            net_changes.selectExpr(
                "'net_flow'", "area_id", "NULL", "window_end", "net_change"
            )
        )
        .union(
            occupancy.selectExpr(
                "'occupancy'", "area_id", "NULL", "NULL", "current_visitors"
            )
        )
        .toDF("feed", "area_id", "user_id", "row_time", "amount")
    )
