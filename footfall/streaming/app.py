"""The monitoring application, which consumes one topic and writes the result tables."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.jobs.setup import create_result_tables
from footfall.operators.lateness import WATERMARK_DELAY
from footfall.schemas import CURRENT_ALERTS, OCCUPANCY, ROUTES, STAYS, TRAFFIC
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import Store
from footfall.sources.topic import filter_from_start_position
from footfall.streaming.counts import (
    HeadcountJob,
    make_alert_view,
    make_occupancy_view,
    make_park_alert_view,
    make_park_total_view,
)
from footfall.streaming.ingest import IngestJob, BadMessagePolicy
from footfall.streaming.job import StreamJob
from footfall.streaming.ordered import OrderedJob
from footfall.streaming.rules import AlertLogRule, RouteRule, StayRule
from footfall.streaming.windows import NET_CHANGES, NetChangeJob, TrafficJob


class TopicApp:
    """Runs an ingest job on a message stream, plus downstream jobs that stream from its archive.

    The topic is read and decoded once, regardless of the number of jobs. Each job has its own
    checkpoint, so one can fail, lag or be added later without affecting the others.
    """

    def __init__(
        self, messages: DataFrame, ingest: IngestJob, jobs: Sequence[StreamJob]
    ):
        self.ingest = ingest
        self._messages, self._jobs = messages, jobs
        self._running: list[StreamingQuery] = []

    def start(self, every: timedelta) -> None:
        """Start all jobs without blocking. They run with trigger interval `every` until `stop` is called."""
        self._running.append(self.ingest.start(self._messages, every))
        self._start_jobs(every)

    def wait(self) -> None:
        """Block while the jobs run. If one fails, stop the others and raise its error."""
        try:
            while self._running:
                if self._running[0].awaitTermination(1):
                    self._running.pop(0)
                for query in self._running:
                    if error := query.exception():
                        raise error
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all jobs. Safe to call at any time, since they resume from their checkpoints."""
        while self._running:
            self._running.pop().stop()

    def catch_up(self) -> None:
        """Process all available messages, then stop."""
        self.ingest.catch_up(self._messages)
        try:
            self._start_jobs(every=None)
        finally:
            self.wait()

    def finish(self) -> None:
        """Catch up, then flush buffered events and reconcile late ones, e.g. when the park closes."""
        self.catch_up()
        archive = self.ingest.archive
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda job: job.finish(archive.stream(), archive.read()), self._jobs
                )
            )

    def _start_jobs(self, every: timedelta | None) -> None:
        for job in self._jobs:
            self._running.append(job.start(self.ingest.archive.stream(), every))


def build_monitoring_app(
    messages: DataFrame,
    result_store: Store,
    workspace: ParquetStore,
    start: datetime | None = None,
    on_bad_message: BadMessagePolicy = BadMessagePolicy.QUARANTINE,
    lateness: timedelta = WATERMARK_DELAY,
    forget_after: timedelta | None = None,
    log_alerts: bool = False,
) -> TopicApp:
    """Build an app that writes area and park headcounts and alerts, traffic, stays and routes to `result_store`.

    Thresholds are read from `result_store` as the jobs run. `start` skips earlier arrivals on the first run.
    `lateness` is the watermark delay for traffic, stays and routes, which reconcile late events in `finish`;
    headcounts and alerts count them immediately. `forget_after` is the state TTL for incomplete stays and
    moves. `log_alerts` also logs every change in an area's alert level.
    """
    create_result_tables(result_store)
    occupancy = result_store.table(OCCUPANCY)
    read_thresholds = result_store.table(schemas.VALIDATED_THRESHOLDS).read
    views = (
        make_occupancy_view(occupancy),
        make_alert_view(result_store.table(CURRENT_ALERTS), read_thresholds),
        make_park_alert_view(
            result_store.table(schemas.PARK_ALERTS),
            occupancy,
            result_store.table(schemas.PARK_THRESHOLDS).read,
        ),
        make_park_total_view(result_store.table(schemas.PARK_TOTAL), occupancy),
        result_store.table(schemas.BALANCES).upsert,
    )
    per_minute_tables = map(result_store.table, (TRAFFIC, schemas.NET_PER_MINUTE))
    jobs = [
        HeadcountJob(workspace.part("headcounts"), *views),
        TrafficJob(workspace.part("traffic"), *per_minute_tables, lateness=lateness),
        OrderedJob(
            workspace.part("stays"),
            StayRule(forget_after),
            result_store.table(STAYS),
            lateness,
        ),
        OrderedJob(
            workspace.part("routes"),
            RouteRule(forget_after),
            result_store.table(ROUTES),
            lateness,
        ),
    ]
    if log_alerts:
        rule = AlertLogRule(read_thresholds)
        jobs.append(
            OrderedJob(
                workspace.part("alert_log"),
                rule,
                result_store.table(schemas.ALERT_LOG),
                lateness,
            )
        )
    return _build_topic_app(messages, workspace, jobs, start, on_bad_message)


def build_dry_run_app(
    messages: DataFrame,
    output: Store,
    workspace: ParquetStore,
    start: datetime | None = None,
    on_bad_message: BadMessagePolicy = BadMessagePolicy.QUARANTINE,
    lateness: timedelta = WATERMARK_DELAY,
) -> TopicApp:
    """Build an app that emits 10-second net changes, headcounts and stays to check a feed. `output` is usually a `ConsoleStore`."""
    net_changes, occupancy, stays = tables = [
        output.table(spec) for spec in (NET_CHANGES, OCCUPANCY, STAYS)
    ]
    for table in tables:
        table.create()
    jobs = [
        NetChangeJob(workspace.part("net_changes"), net_changes, lateness=lateness),
        HeadcountJob(workspace.part("headcounts"), make_occupancy_view(occupancy)),
        OrderedJob(workspace.part("stays"), StayRule(), stays, lateness),
    ]
    return _build_topic_app(messages, workspace, jobs, start, on_bad_message)


def _build_topic_app(
    messages: DataFrame,
    workspace: ParquetStore,
    jobs: Sequence[StreamJob],
    start: datetime | None,
    on_bad_message: BadMessagePolicy,
) -> TopicApp:
    ingest = IngestJob(workspace.part("ingest"), on_bad_message)
    return TopicApp(
        filter_from_start_position(messages, start, ingest.workspace.path), ingest, jobs
    )


def build_area_summary(result_store: Store) -> DataFrame:
    """Return one row per area in the occupancy table, with its alert level and traffic, stay and arrival totals."""
    summary, alerts, traffic, stays, routes = (
        result_store.table(spec).read()
        for spec in (OCCUPANCY, CURRENT_ALERTS, TRAFFIC, STAYS, ROUTES)
    )
    totals = F.sum("in_count").alias("in_total"), F.sum("out_count").alias("out_total")
    for area_metrics in (
        alerts.select("area_id", "alert_level"),
        traffic.groupBy("area_id").agg(F.count("*").alias("traffic_minutes"), *totals),
        stays.groupBy("area_id").agg(F.count("*").alias("stays")),
        routes.groupBy(F.col("to_area").alias("area_id")).agg(
            F.count("*").alias("arrivals")
        ),
    ):
        summary = summary.join(area_metrics, "area_id", "left")
    return summary.fillna(
        0, ["traffic_minutes", "in_total", "out_total", "stays", "arrivals"]
    )
