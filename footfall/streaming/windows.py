"""Watermarked event-time aggregations: per-minute traffic, ten-second net changes, surges and visits.

While a job runs, Spark drops scans that arrive behind its watermark. The job records the earliest late event time,
and `finish` backfills from that date onward using the archive. The tables then match the result for in-order
input, regardless of batching. If there are no late scans, `finish` skips the backfill.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.files import HadoopDirectory, StateFile
from footfall.functions import clock
from footfall.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    format_duration,
    from_instant,
    minutes_between,
    to_instant,
)
from footfall.functions.scans import (
    EVENT_ORDER,
    filter_date_range,
    identified,
    located,
    entry_exit_counts,
    step,
)
from footfall.operators.lateness import WATERMARK_DELAY
from footfall.operators.orderings import visitor_timeline, lag_measures
from footfall.operators.thresholds import with_thresholds
from footfall.operators.timeline import running_sum
from footfall.operators.traffic import aggregate_per_period, sum_traffic_counts
from footfall.schemas import NET_PER_MINUTE, TIMESTAMP_TYPE, Layout
from footfall.session import cached, limit_task_size
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId, Table
from footfall.sources.tables import read_parquet_stream
from footfall.streaming.job import (
    LARGE_STATE_SETTINGS,
    SKIP_NO_DATA_BATCHES_SETTINGS,
    StreamJob,
)

PARK_TRAFFIC = Layout(
    "park_traffic_per_minute",
    {"window_end": TIMESTAMP_TYPE, "in_count": "bigint", "out_count": "bigint"},
    keys=("window_end",),
    split_by="window_end",
)
NET_CHANGES = Layout("area_net_change", NET_PER_MINUTE.columns, split_by="window_end")
SURGES = Layout(
    "inflow_surges",
    {
        "area_id": "string",
        "window_end": TIMESTAMP_TYPE,
        "in_count": "bigint",
        "out_count": "bigint",
        "comfort_threshold": "int",
    },
    split_by="window_end",
)
VISITS = Layout(
    "visits",
    {
        "user_id": "string",
        "visit_start": TIMESTAMP_TYPE,
        "visit_end": TIMESTAMP_TYPE,
        "duration_minutes": "bigint",
        "scans": "bigint",
        "areas": "bigint",
        "first_area": "string",
        "last_area": "string",
    },
    split_by="visit_end",
)
_HEARTBEATS = Layout("heartbeats", {"event_time": TIMESTAMP_TYPE})


def _aggregate_per_window(
    events: DataFrame, keys: list[str], period: timedelta, *aggregates: Column
) -> DataFrame:
    aggregated = aggregate_per_period(events, keys, period, *aggregates, time="instant")
    return aggregated.withColumn("window_end", from_instant("window_end"))


class WindowJob(StreamJob):
    """Base job for event-time aggregations. `lateness` is the watermark delay; None accepts late scans indefinitely."""

    def __init__(self, workspace: ParquetStore, lateness: timedelta | None):
        super().__init__(workspace)
        self._lateness = lateness
        self._position = StateFile(workspace.spark, f"{workspace.path}/position")

    def usable(self, events: DataFrame) -> DataFrame:
        """Filter to the events that are valid for this aggregation."""
        return located(events)

    def with_heartbeats(self, events: DataFrame) -> DataFrame:
        """Return the events plus any heartbeat rows used to advance the watermark."""
        return events

    @abstractmethod
    def windows(self, events: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame into windows on the `instant` column."""

    @abstractmethod
    def publish(self, df: DataFrame, write_id: WriteId) -> None:
        """Write the windows emitted by the aggregation."""

    @abstractmethod
    def correct(self, history: DataFrame, earliest_late: datetime) -> None:
        """Recompute the windows that scans at or after `earliest_late` may have affected."""

    def plan(self, stream: DataFrame) -> DataFrame:
        # Spark does not report which rows it drops, so emit scan times alongside the windows to detect late data.
        events = self.usable(stream)
        windows = self.windows(self._watermarked(self.with_heartbeats(events)))
        return windows.unionByName(
            events.select(F.col("event_time").alias("scan_time")),
            allowMissingColumns=True,
        )

    def write(self, batch: DataFrame, write_id: WriteId) -> None:
        # Grouping leaves window rows unchanged, and partial aggregation collapses the scan times before the shuffle.
        columns = batch.drop("scan_time").columns
        time_bounds = F.min("scan_time").alias("earliest"), F.max("scan_time").alias(
            "latest"
        )
        is_window = F.col("latest").isNull()
        with cached(batch.groupBy(columns).agg(*time_bounds)) as aggregated:
            min_time, max_time, window_count = aggregated.agg(
                F.min("earliest"), F.max("latest"), F.count_if(is_window)
            ).collect()[0]
            if max_time:
                self._note_times(min_time, max_time, write_id)
            if window_count:
                self.publish(aggregated.filter(is_window).select(columns), write_id)

    def finish(self, stream: DataFrame, history: DataFrame) -> None:
        progress = self._position.read()
        if earliest_late := progress.pop("earliest_late", None):
            self.correct(self.usable(history), datetime.fromisoformat(earliest_late))
            self._position.write(progress)

    def _note_times(
        self, min_time: datetime, max_time: datetime, write_id: WriteId
    ) -> None:
        """Track Spark's watermark, which starts at the Unix epoch. Times are ISO strings, which sort chronologically."""
        progress = {
            "watermark": clock.EPOCH.isoformat(),
            "newest": "",
            "batch": None,
        } | self._position.read()
        if self._lateness is None or progress["batch"] == list(write_id):
            return
        if (min_time_iso := min_time.isoformat()) <= progress["watermark"]:
            progress["earliest_late"] = min(
                min_time_iso, progress.get("earliest_late", min_time_iso)
            )
        watermark = max(
            progress["watermark"],
            (max(max_time, clock.EPOCH) - self._lateness).isoformat(),
        )
        max_seen_time = max(progress["newest"], max_time.isoformat())
        self._position.write(
            progress
            | {"watermark": watermark, "newest": max_seen_time, "batch": write_id}
        )

    def _watermarked(self, events: DataFrame) -> DataFrame:
        """Add `instant`, the event time in the type that windows and watermarks require, and apply any watermark."""
        with_instant = events.withColumn("instant", to_instant("event_time"))
        return (
            with_instant
            if self._lateness is None
            else with_instant.withWatermark("instant", format_duration(self._lateness))
        )


class TrafficJob(WindowJob):
    """Upserts per-minute entries, exits and net change into `tables`: per area if keyed by area, otherwise park-wide.

    A window is emitted on its first scan and updated until the maximum event time is `lateness`
    past its end; it is then evicted from state. With `lateness=None` windows never close: every late scan
    is counted immediately, and the state keeps one small row per area and minute.
    """

    output_mode = "update"
    settings = SKIP_NO_DATA_BATCHES_SETTINGS

    def __init__(
        self,
        workspace: ParquetStore,
        *tables: Table,
        lateness: timedelta | None = WATERMARK_DELAY,
    ):
        super().__init__(workspace, lateness)
        self._tables = tables

    def windows(self, events: DataFrame) -> DataFrame:
        keys = [key for key in self._tables[0].layout.keys if key != "window_end"]
        return _aggregate_per_window(
            events,
            keys,
            MINUTE,
            *entry_exit_counts(),
            F.sum(step()).alias("net_change"),
        )

    def publish(self, df: DataFrame, write_id: WriteId) -> None:
        for table in self._tables:
            table.upsert(df, write_id)

    def correct(self, history: DataFrame, earliest_late: datetime) -> None:
        with cached(
            self.windows(
                self._watermarked(filter_date_range(history, earliest_late.date()))
            )
        ) as minute_counts:
            for table in self._tables:
                table.upsert(
                    table.layout.conform(minute_counts).subtract(
                        table.read(since=earliest_late.date())
                    )
                )


class AppendWindowJob(WindowJob):
    """Appends each window to a log table once, when the watermark has passed its end.

    Only a later event advances the watermark, so the last windows of a day would stay open overnight.
    `finish` flushes them by writing a heartbeat, a timestamp-only event, to a second stream.
    """

    key = "area_id"
    """The grouping key for windows. It is null only for heartbeats."""

    def __init__(
        self,
        workspace: ParquetStore,
        log_table: Table,
        window_span: timedelta,
        lateness: timedelta,
    ):
        """`window_span` is how far past an event its windows can end: the window duration or session gap."""
        super().__init__(workspace, lateness)
        self._log, self._reach = log_table, window_span
        self._heartbeats = HadoopDirectory(
            workspace.spark, f"{workspace.path}/{_HEARTBEATS.name}"
        )

    def reported(self, windows: DataFrame) -> DataFrame:
        """Filter to the windows that should be written to the log table."""
        # Filter here rather than in the streaming plan, where Spark would push the predicate below the watermark.
        return windows.filter(F.col(self.key).isNotNull())

    def recounted(self, history: DataFrame, since: date) -> DataFrame:
        """Recompute windows from the archive. Only those in log partitions from `since` onward are guaranteed complete."""
        start_date = clock.date_before(
            datetime.fromordinal(since.toordinal()), self._reach
        )
        return self.windows(self._watermarked(filter_date_range(history, start_date)))

    def with_heartbeats(self, events: DataFrame) -> DataFrame:
        self._heartbeats.create()
        heartbeats = read_parquet_stream(
            events.sparkSession, self._heartbeats.path, _HEARTBEATS
        )
        return events.unionByName(heartbeats, allowMissingColumns=True)

    def publish(self, df: DataFrame, write_id: WriteId) -> None:
        self._log.append(self.reported(df), write_id)

    def correct(self, history: DataFrame, earliest_late: datetime) -> None:
        since = clock.date_before(earliest_late, self._reach)
        windows = self.recounted(history, since).filter(
            clock.on_or_after(self._log.layout.split_by, since)
        )
        self._log.replace(self.reported(windows), since=since)

    def finish(self, stream: DataFrame, history: DataFrame) -> None:
        if not (progress := self._position.read()):
            return
        max_seen_time = datetime.fromisoformat(progress["newest"])
        flush_offset = self._reach + SECOND
        watermark = (
            min(max_seen_time, datetime.max - flush_offset) + flush_offset
        ).isoformat()
        self._position.write(
            progress | {"watermark": max(watermark, progress["watermark"])}
        )
        heartbeat_time = clock.time_literal(max_seen_time) + F.lit(
            flush_offset + self._lateness
        )
        heartbeat = stream.sparkSession.range(1, numPartitions=1).select(
            heartbeat_time.alias("event_time")
        )
        heartbeat.write.mode("append").parquet(self._heartbeats.path)
        self.catch_up(stream)
        super().finish(stream, history)


class NetChangeJob(AppendWindowJob):
    """Logs each area's net change over short tumbling windows, as a sanity check on a live feed."""

    def __init__(
        self,
        workspace: ParquetStore,
        log_table: Table,
        period: timedelta = 10 * SECOND,
        lateness: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(workspace, log_table, period, lateness)

    def windows(self, events: DataFrame) -> DataFrame:
        return _aggregate_per_window(
            events, [self.key], self._reach, F.sum(step()).alias("net_change")
        )


class SurgeJob(AppendWindowJob):
    """Logs each sliding window in which an area's net inflow exceeds its comfort threshold.

    Scans are pre-aggregated per minute and the counts are then summed, so each scan is processed once
    rather than once per overlapping window.
    """

    def __init__(
        self,
        workspace: ParquetStore,
        log_table: Table,
        thresholds: Callable[[], DataFrame],
        minutes: int = 5,
        lateness: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(workspace, log_table, minutes * MINUTE, lateness)
        self._thresholds = thresholds

    def windows(self, events: DataFrame) -> DataFrame:
        one_minute = format_duration(MINUTE)
        minute_counts = events.groupBy(self.key, F.window("instant", one_minute)).agg(
            *entry_exit_counts()
        )
        sliding_window = F.window("window", format_duration(self._reach), one_minute)
        window_counts = minute_counts.groupBy(self.key, sliding_window).agg(
            *sum_traffic_counts()
        )
        return window_counts.select(
            self.key,
            from_instant("window.end").alias("window_end"),
            "in_count",
            "out_count",
        )

    def reported(self, windows: DataFrame) -> DataFrame:
        in_count = F.col("in_count")
        out_count = F.col("out_count")
        is_surge = (in_count > 0) & (in_count - out_count > F.col("comfort_threshold"))
        return with_thresholds(super().reported(windows), self._thresholds()).filter(
            is_surge
        )


class VisitJob(AppendWindowJob):
    """Sessionizes each visitor's scans and logs the visits. Consecutive scans in a visit are at most `gap` apart."""

    key = "user_id"
    # Merge sessions before the shuffle, so a hot key (a shared pass) sends few rows to its task.
    settings = {
        **LARGE_STATE_SETTINGS,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def __init__(
        self,
        workspace: ParquetStore,
        log_table: Table,
        gap: timedelta = 2 * HOUR,
        lateness: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(workspace, log_table, gap, lateness)

    def catch_up(self, stream: DataFrame) -> None:
        # To merge session windows, each task sorts its whole share of the backlog. Input partitions are planned by
        # the SparkSession that created the stream, to which `settings` do not apply.
        with limit_task_size(stream.sparkSession):
            super().catch_up(stream)

    def usable(self, events: DataFrame) -> DataFrame:
        return identified(events)

    def windows(self, events: DataFrame) -> DataFrame:
        return self._summed_up(
            events, F.session_window("instant", format_duration(self._reach))
        )

    def recounted(self, history: DataFrame, since: date) -> DataFrame:
        """Recompute visits. Their length is unbounded, so the log sets the lookback. A timeline splits hot keys."""
        min_start_date = (
            self._log.read(since)
            .agg(F.min(clock.date_of("visit_start")))
            .collect()[0][0]
        )
        scans = filter_date_range(history, min(since, min_start_date or since))
        timeline = visitor_timeline(scans)
        exceeds_gap = F.col("event_time") > F.col("previous_event_time") + F.lit(
            self._reach
        )
        flagged_scans = timeline.scan(scans, **lag_measures("event_time")).withColumn(
            "opens", F.when(exceeds_gap, 1).otherwise(0)
        )
        sessionized_scans = timeline.scan(
            timeline.prepared(flagged_scans, "area_id", "opens"),
            visit=running_sum(F.col("opens")),
        )
        return self._summed_up(sessionized_scans, F.col("visit"))

    def _summed_up(self, events: DataFrame, session_key: Column) -> DataFrame:
        scan_struct = F.struct(*EVENT_ORDER, "area_id")
        visits = events.groupBy(self.key, session_key).agg(
            F.min(scan_struct).alias("first"),
            F.max(scan_struct).alias("last"),
            F.count("*").alias("scans"),
            F.size(F.collect_set("area_id")).alias("areas"),
        )
        return visits.select(
            self.key,
            F.col("first.event_time").alias("visit_start"),
            F.col("last.event_time").alias("visit_end"),
            minutes_between("first.event_time", "last.event_time").alias(
                "duration_minutes"
            ),
            "scans",
            "areas",
            F.col("first.area_id").alias("first_area"),
            F.col("last.area_id").alias("last_area"),
        )
