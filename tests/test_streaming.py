"""Tests for streaming job output: watermarks, late data, alert recovery and malformed messages."""

import json
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.jobs import control_room
from footfall.jobs.logs import close_stays
from footfall.jobs.restatement import STAY_LOG, restate_logs
from footfall.jobs.setup import load_plans, load_thresholds
from footfall.jobs.traffic import LOADED_TRAFFIC, load_traffic
from footfall.schemas import (
    ALERT_LOG,
    CURRENT_ALERTS,
    EVENTS,
    MESSAGES,
    OCCUPANCY,
    STAYS,
    TRAFFIC,
    Layout,
)
from footfall.sinks.jdbc import JdbcStore
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import WriteId
from footfall.sources.tables import read_events, read_parquet_stream, read_table_stream
from footfall.sources.topic import filter_from_start_position, build_kafka_options
from footfall.streaming import counts, rules, strict, windows
from footfall.streaming.app import build_area_summary, build_monitoring_app
from footfall.streaming.ingest import IngestJob, DeduplicationJob
from footfall.streaming.job import StreamJob
from footfall.streaming.ordered import OrderedJob
from tests.crashes import SimulatedCrash, CrashingStore
from tests.support import (
    create_arrow_table,
    at,
    with_read_counter,
    event_rows,
    list_parquet_files,
    create_df,
    create_in_memory_database,
    setup_small_files_session,
    collect_sorted_rows,
    create_thresholds_df,
)


class LandingFolder:
    """A streaming source directory that receives one Parquet file per batch of rows."""

    def __init__(self, spark, folder: Path, layout: Layout):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._sent = 0
        self.stream = read_parquet_stream(spark, str(folder), layout)

    def deliver(self, rows: list[tuple]) -> None:
        staging_path = self._folder / "_draft"
        pq.write_table(create_arrow_table(self._layout, rows), staging_path)
        staging_path.rename(self._folder / f"{self._sent}.parquet")
        self._sent += len(rows)

    def run(self, job: StreamJob, *scans: tuple) -> None:
        self.deliver(event_rows(scans, first_id=self._sent + 1))
        job.catch_up(self.stream)

    def history(self) -> DataFrame:
        return self._spark.read.parquet(str(self._folder))

    def finish(self, job: StreamJob) -> None:
        job.finish(self.stream, self.history())


@pytest.fixture
def feed(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "events", EVENTS)


@pytest.fixture
def topic(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "messages", MESSAGES)


def message(
    message_id: int, seconds: float, area: str, action: str, user: str
) -> tuple:
    payload = {
        "event_time": at(seconds).isoformat(),
        "area_id": area,
        "action": action,
        "user_id": user,
    }
    return message_id, 0, message_id, at(message_id), json.dumps(payload)


# The JSON payload is intentionally truncated.
MALFORMED_MESSAGE = (99, 0, 99, at(99), '{"event_time":')


def test_alert_is_raised_escalated_and_cleared(spark, store, feed):
    table = store.table(CURRENT_ALERTS)
    table.replace(
        create_df(
            spark,
            CURRENT_ALERTS,
            [("retired", None, 9, "red", None), ("b", None, 9, "red", None)],
        )
    )
    job = counts.HeadcountJob(
        store,
        counts.make_alert_view(table, lambda: create_thresholds_df(spark, a=(1, 2, 4))),
    )
    for scans, expected in (
        ([(0, "a", "in", "u")] * 3 + [(0, "b", "in", "u")], [("a", 3, "黄色拥堵")]),
        ([(0, "a", "in", "u")] * 3, [("a", 6, "红色警戒")]),
        ([(0, "a", "out", "u")] * 4, []),
    ):
        feed.run(job, *scans)
        assert collect_sorted_rows(
            table.read(), "area_id", "current_visitors", "alert_level"
        ) == [*expected, ("retired", 9, "red")]


def test_initial_occupancy_is_counted_once(spark, store, feed):
    occupancy = store.table(OCCUPANCY)
    occupancy.replace(create_df(spark, OCCUPANCY, [("a", 10), ("b", -2)]))
    for expected in ([("a", 11), ("b", 0)], [("a", 12), ("b", 0)]):
        job = counts.HeadcountJob(
            store,
            counts.make_resumed_occupancy_view(
                occupancy, store.table(counts.RESUMED_COUNTS)
            ),
        )
        feed.run(job, (0, "a", "in", "u"), (0, "b", "in", "u"))
        assert collect_sorted_rows(occupancy.read()) == expected


def test_restart_keeps_original_start_position(store, feed):
    table = store.table(OCCUPANCY)
    for start, first_id in ((at(2), 1), (at(1000), 3)):
        feed.deliver(event_rows([(0, "a", "in", "u")] * 2, first_id))
        counts.HeadcountJob(store, counts.make_occupancy_view(table)).catch_up(
            filter_from_start_position(feed.stream, start, store.path)
        )
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_kafka_options_include_start_position():
    options = {"subscribe": "scans", "maxoffsetspertrigger": "5"}
    assert build_kafka_options(options, None) == {
        **options,
        "startingOffsets": "earliest",
    }
    assert build_kafka_options(options, at(0.25)) == {
        **options,
        "startingTimestamp": "1758362400250",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert build_kafka_options({**options, "startingOffsets": "latest"}, at(0)) == {
        **options,
        "startingOffsets": "latest",
    }


def test_minute_window_closes_after_five_second_watermark_delay(store, feed):
    table = store.table(TRAFFIC)
    job = windows.TrafficJob(store, table)
    feed.run(job, (0, "a", "in", "u"), (64, "a", "in", "u"))
    feed.run(job, (59, "a", "out", "u"), (65, "a", "in", "u"))
    feed.run(job, (66, "a", "in", "u"))
    feed.run(job, (1, "a", "in", "too late"))
    assert collect_sorted_rows(table.read()) == [
        ("a", at(60), 1, 1),
        ("a", at(120), 3, 0),
    ]
    feed.finish(job)
    assert collect_sorted_rows(table.read()) == [
        ("a", at(60), 2, 1),
        ("a", at(120), 3, 0),
    ]


def test_closed_windows_are_evicted_from_state(store, feed):
    job = windows.TrafficJob(store, store.table(TRAFFIC))
    feed.run(job, *((60 * minute + 30, "a", "in", "u") for minute in range(50)))
    feed.deliver(event_rows([(3030, "a", "in", "u")], first_id=51))
    (query := job.start(feed.stream)).awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    ("kind", "layout"),
    [(windows.TrafficJob, TRAFFIC), (windows.NetChangeJob, windows.NET_CHANGES)],
)
def test_restarts_and_late_scans_do_not_rewrite_earlier_partitions(
    store, feed, kind, layout
):
    def create_job() -> StreamJob:
        return kind(store, store.table(layout))

    for day in range(3):
        feed.run(
            create_job(),
            (86_400 * day + 70, "a", "in", "u"),
            (86_400 * day, "a", "in", "u"),
        )
    earlier_files = list_parquet_files(store.path, "**/window_date=2025-09-2[01]")
    create_job().finish(feed.stream, history=None)
    assert (
        list_parquet_files(store.path, "**/window_date=2025-09-2[01]") == earlier_files
    )

    first_day_files = list_parquet_files(store.path, "**/window_date=2025-09-20")
    feed.run(create_job(), (86_400 + 200, "a", "in", "late"))
    feed.finish(create_job())
    assert (
        list_parquet_files(store.path, "**/window_date=2025-09-20") == first_day_files
    )
    assert store.table(layout).read().count() == 7
    create_job().finish(feed.stream, history=None)


def test_late_scan_merges_shared_pass_visits_starting_on_previous_day(
    store, feed, tiny_blocks
):
    log = store.table(windows.VISITS)
    job = windows.VisitJob(store, log)
    feed.run(
        job,
        (0, "a", "in", "other"),
        *((3600 * hour, "a", "in", "shared") for hour in (*range(30), 33, 34, 50)),
    )
    feed.finish(job)
    feed.run(job, (3600 * 31, "b", "in", "shared"))
    feed.finish(job)
    assert collect_sorted_rows(
        log.read(), "user_id", "visit_start", "scans", "areas"
    ) == [
        ("other", at(0), 1, 1),
        ("shared", at(0), 33, 2),
        ("shared", at(3600 * 50), 1, 1),
    ]


def test_visit_backlog_is_sorted_across_multiple_tasks(spark, tmp_path):
    session = setup_small_files_session(spark, tmp_path)
    store = ParquetStore(session, str(tmp_path / "store"))
    log = store.table(windows.VISITS)
    # Append the partition ID to area_id so the visit's distinct area count equals the number of tasks.
    task_area_id = F.concat("area_id", F.spark_partition_id().cast("string"))
    stream = read_table_stream(session, str(tmp_path), EVENTS).withColumn(
        "area_id", task_area_id
    )
    windows.VisitJob(store, log).run_to_end(stream, read_events(session, str(tmp_path)))
    [(scan_count, task_count)] = collect_sorted_rows(log.read(), "scans", "areas")
    assert scan_count == 12 and task_count >= 3


def test_pre_epoch_scan_is_counted_after_finish(store, feed):
    table = store.table(TRAFFIC)
    sixty_years = 60 * 365 * 86_400
    job = windows.TrafficJob(store, table)
    feed.run(job, (-sixty_years, "a", "in", "u"))
    feed.finish(job)
    assert collect_sorted_rows(table.read()) == [("a", at(60 - sixty_years), 1, 0)]


def test_window_is_emitted_on_close_and_job_resumes_after_finish(store, feed):
    log = store.table(windows.NET_CHANGES)
    job = windows.NetChangeJob(store, log)
    feed.run(job, (0, "a", "in", "u"), (10, "a", "out", "u"), (15, "a", "out", "u"))
    assert collect_sorted_rows(log.read()) == [("a", at(10), 1)]
    feed.finish(job)
    feed.run(job, (100, "a", "in", "u"), (200, "a", "in", "u"))
    assert collect_sorted_rows(log.read()) == [
        ("a", at(10), 1),
        ("a", at(20), -2),
        ("a", at(110), 1),
    ]


def test_stays_allow_five_seconds_of_lateness_and_finish_reprocesses_late_scans(
    store, feed
):
    log = store.table(STAYS)
    job = OrderedJob(store, rules.StayRule(), log)

    def collect_stays() -> list[tuple]:
        return collect_sorted_rows(log.read(), "user_id", "entry_time", "exit_time")

    feed.run(job, (0, "a", "in", "u"), (10, "a", "out", "u"), (100, "a", "out", "v"))
    assert collect_stays() == [("u", at(0), at(10))]
    feed.run(job, (96, "a", "in", "v"), (5, "a", "in", "u"), (106, "a", "in", "w"))
    assert collect_stays() == [("u", at(0), at(10)), ("v", at(96), at(100))]
    assert collect_sorted_rows(job.late.read(), "event_time") == [(at(5),)]
    feed.finish(job)
    assert collect_stays() == [("u", at(5), at(10)), ("v", at(96), at(100))]
    assert collect_sorted_rows(job.late.read()) == []


@pytest.mark.parametrize("patience", [None, timedelta(seconds=86_330)])
def test_reprocessing_late_scan_does_not_rewrite_earlier_partitions(
    store, feed, patience
):
    log, day = store.table(STAYS), 86_400
    job = OrderedJob(store, rules.StayRule(patience), log)
    feed.run(
        job,
        (0, "a", "in", "u"),
        (60, "a", "out", "u"),
        (70, "a", "in", "u"),
        (day + 99, "a", "in", "v"),
    )
    feed.run(job, (day, "a", "out", "u"))
    feed.finish(job)
    assert collect_sorted_rows(log.read(), "entry_time", "exit_time") == [
        (at(0), at(60)),
        (at(70), at(day)),
    ]
    assert len(list(Path(store.path).rglob("exit_date=2025-09-20"))) == 1


def test_repeated_reprocessing_needs_only_history_since_late_scan_date(
    spark, store, feed
):
    log, day = store.table(STAYS), 86_400
    job = OrderedJob(store, rules.StayRule(), log)

    def finish_with_history_from(first_day: int) -> list[tuple]:
        job.finish(
            feed.stream,
            feed.history().filter(f"event_time >= '{at(first_day * day).date()}'"),
        )
        return collect_sorted_rows(log.read(), "entry_time", "exit_time")

    feed.run(
        job,
        (0, "a", "in", "u"),
        (3 * day, "a", "out", "u"),
        (3 * day + 9, "b", "in", "clock"),
    )
    feed.run(job, (2 * day, "a", "in", "u"), (4 * day, "b", "in", "clock"))
    assert finish_with_history_from(2) == [(at(2 * day), at(3 * day))]
    feed.run(job, (day, "a", "out", "u"), (5 * day, "b", "in", "clock"))
    assert finish_with_history_from(1) == [(at(0), at(day)), (at(2 * day), at(3 * day))]
    feed.run(job, (3 * day - 9, "a", "out", "u"), (6 * day, "b", "out", "clock"))
    assert finish_with_history_from(3) == [
        (at(0), at(day)),
        (at(2 * day), at(3 * day - 9)),
        (at(5 * day), at(6 * day)),
    ]


def test_late_scan_uses_thresholds_as_of_event_time_and_preserves_earlier_alerts(
    spark, store, feed
):
    log = store.table(ALERT_LOG)
    day = 86_400
    thresholds = {"a": (0, 1, 3)}
    job = OrderedJob(
        store,
        rules.AlertLogRule(lambda: create_thresholds_df(spark, **thresholds)),
        log,
    )
    feed.run(
        job,
        *((second, "a", "in", "u") for second in (0, 1, day, day + 20)),
        (day + 99, "b", "in", "clock"),
    )
    first_day_files = list_parquet_files(store.path, "**/alert_date=2025-09-20")
    thresholds["a"] = (0, 50, 60)
    feed.run(
        job,
        (day + 10, "a", "in", "late"),
        (day + 200, "a", "in", "u"),
        (2 * day, "b", "in", "clock"),
    )
    job.finish(feed.stream, feed.history().filter("event_time >= '2025-09-21'"))
    assert collect_sorted_rows(
        log.read(), "alert_time", "current_visitors", "alert_level"
    ) == [
        (at(1), 2, "yellow"),
        (at(day + 10), 4, "red"),
        (at(day + 200), 6, "normal"),
    ]
    assert list_parquet_files(store.path, "**/alert_date=2025-09-20") == first_day_files


def test_crash_during_finish_does_not_duplicate_rows(spark, store, feed):
    def create_job(job_store) -> OrderedJob:
        return OrderedJob(job_store, rules.StayRule(), job_store.table(STAYS))

    feed.run(
        create_job(store),
        (0, "a", "in", "u"),
        (1, "a", "out", "u"),
        (2, "a", "in", "u"),
    )
    with pytest.raises(SimulatedCrash):
        feed.finish(create_job(CrashingStore(spark, store.path)))
    feed.run(create_job(store), (60, "a", "out", "u"), (99, "b", "in", "v"))
    assert collect_sorted_rows(
        store.table(STAYS).read(), "entry_time", "exit_time"
    ) == [(at(0), at(1)), (at(2), at(60))]


@pytest.mark.parametrize("layout", [STAYS, ALERT_LOG], ids=lambda layout: layout.name)
def test_ordered_job_reads_each_source_row_once(spark, store, feed, layout):
    rule = (
        rules.StayRule()
        if layout is STAYS
        else rules.AlertLogRule(lambda: create_thresholds_df(spark, a=(0, 1, 3)))
    )
    job = OrderedJob(store, rule, store.table(layout))
    read_counter = spark.sparkContext.accumulator(0)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for first_id, seconds in ((1, (0, 10, 100)), (4, (5, 200, 300))):
        feed.deliver(
            event_rows([(second, "a", "in", "u") for second in seconds], first_id)
        )
        job.catch_up(with_read_counter(feed.stream, read_counter))
    assert read_counter.value == 6
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_area_count_persists_across_unrelated_batches_and_invalid_scans(
    spark, store, feed
):
    log = store.table(ALERT_LOG)
    job = OrderedJob(
        store,
        rules.AlertLogRule(
            lambda: create_thresholds_df(spark, a=(0, 1, 3), b=(0, 1, 3))
        ),
        log,
    )
    feed.run(job, (0, "a", "in", "u"), (10, "c", "in", "clock"))
    # Synthetic edge cases: a batch with no valid rows, then a duplicated row with a null user_id.
    feed.run(job, (None, "a", "in", "u"), (20, None, "in", "u"))
    feed.deliver(event_rows([(30, "b", "in", None)], first_id=5) * 2)
    job.catch_up(feed.stream)
    feed.run(job, (40, "a", "in", "v"), (50, "a", None, "v"))
    feed.finish(job)
    assert collect_sorted_rows(
        log.read(), "alert_time", "area_id", "current_visitors", "alert_level"
    ) == [
        (at(30), "b", 2, "yellow"),
        (at(40), "a", 2, "yellow"),
        (at(50), "a", 1, "normal"),
    ]


def test_stay_timeout_evicts_expired_state(store, feed):
    log = store.table(STAYS)
    rule = rules.StayRule(patience=timedelta(seconds=100))
    job = OrderedJob(store, rule, log)
    feed.run(
        job,
        (0, "a", "in", "lost"),
        (0, "a", "in", "slow"),
        (0, "a", "in", "prompt"),
        (50, "a", "in", "recent"),
    )
    feed.run(
        job,
        (100, "a", "out", "prompt"),
        (101, "a", "out", "slow"),
        (120, "b", "out", "other"),
    )
    assert collect_sorted_rows(log.read(), "user_id") == [("prompt",)]
    assert collect_sorted_rows(job.carry.current(), "user_id") == [("recent",)]


def test_overstay_is_reported_without_another_scan_from_same_user(store, feed):
    log = store.table(rules.OVERSTAYS)
    three_hours = 3 * 3600
    feed.run(
        OrderedJob(store, rules.OverstayRule(), log),
        (0, "a", "in", "lost"),
        (0, "a", "in", "just in time"),
        (99, "a", "out", "x"),
    )
    assert collect_sorted_rows(log.read()) == []
    feed.run(
        OrderedJob(store, rules.OverstayRule(), log),
        (three_hours, "b", "ping", "just in time"),
        (three_hours + 6, "b", "out", "x"),
    )
    assert collect_sorted_rows(log.read(), "user_id", "deadline") == [
        ("lost", at(three_hours))
    ]


def test_dropped_late_rows_are_written_to_side_output(store, feed):
    job = strict.LateDropTrafficJob(store, store.table(strict.STRICT_TRAFFIC))
    feed.run(
        job, (64.999, "a", "in", "u"), (1, "b", "in", "kept"), (65, "a", "in", "u")
    )
    feed.run(job, (2, "b", "in", "dropped"))
    assert collect_sorted_rows(job.dropped.read(), "user_id") == [("dropped",)]


def test_deduplicates_across_restarts(store, feed):
    feed.run(
        DeduplicationJob(store),
        (0, "a", None, None),
        (0, "a", None, None),
        (0, "a", "in", "u"),
    )
    feed.run(
        DeduplicationJob(store),
        (900_000, "a", "in", "u"),
        (0, "a", None, None),
        (0, "A", "in", "u"),
        (0, "a", "in", "u"),
    )
    assert collect_sorted_rows(DeduplicationJob(store).cleaned.read(), "event_id") == [
        (1,),
        (3,),
        (4,),
        (6,),
    ]


def test_ingest_is_idempotent_even_without_checkpoint(spark, store, topic):
    first = message(1, 0, "a", "in", "u")
    second = message(2, 0, "a", "in", "u")
    topic.deliver([first, first, MALFORMED_MESSAGE])
    IngestJob(store).catch_up(topic.stream)
    topic.deliver([first, second, MALFORMED_MESSAGE])
    job = IngestJob(store)
    job.catch_up(topic.stream)
    job.write(
        create_df(spark, MESSAGES, [first, second, MALFORMED_MESSAGE]),
        WriteId("another stream", 0),
    )
    assert collect_sorted_rows(job.archive.read(), "event_id") == [(1,), (2,)]
    assert collect_sorted_rows(job.quarantine.read(), *MESSAGES.columns, "reason") == [
        (*MALFORMED_MESSAGE, "not_json_object")
    ]


def test_replay_archives_messages_with_parseable_timestamps_once(store, topic):
    parseable = [
        "2025-09-20 10:00:01",
        "2025-09-20T18:00:01.0009+08:00",
        "2025-09-20 10:00:01Z",
        1758362401,
        1758362401000,
    ]
    unparseable = [
        "2025-09-31T10:00:01",
        "2025-09-20T10:00:01+99:00",
        "20.9.2025 10:00",
        17583624,
        10**30,
        None,
    ]
    payloads = (
        json.dumps({"event_time": ts, "area_id": "a", "user_id": 7})
        for ts in (*parseable, *unparseable)
    )
    topic.deliver(
        [
            *(
                (offset, 0, offset, at(5), payload)
                for offset, payload in enumerate(payloads)
            ),
            MALFORMED_MESSAGE,
        ]
    )
    job = IngestJob(store)
    job.catch_up(topic.stream)
    for _ in range(2):
        job.replay()
    assert collect_sorted_rows(job.archive.read(), *EVENTS.columns) == [
        (event_id, at(1), "a", None, "7", at(5)) for event_id in range(5)
    ]
    assert job.quarantine.read().count() == len(parseable) + len(unparseable) + 1


def test_nightly_jobs_backfill_replayed_scans_for_already_loaded_dates(store, topic):
    # Synthetic producer error: the exit timestamp uses a space instead of the "T" separator.
    invalid_payload = json.dumps(
        {
            "event_time": "2025-09-20 10:02:00",
            "area_id": "a",
            "action": "out",
            "user_id": "u",
        }
    )
    topic.deliver(
        [
            message(1, 0, "a", "in", "u"),
            (2, 0, 2, at(120), invalid_payload),
            message(3, 300, "b", "in", "v"),
        ]
    )
    job = IngestJob(store)
    reports = store.part("reports")
    job.catch_up(topic.stream)

    def run_nightly_jobs(end_date):
        events_df = job.archive.read()
        load_traffic(events_df, reports.table(LOADED_TRAFFIC), end_date)
        close_stays(events_df, reports, end_date)
        restate_logs(events_df, reports, end_date)
        exits_df = reports.table(LOADED_TRAFFIC).read().filter("out_count > 0")
        return [
            df.count()
            for df in (
                exits_df,
                reports.table(STAYS).read(),
                reports.table(STAY_LOG.log).read(),
            )
        ]

    assert run_nightly_jobs(at(0).date()) == [0, 0, 0]
    next_day = at(24 * 3600)
    job.replay(arriving_at=next_day)
    assert run_nightly_jobs(next_day.date()) == [1, 1, 1]


def test_malformed_messages_can_fail_job_or_be_dropped(store, topic):
    topic.deliver([message(1, 0, "a", "in", "u"), MALFORMED_MESSAGE])
    with pytest.raises(StreamingQueryException, match="message 99: not_json_object"):
        IngestJob(store, "fail").catch_up(topic.stream)
    job = IngestJob(store, "drop")
    job.catch_up(topic.stream)
    assert (job.archive.read().count(), job.quarantine.read().count()) == (1, 0)


def test_app_streams_to_database_and_resumes_after_stop(spark, store, topic):
    results = JdbcStore(spark, create_in_memory_database(spark))
    load_thresholds(
        results, create_thresholds_df(spark, gate=(0, 0, 5), lake=(0, 0, 5))
    )
    load_plans(
        results,
        create_df(
            spark, schemas.PARK_THRESHOLDS, [("storm", 0, 0, 1), ("holiday", 5, 6, 7)]
        ),
    )
    app = build_monitoring_app(topic.stream, results, store, log_alerts=True)
    app.start(every=timedelta(seconds=1))
    try:
        topic.deliver(
            [
                message(1, 0, "gate", "in", "u"),
                message(2, 70, "lake", "in", "v"),
                MALFORMED_MESSAGE,
            ]
        )
        deadline = time.monotonic() + 120
        while any(
            results.table(layout).read().count() < 2
            for layout in (CURRENT_ALERTS, schemas.PARK_ALERTS)
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        app.stop()
    assert not spark.streams.active

    topic.deliver(
        [message(3, 30, "gate", "out", "u"), message(4, 80, "lake", "in", "u")]
    )
    build_monitoring_app(topic.stream, results, store, log_alerts=True).finish()
    assert collect_sorted_rows(build_area_summary(results)) == [
        ("gate", 0, None, 1, 1, 1, 1, 0),
        ("lake", 2, "黄色拥堵", 1, 2, 0, 0, 1),
    ]
    assert collect_sorted_rows(results.table(schemas.PARK_TOTAL).read()) == [(2,)]
    assert collect_sorted_rows(results.table(schemas.PARK_ALERTS).read()) == [
        ("holiday", 2, "normal"),
        ("storm", 2, "red"),
    ]

    control_room.refresh(results)
    panels_df = results.table(control_room.PANELS).read()
    assert collect_sorted_rows(
        panels_df.filter("panel != 'trend'").drop("alert_message")
    ) == [
        ("alert", "gate", at(0), 1, "yellow", None),
        ("alert", "lake", at(70), 1, "yellow", None),
        ("gauge", "gate", at(80), 0, "normal", 0.0),
        ("gauge", "lake", at(80), 2, "yellow", 40.0),
        ("park", "holiday", at(80), 2, "normal", None),
        ("park", "storm", at(80), 2, "red", None),
    ]
