"""Tests that result tables behave consistently across Parquet, console and JDBC (in-memory Derby in the test JVM)."""

import io
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.files import MAX_RETAINED_VERSIONS
from footfall.jobs.setup import RESULT_TABLES, create_result_tables
from footfall.schemas import CURRENT_ALERTS, EVENTS, OCCUPANCY, STAYS, TRAFFIC
from footfall.sinks.archive import Archive
from footfall.sinks.console import ConsoleStore
from footfall.sinks.jdbc import REJECTED_ROWS, JdbcStore, JdbcTable
from footfall.sinks.table import WriteId, merge_increments, replace_matching
from tests.support import (
    at,
    event_rows,
    list_parquet_files,
    create_df,
    create_in_memory_database,
    collect_sorted_rows,
)


@pytest.fixture(params=["parquet", "jdbc", "console"])
def table_of(request, spark, store):
    backends = {
        "parquet": store,
        "jdbc": JdbcStore(spark, create_in_memory_database(spark)),
        "console": ConsoleStore(store),
    }
    backend = backends[request.param]

    def create_table(layout):
        table = backend.table(layout)
        table.create()
        return table

    return create_table


def test_new_table_is_empty_and_create_is_idempotent(spark, table_of):
    table = table_of(TRAFFIC)
    assert table.read().dtypes == list(TRAFFIC.columns.items())
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_df(spark, TRAFFIC, [("湖", at(0.123), 1, None)]))
    assert collect_sorted_rows(table_of(TRAFFIC).read()) == [("湖", at(0.123), 1, None)]


def test_upsert_inserts_updates_and_deletes_by_key(spark, table_of):
    table = table_of(CURRENT_ALERTS)
    table.upsert(
        create_df(
            spark,
            CURRENT_ALERTS,
            [(area, at(0), 1, "yellow", None) for area in ("a", "A", "b", "x" * 300)],
        )
    )
    changes = [
        ("a", at(1), 2, "red", "text"),
        ("b", at(1), 0, None, None),
        ("c", None, 3, "red", None),
        ("d", None, 0, None, None),
    ]
    table.upsert(
        create_df(spark, CURRENT_ALERTS, changes), delete=F.col("alert_level").isNull()
    )
    assert collect_sorted_rows(
        table.read(), "area_id", "current_visitors", "alert_message"
    ) == [
        ("A", 1, None),
        ("a", 2, "text"),
        ("c", 3, None),
        ("x" * 300, 1, None),
    ]


def test_append_with_same_write_id_is_idempotent(spark, table_of):
    log = table_of(STAYS)
    stay = ("u", "a", at(0), at(60), 1)
    assert not log.has(WriteId("stream", 0))
    for write_id in (
        WriteId("stream", 0),
        WriteId("stream", 0),
        WriteId("stream", 500),
        WriteId("stream", 0),
        WriteId("other", 0),
    ):
        log.append(create_df(spark, STAYS, [stay]), write_id)
    assert log.has(WriteId("stream", 0)) and not log.has(WriteId("other", 1))
    assert collect_sorted_rows(log.read()) == [stay] * 3


def test_merge_increments_is_idempotent(spark, table_of):
    table = table_of(OCCUPANCY)
    total = F.sum("current_visitors").alias("current_visitors")
    for batch_id in (1, 2, 2):
        merge_increments(
            table,
            create_df(spark, OCCUPANCY, [("a", 2), (f"only-{batch_id}", 1)]),
            WriteId("stream", batch_id),
            total,
        )
    assert collect_sorted_rows(table.read()) == [("a", 4), ("only-1", 1), ("only-2", 1)]


def test_replace_matching_overwrites_only_matching_keys(spark, table_of):
    log = table_of(STAYS)
    log.append(
        create_df(spark, STAYS, [(user, "a", at(0), at(60), 1) for user in "uuvw"])
    )
    keys_df = spark.createDataFrame([("u",), ("v",)], "user_id string")
    replace_matching(
        log, create_df(spark, STAYS, [("u", "b", at(0), at(90_000), 1500)]), keys_df
    )
    assert collect_sorted_rows(log.read(), "user_id", "area_id") == [
        ("u", "b"),
        ("w", "a"),
    ]


def test_read_and_replace_since_date_skip_earlier_dates(spark, table_of):
    def create_stays_df(user: str, *days: int):
        return create_df(
            spark, STAYS, [(user, "a", at(0), at(86_400 * day), day) for day in days]
        )

    log = table_of(STAYS)
    log.append(create_stays_df("first", 0, 1, 2, 3))
    log.replace(create_stays_df("second", 2), since=at(86_400 * 2).date())
    log.append(create_stays_df("third", 0, 3))
    assert collect_sorted_rows(
        log.read(since=at(86_400).date()), "user_id", "duration_minutes"
    ) == [
        ("first", 1),
        ("second", 2),
        ("third", 3),
    ]
    log.replace(create_stays_df("nobody"), since=at(86_400).date())
    assert collect_sorted_rows(log.read(), "user_id", "duration_minutes") == [
        ("first", 0),
        ("third", 0),
    ]


def test_task_retry_during_staging_does_not_duplicate_database_rows(spark):
    class TaskRetryTable(JdbcTable):
        copies = iter((2, 1))

        def _load(self, df, staging_table):
            for _ in range(next(self.copies)):
                super()._load(df, staging_table)

    log = TaskRetryTable(JdbcStore(spark, create_in_memory_database(spark)), STAYS)
    stay = ("u", "a", at(0), at(60), 1)
    log.create()
    log.append(create_df(spark, STAYS, [stay, stay]))
    assert collect_sorted_rows(log.read()) == [stay, stay]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table_of):
    table = table_of(OCCUPANCY)
    table.upsert(create_df(spark, OCCUPANCY, [("a", 1)]))
    failing_df = spark.range(8).select(
        F.col("id").cast("string").alias("area_id"),
        (1 / (F.col("id") - 7)).alias("current_visitors"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, WriteId("stream", 0))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(create_df(spark, OCCUPANCY, [("b", 2)]), WriteId("stream", 0))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_row_exceeding_database_string_limit_is_quarantined(spark):
    database = JdbcStore(spark, create_in_memory_database(spark))
    table = database.table(OCCUPANCY)
    table.create()
    table.upsert(
        create_df(spark, OCCUPANCY, [("x" * 700, 1), ("🎡" * 351, 2)]),
        WriteId("stream", 0),
    )
    assert collect_sorted_rows(table.read()) == [("x" * 700, 1)]
    ((table_name, row_json),) = collect_sorted_rows(
        database.table(REJECTED_ROWS).read()
    )
    assert (table_name, json.loads(row_json)) == (
        OCCUPANCY.name,
        {"area_id": "🎡" * 351, "current_visitors": 2},
    )


def test_upserts_preserve_other_partitions_and_files_from_earlier_runs(spark, store):
    store.table(TRAFFIC).upsert(
        create_df(spark, TRAFFIC, [("a", at(86_400 * day), 1, 1) for day in range(3)])
    )
    initial_files = list_parquet_files(store.path)

    table = store.table(TRAFFIC)
    for batch_id in range(40):
        table.upsert(
            create_df(spark, TRAFFIC, [("a", at(60 * (batch_id % 2)), batch_id, 0)]),
            WriteId("stream", batch_id),
        )
    table.upsert(create_df(spark, TRAFFIC, [("a", at(0), 0, 0)]), WriteId("stream", 0))
    assert collect_sorted_rows(table.read(), "in_count") == [(1,), (1,), (38,), (39,)]
    assert initial_files <= list_parquet_files(store.path)
    new_files = list_parquet_files(store.path) - initial_files
    assert {path.parent.name for path in new_files} == {"window_date=2025-09-20"}
    assert len(new_files) <= MAX_RETAINED_VERSIONS + 1


def test_key_lookup_prunes_buckets(spark, store):
    table = store.table(replace(OCCUPANCY, split_by="area_id", buckets=8))
    table.upsert(create_df(spark, OCCUPANCY, [(f"area-{i}", i) for i in range(100)]))
    matched_df = table.matching(
        create_df(spark, OCCUPANCY, [("area-7", None)]).select("area_id")
    )
    assert collect_sorted_rows(matched_df) == [("area-7", 7)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)


def test_output_file_count_is_independent_of_task_count(spark, store, tmp_path):
    events_df = create_df(
        spark, EVENTS, event_rows((3600 * hour, "a", "in", "u") for hour in range(60))
    ).repartition(16)
    store.table(EVENTS).append(events_df)
    Archive(spark, str(tmp_path / "archive"), EVENTS).add(events_df)
    assert (
        len(list_parquet_files(store.path))
        == len(list_parquet_files(tmp_path / "archive"))
        == 3
    )


def test_table_schema_and_keys_are_persisted_and_validated(store):
    create_result_tables(store)
    assert (
        tuple(store.open(layout.name).layout for layout in RESULT_TABLES)
        == RESULT_TABLES
    )
    traffic = store.open("area_traffic_per_minute")
    assert traffic.layout.keys == ("area_id", "window_end")
    assert traffic.read().columns == ["area_id", "window_end", "in_count", "out_count"]
    for mismatched_layout in (
        replace(TRAFFIC, keys=("window_end",)),
        replace(STAYS, columns={**STAYS.columns, "area_id": "int"}),
    ):
        with pytest.raises(ValueError, match="was created as"):
            store.table(mismatched_layout).read()


def test_logs_are_partitioned_by_date(spark, store):
    store.table(STAYS).append(
        create_df(
            spark,
            STAYS,
            [("u", "a", at(0), at(seconds), 1) for seconds in (60, 90_000)],
        )
    )
    assert {path.name for path in Path(store.path).rglob("exit_date=*")} == {
        "exit_date=2025-09-20",
        "exit_date=2025-09-21",
    }


def test_archive_appends_only_new_rows(spark, tmp_path):
    rows = event_rows(
        [(seconds, "a", None, None) for seconds in (0, 1, 2, 90_000, 200_000)]
    )
    archive = Archive(spark, str(tmp_path), EVENTS)
    assert collect_sorted_rows(archive.read()) == []
    for batch in (rows[:2], rows[1:4], [], rows):
        archive.add(create_df(spark, EVENTS, batch))
    assert collect_sorted_rows(archive.read(), *EVENTS.columns) == rows
    assert len(list(tmp_path.glob("event_date=*"))) == 3


def test_archive_ignores_uncommitted_files_from_crashed_write(spark, tmp_path):
    df = create_df(spark, EVENTS, event_rows([(0, "a", "in", "u")]))
    # Simulate completed task output left behind by a job that crashed before committing.
    EVENTS.by_folder(df).write.partitionBy("event_date").parquet(
        str(tmp_path / "_temporary/0/task_1")
    )
    archive = Archive(spark, str(tmp_path), EVENTS)
    archive.add(df)
    assert archive.read().count() == 1


def test_console_labels_updates_and_retractions(spark, store):
    output = io.StringIO()
    table = ConsoleStore(store, output).table(OCCUPANCY)
    for batch_id, visitors in [(0, 7), (0, 7), (1, 7), (2, 9), (3, None)]:
        df = create_df(spark, OCCUPANCY, [("gate", visitors)])
        table.upsert(
            df, WriteId("stream", batch_id), delete=F.isnull("current_visitors")
        )
    assert output.getvalue().splitlines() == [
        f'{change_type} area_realtime_stats {{"area_id":"gate","current_visitors":{visitors}}}'
        for change_type, visitors in [
            ("new", 7),
            ("withdrawn", 7),
            ("corrected", 9),
            ("withdrawn", 9),
        ]
    ]
    assert collect_sorted_rows(table.printed()) == []


def test_console_prints_all_rows_without_truncation(spark, store):
    log = ConsoleStore(store).table(STAYS)
    stays = sorted(
        [
            (f"user {i}", 'a\n"' + "湖" * 3000, at(0.001), at(60), None)
            for i in range(150)
        ]
        * 2
    )
    log.append(create_df(spark, STAYS, stays))
    log.replace(create_df(spark, STAYS, stays[1:]))
    assert collect_sorted_rows(log.printed()) == stays[1:]
