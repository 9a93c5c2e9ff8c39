"""Scheduled jobs are idempotent and can resume after a failure."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.clock import DAY
from footfall.jobs import (
    control_room,
    dashboard,
    logs,
    restatement,
    setup,
    summaries,
    traffic,
)
from footfall.operators.traffic import compute_area_traffic
from footfall.plans import maintenance
from footfall.plans import maintenance_sql as sql
from footfall.schemas import VALIDATED_THRESHOLDS, OCCUPANCY, ROUTES, STAYS
from footfall.session import ScratchSpace
from footfall.sinks.archive import Archive
from footfall.sinks.parquet import ParquetTable
from footfall.sources.tables import (
    read_area_thresholds,
    read_events,
    read_threshold_changes,
)
from tests.crashes import SimulatedCrash, CrashingStore, retry_until_success
from tests.support import (
    assert_matches_sql,
    at,
    with_read_counter,
    create_events_df,
    list_parquet_files,
    create_df,
    collect_sorted_rows,
    create_thresholds_df,
)


@pytest.fixture
def events(spark, odd_data):
    return read_events(spark, str(odd_data))


def test_rerunning_setup_preserves_results_and_thresholds(spark, store, odd_data):
    for run in range(2):
        setup.create_result_tables(store)
        setup.load_thresholds(store, read_area_thresholds(spark, str(odd_data)))
        store.table(OCCUPANCY).upsert(
            create_df(spark, OCCUPANCY, [(f"run-{run}", run)])
        )
    assert collect_sorted_rows(store.table(OCCUPANCY).read()) == [
        ("run-0", 0),
        ("run-1", 1),
    ]
    assert_matches_sql(
        store.table(VALIDATED_THRESHOLDS).read(), odd_data, sql.RESULT_STORE_SETUP
    )


def test_threshold_merge_handles_out_of_order_and_duplicate_changes(
    spark, store, odd_data
):
    setup.load_thresholds(store, read_area_thresholds(spark, str(odd_data)))
    changes = read_threshold_changes(spark, str(odd_data))
    is_newer = F.col("change_id").isin(2, 7)
    for batch_df in (
        changes.filter(is_newer),
        changes.filter(~is_newer),
        changes.filter(~is_newer),
    ):
        setup.apply_threshold_changes(store, batch_df)
    assert_matches_sql(
        setup.read_thresholds_with_edit_time(store),
        odd_data,
        sql.THRESHOLD_CHANGES_MERGE,
    )


def test_backfill_overwrites_existing_log(spark, store, events, odd_data):
    for scans in (
        create_events_df(
            spark,
            (-9e6, "a", "in", "u"),
            (-8e6, "a", "out", "u"),
            (-7e6, "b", "in", "u"),
        ),
        events,
    ):
        logs.backfill_stays(scans, store)
        logs.backfill_routes(scans, store)
    assert_matches_sql(store.table(STAYS).read(), odd_data, sql.STAY_DURATION_BACKFILL)
    assert_matches_sql(store.table(ROUTES).read(), odd_data, sql.ROUTE_LOG_BACKFILL)


def test_daily_stays_match_backfill_after_reruns_and_crash(
    store, events, odd_data, monkeypatch
):
    def crash(scans):
        raise SimulatedCrash

    for _ in range(2):
        logs.close_stays(events, store, through=date(2025, 9, 19))
    with monkeypatch.context() as last_write_patch, pytest.raises(SimulatedCrash):
        last_write_patch.setattr(logs, "left_overnight", crash)
        logs.close_stays(events, store, through=date(2025, 9, 20))
    for through in (date(2025, 9, 26), date(2025, 9, 21), date(2025, 12, 31)):
        logs.close_stays(events, store, through)
    assert_matches_sql(
        store.table(logs.STAY_BALANCES).read(), odd_data, sql.STAY_DAILY_INCREMENTS
    )
    assert_matches_sql(store.table(STAYS).read(), odd_data, sql.STAY_DURATION_BACKFILL)


def test_daily_stay_query_runs_once_per_date(spark, events, odd_data, monkeypatch):
    runs = []
    monkeypatch.setattr(
        logs, "close_stays", lambda events, store, through: runs.append((through,))
    )
    maintenance.stay_daily_increments(spark, str(odd_data))
    dates = events.dropna(subset=["event_time", "area_id", "user_id"]).selectExpr(
        "date(event_time)"
    )
    assert runs == collect_sorted_rows(dates.distinct())


def test_daily_stay_runs_share_one_late_scan_lookup(spark, tmp_path, monkeypatch):
    scans = [
        (86_400 * day, "a", action, "u") for day, action in enumerate(["in", "out"] * 2)
    ]
    create_events_df(spark, *scans).write.parquet(
        str(tmp_path / "visitor_events.parquet")
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Archive.read
    monkeypatch.setattr(
        Archive,
        "read",
        lambda archive: with_read_counter(original_read(archive), rows_read),
    )
    assert_matches_sql(
        maintenance.stay_daily_increments(spark, str(tmp_path)),
        tmp_path,
        sql.STAY_DAILY_INCREMENTS,
    )
    # Each scan is read at most three times: for its arrival time, to detect skewed passes, and for pairing.
    assert rows_read.value <= 3 * len(scans)


def test_daily_stays_handle_duplicates_and_nulls(spark, tmp_path):
    day = DAY.total_seconds()
    # Synthetic data: a duplicate entry, a date with only null arrival times, and scans with null fields.
    rows = [(1, at(0), "a", "in", "u", at(0))] * 2 + [
        (2, at(day), "a", "out", "u", None)
    ]
    rows += [
        (3, None, "a", "in", "u", at(day)),
        (4, at(2 * day), None, "in", "u", at(2 * day)),
    ]
    rows += [
        (5, at(2 * day), "a", "in", None, at(2 * day)),
        (6, at(3 * day), "a", None, "u", at(3 * day)),
    ]
    create_df(spark, schemas.EVENTS, rows).write.parquet(
        str(tmp_path / "visitor_events.parquet")
    )
    assert_matches_sql(
        maintenance.stay_daily_increments(spark, str(tmp_path)),
        tmp_path,
        sql.STAY_DAILY_INCREMENTS,
    )


def test_late_scans_trigger_reprocessing_of_closed_dates(store, events, odd_data):
    for run_date in (
        date(2025, 9, 19),
        date(2025, 9, 20),
        date(2025, 9, 21),
        date(2025, 12, 31),
    ):
        first_day_files = list_parquet_files(store.path, "**/exit_date=2025-03-09")
        logs.close_stays(
            events.filter(F.col("arrived_at").cast("date") <= run_date),
            store,
            through=run_date,
        )
    assert list_parquet_files(store.path, "**/exit_date=2025-03-09") == first_day_files
    assert_matches_sql(
        store.table(logs.STAY_BALANCES).read(), odd_data, sql.STAY_DAILY_INCREMENTS
    )
    assert_matches_sql(store.table(STAYS).read(), odd_data, sql.STAY_DURATION_BACKFILL)


def test_restatement_recovers_from_crashes_and_is_idempotent(
    spark, store, events, odd_data
):
    crashing_store = CrashingStore(spark, store.path)
    assert (
        retry_until_success(
            lambda: restatement.restate_logs(
                events, crashing_store, through=date(2025, 3, 10)
            )
        )
        > 0
    )
    for run_date in (
        date(2025, 9, 20),
        date(2025, 9, 20),
        date(2025, 9, 21),
        None,
        None,
    ):
        restatement.restate_logs(events, store, through=run_date)
    pair_history = restatement.get_pair_history(store)
    assert not pair_history.filter("withdrawn_on > added_on").isEmpty()
    assert_matches_sql(pair_history, odd_data, sql.LATE_SCAN_RESTATEMENT)
    for log_spec, backfill_sql in zip(
        restatement.LOGS, (sql.STAY_DURATION_BACKFILL, sql.ROUTE_LOG_BACKFILL)
    ):
        assert_matches_sql(
            log_spec.plain.conform(store.table(log_spec.log).read()),
            odd_data,
            backfill_sql,
        )


def test_late_scans_do_not_rewrite_unchanged_log_rows(spark, store):
    day = DAY.total_seconds()
    # (seconds, action, user, days late): "u" is on time; late scans complete a stay for "v" and invalidate one for "w".
    scans = [
        (0, "in", "u", 0),
        (9, "out", "u", 0),
        (0, "in", "v", 0),
        (9, "out", "v", 1),
    ]
    scans += [(0, "in", "w", 0), (9, "out", "w", 0), (5, "odd", "w", 2)]
    rows = [
        (n, at(time), "a", action, user, at(days_late * day))
        for n, (time, action, user, days_late) in enumerate(scans)
    ]
    restatement.restate_logs(create_df(spark, schemas.EVENTS, rows), store)
    log = restatement.STAY_LOG.log
    assert collect_sorted_rows(store.table(log).read(), "user_id") == [("u",), ("v",)]
    all_written_df = spark.read.parquet(
        *map(str, list_parquet_files(f"{store.path}/{log.name}"))
    )
    assert collect_sorted_rows(all_written_df, "user_id") == [("u",), ("v",), ("w",)]


def test_restatement_reads_only_affected_rows_of_target_log(spark, store, monkeypatch):
    day = DAY.total_seconds()
    # (seconds, area, action, user, days late): the stay and move of "u" are unchanged; the stay of "w" is invalidated.
    scans = [(0, "a", "in", "u", 0), (9, "a", "out", "u", 0), (20, "b", "in", "u", 0)]
    scans += [(0, "a", "in", "w", 0), (9, "a", "out", "w", 0), (5, "a", "odd", "w", 1)]
    rows = [
        (n, at(time), *fields, at(days_late * day))
        for n, (time, *fields, days_late) in enumerate(scans)
    ]
    original_scan = ParquetTable._scan
    original_keep = ScratchSpace.keep
    rows_read = []
    logs_per_file = set()

    def spy_scan(table, *args):
        scanned_df = original_scan(table, *args)
        if table.layout == restatement.STAY_LOG.log:
            rows_read.extend(collect_sorted_rows(scanned_df, "user_id"))
        return scanned_df

    def spy_keep(scratch, df, **options):
        materialized_df = original_keep(scratch, df, **options)
        if "log_name" in materialized_df.columns:
            log_counts = materialized_df.groupBy("_metadata.file_path").agg(
                F.count_distinct("log_name").alias("logs")
            )
            logs_per_file.update(collect_sorted_rows(log_counts, "logs"))
        return materialized_df

    monkeypatch.setattr(ParquetTable, "_scan", spy_scan)
    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    restatement.restate_logs(create_df(spark, schemas.EVENTS, rows), store)
    assert (rows_read, logs_per_file) == ([("w",)], {(1,)})


def test_later_loads_retract_earlier_rows_despite_nulls_and_duplicates(
    spark, store, tmp_path
):
    day = DAY.total_seconds()
    # Synthetic data: three loads that each invalidate a stay, then scans with null fields and a duplicate row.
    scans = [
        (time, "a", action, user, 0)
        for user in "uvw"
        for time, action in ((0, "in"), (9, "out"))
    ]
    scans += [(0, "a", "in", "x", 1), (9, "a", "out", "x", 1)]
    scans += [(5, "a", None, "v", 1), (5, "a", None, "w", 2), (5, "a", None, "x", 3)]
    scans += [(5, None, "in", "u", 2), (5, "a", "in", None, 2), (20, "b", "in", "u", 3)]
    rows = [
        (n, at(time), *fields, at(days_late * day))
        for n, (time, *fields, days_late) in enumerate(scans)
    ]
    events = create_df(spark, schemas.EVENTS, [*rows, rows[-1]])
    events.write.parquet(str(tmp_path / "visitor_events.parquet"))
    for through in (at(0).date(), None):
        restatement.restate_logs(events, store, through)
    assert_matches_sql(
        restatement.get_pair_history(store), tmp_path, sql.LATE_SCAN_RESTATEMENT
    )
    for log_spec in restatement.LOGS:
        assert collect_sorted_rows(store.table(log_spec.log).read(), "user_id") == [
            ("u",)
        ]


def test_restatement_handles_out_of_order_scans_of_shared_passes(
    spark, store, tmp_path, tiny_blocks
):
    rng, day = random.Random(5), DAY.total_seconds()
    choices = (
        ["a", "a", "b", "b", None],
        ["in", "in", "in", "out", "out", "out", None],
        "uuvw",
    )
    rows = [
        (
            n,
            at(rng.randrange(30) * day / 10),
            *map(rng.choice, choices),
            at(rng.randrange(4) * day),
        )
        for n in range(240)
    ]
    events = create_df(spark, schemas.EVENTS, rows)
    events.write.parquet(str(tmp_path / "visitor_events.parquet"))
    for through in (at(0).date(), None):
        restatement.restate_logs(events, store, through)
    assert_matches_sql(
        restatement.get_pair_history(store), tmp_path, sql.LATE_SCAN_RESTATEMENT
    )
    for log_spec, backfill_sql in zip(
        restatement.LOGS, (sql.STAY_DURATION_BACKFILL, sql.ROUTE_LOG_BACKFILL)
    ):
        assert_matches_sql(
            log_spec.plain.conform(store.table(log_spec.log).read()),
            tmp_path,
            backfill_sql,
        )


def test_traffic_load_recovers_from_crashes_and_is_idempotent(
    spark, store, events, odd_data
):
    crashing_table = CrashingStore(spark, store.path).table(traffic.LOADED_TRAFFIC)
    assert (
        retry_until_success(
            lambda: traffic.load_traffic(
                events, crashing_table, through=date(2025, 9, 13)
            )
        )
        > 1
    )
    table = store.table(traffic.LOADED_TRAFFIC)
    for _ in range(2):
        traffic.load_traffic(events, table)
    assert_matches_sql(table.read(), odd_data, sql.TRAFFIC_INCREMENTAL_LOADS)


def test_incremental_retention_matches_single_run(store, events, odd_data):
    history = store.table(traffic.TRAFFIC_HISTORY)
    is_early = F.col("event_time").cast("date") <= "2025-09-20"
    for scans in (events.filter(is_early), events.filter(~is_early)):
        traffic.store_minutes(compute_area_traffic(scans), history)
        traffic.apply_retention(history)
    traffic.apply_retention(history)
    assert_matches_sql(history.read(), odd_data, sql.TRAFFIC_RETENTION_ROLLUP)


def test_daily_report_overwrites_only_dates_in_input(spark, store):
    table = store.table(summaries.DAILY_REPORT)
    summaries.write_daily_report(
        create_events_df(
            spark,
            (0, "a", "in", "u"),
            (90_000, "a", "in", "u"),
            (90_000, "b", "in", "u"),
        ),
        table,
    )
    summaries.write_daily_report(
        create_events_df(spark, (90_000, "a", "in", "u"), (90_001, "a", "in", "v")),
        table,
    )
    assert collect_sorted_rows(table.read(), "event_date", "area_id", "entries") == [
        (date(2025, 9, 20), "a", 1),
        (date(2025, 9, 21), "a", 2),
    ]


def test_incremental_daily_report_fills_in_latest_dates(store, events, odd_data):
    table = store.table(summaries.DAILY_REPORT)
    summaries.write_daily_report(events, table)
    table.replace(table.read().filter("event_date < '2025-09-26'"))
    summaries.write_daily_report(events, table, since=date(2025, 9, 21))
    assert_matches_sql(table.read(), odd_data, sql.DAILY_AREA_REPORT)


def test_dashboard_refresh_overwrites_all_four_panels(spark, store):
    table = store.table(dashboard.DASHBOARD)
    thresholds = create_thresholds_df(spark, a=(0, 1, 4), old=(0, 0, 0))
    dashboard.refresh(create_events_df(spark, (0, "old", "in", "u")), thresholds, table)
    dashboard.refresh(
        create_events_df(
            spark, (0, "a", "in", "u"), (3540, "a", "in", "v"), (3600, "b", "in", "w")
        ),
        thresholds,
        table,
    )
    panels = dashboard.read_panels(table)
    now = at(3600)
    assert collect_sorted_rows(panels["park_total"]) == [(now, 3)]
    assert collect_sorted_rows(panels["gauges"]) == [
        (now, "a", 2, "yellow", 50.0),
        (now, "b", 1, "normal", None),
    ]
    assert collect_sorted_rows(panels["alerts"], "as_of", "area_id") == [(now, "a")]
    trend = collect_sorted_rows(
        panels["trend"], "area_id", "shown_time", "current_visitors"
    )
    assert [row[1] for row in trend] == [at(60 * minute) for minute in range(61)] * 2
    assert [row[2] for row in trend] == [1] * 59 + [2] * 2 + [0] * 60 + [1]


def test_control_room_reads_only_recent_partitions(spark, store):
    days = [at(86_400 * day) for day in range(5)]
    for table_spec, rows in (
        (schemas.BALANCES, [("a", 5, 5, days[-1])]),
        (schemas.NET_PER_MINUTE, [("a", time.replace(minute=1), 1) for time in days]),
        (
            schemas.ALERT_LOG,
            [(i, time, "a", i, "red", "text") for i, time in enumerate(days)],
        ),
    ):
        store.table(table_spec).replace(create_df(spark, table_spec, rows))
    # Corrupt the older partitions so that reading any of them fails.
    for path in list_parquet_files(store.path, "**/*_date=2025-09-2[0-2]"):
        path.write_bytes(b"spoilt")
    control_room.refresh(store, alert_span=DAY)
    panels = store.table(control_room.PANELS).read()
    assert collect_sorted_rows(
        panels.filter("panel = 'alert'"), "shown_time", "alert_message"
    ) == [(t, "text") for t in days[3:]]
    assert [
        row[1]
        for row in collect_sorted_rows(
            panels.filter("panel = 'trend'"), "shown_time", "visitors"
        )
    ] == [4] * 59 + [5]
