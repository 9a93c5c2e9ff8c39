"""End-to-end CLI tests, covering a deployment from setup to nightly reports."""

import re
from pathlib import Path

import pytest

from footfall import cli, plans
from footfall.jobs import control_room, logs, restatement, summaries, traffic
from footfall.plans import monitoring_sql, occupancy_sql
from footfall.schemas import ALERT_LOG, ROUTES, STAYS
from footfall.sinks.parquet import ParquetStore
from footfall.streaming.app import build_area_summary
from tests.odd_tables import AREA_THRESHOLDS, PARK_THRESHOLDS
from tests.support import assert_matches_sql

ROOT = Path(__file__).parent.parent


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in plans.get_query_catalogue())


def test_query_command_writes_result(spark, odd_data, tmp_path):
    cli.main(
        [
            "query",
            "area_gauge",
            "--data",
            str(odd_data),
            "--output",
            str(tmp_path / "gauges"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gauges")), odd_data, occupancy_sql.AREA_GAUGE
    )


@pytest.fixture
def settings(odd_data, tmp_path: Path) -> Path:
    (path := tmp_path / "park.toml").write_text(f"""
        workspace = "{tmp_path}/work"
        reports = "{tmp_path}/reports"
        source.landed = "{odd_data}/visitor_messages.parquet"
        source.files_per_batch = 1
        monitor.log_alerts = true
        results.path = "{tmp_path}/results"
        """)
    return path


def write_thresholds_file(path: Path, key_column: str, rows: list[tuple]) -> str:
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    path.write_text(
        "\n".join(
            (
                f"{key_column},comfort_threshold,warning_threshold,alert_threshold",
                *lines,
            )
        ),
        encoding="utf-8",
    )
    return str(path)


def test_monitor_dry_run_prints_without_persisting(settings, capsys):
    cli.main(["monitor", str(settings), "--print", "--finish"])
    output_names = {
        line.split()[1] for line in capsys.readouterr().out.split("\n") if line
    }
    assert output_names == {
        "area_net_change",
        "area_realtime_stats",
        "visitor_stay_duration",
    }
    assert not (settings.parent / "results").exists()
    assert not any(path.is_file() for path in (settings.parent / "work").rglob("*"))


def test_deployment_end_to_end(spark, odd_data, settings, tmp_path: Path):
    area_thresholds_path = write_thresholds_file(
        tmp_path / "limits.csv", "area_id", AREA_THRESHOLDS
    )
    park_thresholds_path = write_thresholds_file(
        tmp_path / "plans.csv", "plan_id", PARK_THRESHOLDS
    )
    results, reports = (
        ParquetStore(spark, str(tmp_path / name)) for name in ("results", "reports")
    )

    cli.main(
        [
            "setup",
            str(settings),
            "--thresholds",
            area_thresholds_path,
            "--plans",
            park_thresholds_path,
        ]
    )
    cli.main(["monitor", str(settings), "--finish"])
    assert_matches_sql(
        build_area_summary(results), odd_data, monitoring_sql.MONITORING_APP
    )
    alert_log = (
        results.table(ALERT_LOG).read().withColumnRenamed("event_id", "message_id")
    )
    assert_matches_sql(alert_log, odd_data, monitoring_sql.ALERT_LOG_JOB)

    cli.main(
        [
            "sql",
            str(settings),
            "SELECT * FROM visitor_route_log",
            "--output",
            str(tmp_path / "routes"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "routes")),
        odd_data,
        monitoring_sql.ROUTE_LOG_JOB,
    )

    cli.main(["backfill", str(settings)])
    cli.main(["dashboard", str(settings), "--alert-days", "365"])
    cli.main(
        ["nightly", str(settings), "--through", "2025-09-30", "--since", "2025-09-20"]
    )
    for store in (results, reports):
        assert_matches_sql(
            store.table(STAYS).read(), odd_data, monitoring_sql.STAY_DURATION_JOB
        )
    nightly_routes = ROUTES.conform(reports.table(restatement.ROUTE_LOG.log).read())
    assert_matches_sql(nightly_routes, odd_data, monitoring_sql.ROUTE_LOG_JOB)
    panels = results.table(control_room.PANELS).read().drop("percent", "alert_message")
    assert_matches_sql(panels, odd_data, monitoring_sql.CONTROL_ROOM_APP)
    for spec in (
        traffic.LOADED_TRAFFIC,
        logs.STAY_BALANCES,
        summaries.DAILY_REPORT,
        summaries.VISITOR_SKETCHES,
    ):
        assert not reports.table(spec).read().isEmpty()
