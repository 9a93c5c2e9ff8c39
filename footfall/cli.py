"""Command-line interface. Run `python -m footfall`, or pass the same arguments through spark-submit."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import plans
from footfall.config import DeploymentConfig
from footfall.jobs import control_room, logs, restatement, setup, summaries, traffic
from footfall.schemas import AREA_THRESHOLDS, PARK_THRESHOLDS, THRESHOLD_CHANGES, Layout
from footfall.session import build_session

OUTPUT_HELP = "new folder for the result; without it the first rows are printed"


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _read_file(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    reader = spark.read.schema(layout.ddl)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
    return reader.parquet(path)


def list_queries(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for topic in plans.TOPICS:
        print(f"\n{topic}")
        for name, query_fn in plans.get_topic_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    _write_or_show(
        plans.get_query_catalogue()[arguments.name](build_session(), arguments.data),
        arguments.output,
    )


def run_sql(arguments: argparse.Namespace) -> None:
    """Query the result tables, the event archive and the quarantine by name."""
    spark = build_session()
    DeploymentConfig(spark, arguments.settings).create_views()
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def set_up(arguments: argparse.Namespace) -> None:
    """Create the result tables, and load or edit the thresholds."""
    spark = build_session()
    result_store = DeploymentConfig(spark, arguments.settings).results
    setup.create_result_tables(result_store)
    if arguments.thresholds:
        setup.load_thresholds(
            result_store, _read_file(spark, arguments.thresholds, AREA_THRESHOLDS)
        )
    if arguments.plans:
        setup.load_plans(
            result_store, _read_file(spark, arguments.plans, PARK_THRESHOLDS)
        )
    if arguments.changes:
        setup.apply_threshold_changes(
            result_store, _read_file(spark, arguments.changes, THRESHOLD_CHANGES)
        )


def monitor(arguments: argparse.Namespace) -> None:
    """Keep the occupancy, alert, traffic, stay and route tables up to date from the topic."""
    deployment = DeploymentConfig(build_session(), arguments.settings)
    app = deployment.trial(sys.stdout) if arguments.print else deployment.app()
    if arguments.finish:
        app.finish()
    else:
        app.start(deployment.every)
        app.wait()


def refresh_dashboard(arguments: argparse.Namespace) -> None:
    """Rewrite the control room's panels from the result tables."""
    control_room.refresh(
        DeploymentConfig(build_session(), arguments.settings).results,
        timedelta(days=arguments.alert_days),
    )


def nightly(arguments: argparse.Namespace) -> None:
    """Bring the daily traffic, stay, route, report and sketch tables up to a date that is over."""
    deployment = DeploymentConfig(build_session(), arguments.settings)
    events = deployment.events()
    reports = deployment.reports
    traffic.load_traffic(
        events, reports.table(traffic.LOADED_TRAFFIC), arguments.through
    )
    logs.close_stays(events, reports, arguments.through)
    restatement.restate_logs(events, reports, arguments.through)
    events_in_range = events.filter(F.col("event_date") <= arguments.through)
    summaries.write_daily_report(
        events_in_range, reports.table(summaries.DAILY_REPORT), arguments.since
    )
    if arguments.since:
        events_in_range = events_in_range.filter(F.col("event_date") >= arguments.since)
    summaries.store_visitor_sketches(
        events_in_range, reports.table(summaries.VISITOR_SKETCHES)
    )


def backfill(arguments: argparse.Namespace) -> None:
    """Rebuild the stay and route logs from the event archive. Run it after `monitor --finish`."""
    deployment = DeploymentConfig(build_session(), arguments.settings)
    logs.backfill_stays(deployment.events(), deployment.results)
    logs.backfill_routes(deployment.events(), deployment.results)


def replay(arguments: argparse.Namespace) -> None:
    """Archive the quarantined messages whose time can be repaired. All jobs take them as late scans arriving now."""
    DeploymentConfig(build_session(), arguments.settings).ingest.replay(
        arriving_at=datetime.now(UTC).replace(tzinfo=None)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Visitor-flow monitoring and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, needs_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if needs_settings:
            subparser.add_argument("settings", help="the deployment's TOML file")
        return subparser

    add_command("list", list_queries, needs_settings=False)
    query_parser = add_command("query", run_query, needs_settings=False)
    query_parser.add_argument(
        "name", choices=plans.get_query_catalogue(), metavar="name", help="see `list`"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder with visitor_events.parquet and the other tables",
    )
    query_parser.add_argument("--output", help=OUTPUT_HELP)
    setup_parser = add_command("setup", set_up)
    setup_parser.add_argument("--thresholds", help="CSV or Parquet rows to load")
    setup_parser.add_argument(
        "--plans",
        help="CSV or Parquet limits for the whole park, one row per operating plan",
    )
    setup_parser.add_argument("--changes", help="CSV or Parquet edits to merge")
    monitor_parser = add_command("monitor", monitor)
    monitor_parser.add_argument(
        "--finish",
        action="store_true",
        help="process what is waiting, fold in late events and exit",
    )
    monitor_parser.add_argument(
        "--print",
        action="store_true",
        help="only print ten-second changes, headcounts and stays",
    )
    add_command("dashboard", refresh_dashboard).add_argument(
        "--alert-days",
        type=int,
        default=1,
        help="how many dates before the newest the alert panel covers",
    )
    nightly_parser = add_command("nightly", nightly)
    nightly_parser.add_argument(
        "--through",
        required=True,
        type=date.fromisoformat,
        help="the last date, as YYYY-MM-DD",
    )
    nightly_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="keep the reports and sketches of earlier dates",
    )
    add_command("backfill", backfill)
    add_command("replay", replay)
    sql_parser = add_command("sql", run_sql)
    sql_parser.add_argument("statement", help="a Spark SQL query")
    sql_parser.add_argument("--output", help=OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
