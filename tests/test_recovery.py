"""Each streaming job receives the edge-case scans in three batches, restarts for each, and crashes
after every write in the second batch. Its output must match the reference SQL over the full input.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from footfall.plans import (
    alerts_sql,
    journeys_sql,
    live_sql,
    occupancy_sql,
    traffic_sql,
)
from footfall.schemas import (
    ALERT_LOG,
    CURRENT_ALERTS,
    EVENTS,
    OCCUPANCY,
    PARK_TOTAL,
    ROUTES,
    STAYS,
    TRAFFIC,
    Layout,
)
from footfall.sinks.parquet import ParquetStore
from footfall.sources.tables import read_area_thresholds, read_parquet_stream
from footfall.streaming import counts, rules, strict, trending, windows
from footfall.streaming.job import StreamJob
from footfall.streaming.ordered import OrderedJob
from tests.crashes import CrashingStore, retry_until_success
from tests.odd_tables import generate_edge_case_events
from tests.support import create_arrow_table, assert_matches_sql


@dataclass(frozen=True)
class Scenario:
    build: Callable[[ParquetStore, Callable[[], DataFrame]], StreamJob]
    """Factory that builds the job from a store and a function that reads the thresholds."""
    output: Layout
    sql: str
    has_watermark: bool = False
    """Watermarked jobs are also tested in event-time order, where they must be correct without reading history."""


def make_ordered_scenario(rule_factory: Callable, output: Layout, sql: str) -> Scenario:
    return Scenario(
        lambda store, thresholds: OrderedJob(
            store, rule_factory(thresholds), store.table(output)
        ),
        output,
        sql,
    )


def make_table_output_scenario(
    job_class: type[StreamJob],
    output: Layout,
    sql: str,
    has_watermark: bool = False,
    **options,
) -> Scenario:
    return Scenario(
        lambda store, _: job_class(store, store.table(output), **options),
        output,
        sql,
        has_watermark,
    )


def headcounts(store: ParquetStore, thresholds: Callable[[], DataFrame]) -> StreamJob:
    occupancy = store.table(OCCUPANCY)
    total_view = counts.make_park_total_view(store.table(PARK_TOTAL), occupancy)
    return counts.HeadcountJob(store, counts.make_occupancy_view(occupancy), total_view)


def resumed(store: ParquetStore, thresholds: Callable[[], DataFrame]) -> StreamJob:
    return counts.HeadcountJob(
        store,
        counts.make_resumed_occupancy_view(
            store.table(OCCUPANCY), store.table(counts.RESUMED_COUNTS)
        ),
    )


SCENARIOS = {
    "occupancy": Scenario(headcounts, PARK_TOTAL, live_sql.PARK_OCCUPANCY),
    "resumed": Scenario(resumed, OCCUPANCY, occupancy_sql.AREA_OCCUPANCY),
    "current alerts": Scenario(
        lambda store, thresholds: counts.HeadcountJob(
            store, counts.make_alert_view(store.table(CURRENT_ALERTS), thresholds)
        ),
        CURRENT_ALERTS,
        f"SELECT * EXCLUDE (last_alert_time) FROM ({alerts_sql.AREA_CURRENT_ALERT})",
    ),
    "active visitors": Scenario(
        lambda store, _: counts.ActiveVisitorsJob(
            store, store.table(counts.PASSES_INSIDE), store.table(counts.ACTIVE_TOTAL)
        ),
        counts.ACTIVE_TOTAL,
        live_sql.PARK_ACTIVE_VISITORS,
    ),
    "traffic": make_table_output_scenario(
        windows.TrafficJob,
        TRAFFIC,
        traffic_sql.AREA_TRAFFIC_PER_MINUTE,
        has_watermark=True,
    ),
    "traffic without closing": make_table_output_scenario(
        windows.TrafficJob, TRAFFIC, traffic_sql.AREA_TRAFFIC_PER_MINUTE, lateness=None
    ),
    "net change": make_table_output_scenario(
        windows.NetChangeJob,
        windows.NET_CHANGES,
        traffic_sql.AREA_NET_FLOW_10S,
        has_watermark=True,
    ),
    "visits": make_table_output_scenario(
        windows.VisitJob,
        windows.VISITS,
        live_sql.VISIT_SESSIONS_STREAM,
        has_watermark=True,
    ),
    "surges": Scenario(
        lambda store, thresholds: windows.SurgeJob(
            store, store.table(windows.SURGES), thresholds
        ),
        windows.SURGES,
        live_sql.INFLOW_SURGE_STREAM,
        has_watermark=True,
    ),
    "stays": make_ordered_scenario(
        lambda _: rules.StayRule(), STAYS, journeys_sql.VISITOR_STAY_DURATION
    ),
    "routes": make_ordered_scenario(
        lambda _: rules.RouteRule(), ROUTES, journeys_sql.VISITOR_ROUTE_LOG
    ),
    "overstays": make_ordered_scenario(
        lambda _: rules.OverstayRule(), rules.OVERSTAYS, live_sql.OVERSTAY_ALERTS_STREAM
    ),
    "alert log": make_ordered_scenario(
        rules.AlertLogRule, ALERT_LOG, alerts_sql.ALERT_LOG
    ),
    "alert changelog": make_ordered_scenario(
        rules.AlertChangelogRule,
        rules.ALERT_CHANGELOG,
        live_sql.CURRENT_ALERT_CHANGELOG,
    ),
    "steady alerts": make_ordered_scenario(
        rules.SteadyAlertRule, rules.STEADY_ALERTS, live_sql.STEADY_ALERTS_STREAM
    ),
    "trending routes": Scenario(
        lambda store, _: OrderedJob(
            store, rules.RouteRule(), trending.RankedRouteLog(store)
        ),
        trending.RANKING,
        live_sql.TRENDING_ROUTES_STREAM,
    ),
    "strict traffic": make_table_output_scenario(
        strict.LateDropTrafficJob,
        strict.STRICT_TRAFFIC,
        live_sql.TRAFFIC_LATE_DROP_STREAM,
    ),
    "strict stays": make_table_output_scenario(
        strict.LateDropStayJob, strict.STRICT_STAYS, live_sql.STAYS_LATE_DROP_STREAM
    ),
}
CASES = [
    *((name, "arrived_at") for name in SCENARIOS),
    *(
        (name, "event_time")
        for name, scenario in SCENARIOS.items()
        if scenario.has_watermark
    ),
]


def make_input_batches(sort_column: str) -> list[list[tuple]]:
    """Split the sorted events mid-day into three batches. In arrival order, some scans are days late."""
    sort_index = list(EVENTS.columns).index(sort_column)
    events = sorted(
        generate_edge_case_events(), key=lambda row: (row[sort_index] or row[5], row[0])
    )
    first_split = len(events) * 5 // 14
    second_split = len(events) * 9 // 14
    return [
        events[:first_split],
        events[first_split:second_split],
        events[second_split:],
    ]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, odd_data, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected scenarios concurrently."""

    def run_scenario(work_dir: Path, name: str, order: str) -> pa.Table:
        scenario = SCENARIOS[name]
        session = spark.newSession()
        (landing_dir := work_dir / "landing").mkdir()

        def build_job(store_class: type[ParquetStore]) -> StreamJob:
            return scenario.build(
                store_class(session, str(work_dir / "store")),
                lambda: read_area_thresholds(session, str(odd_data)),
            )

        stream = read_parquet_stream(session, str(landing_dir), EVENTS)
        for batch_index, batch in enumerate(make_input_batches(order)):
            pq.write_table(
                create_arrow_table(EVENTS, batch),
                landing_dir / f"{batch_index}.parquet",
            )
            if batch_index == 1:
                assert (
                    retry_until_success(
                        lambda: build_job(CrashingStore).catch_up(stream)
                    )
                    > 0
                )
            else:
                build_job(ParquetStore).catch_up(stream)
        history = (
            session.read.parquet(str(landing_dir)) if order == "arrived_at" else None
        )
        build_job(ParquetStore).finish(stream, history)
        output = ParquetStore(session, str(work_dir / "store")).table(scenario.output)
        return output.read().drop("last_alert_time", "arrived_at").toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["order"]): pool.submit(
            run_scenario, tmp_path_factory.mktemp("job"), **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "order"), CASES)
def test_restarts_and_crashes_do_not_change_the_result(outcomes, odd_data, name, order):
    assert_matches_sql(outcomes[name, order].result(), odd_data, SCENARIOS[name].sql)
