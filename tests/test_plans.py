"""Check the physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from footfall import plans
from footfall.functions.scans import filter_date_range
from footfall.operators.quality import daily_violations
from footfall.schemas import EVENTS
from footfall.sinks.archive import Archive
from footfall.sources.tables import read_events
from tests.support import (
    at,
    create_events_df,
    setup_small_files_session,
    collect_sorted_rows,
)

QUERIES = plans.get_query_catalogue()
BATCH_TOPICS = ("occupancy", "alerts", "traffic", "journeys", "quality")


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, str(odd_data)).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan, re.MULTILINE))


def test_headcounts_prune_columns_and_aggregate_before_shuffle(plan_of):
    plan = plan_of("area_saturation")
    assert (
        "ReadSchema: struct<event_time:timestamp_ntz,area_id:string,action:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(area_id)]" in plan
    assert "partial_sum" in plan
    assert operators(plan, "Exchange") == 1


def test_roster_time_filter_is_pushed_down(plan_of):
    assert "LessThanOrEqual(event_time," in plan_of("visitors_inside_roster")


@pytest.mark.parametrize(
    "name",
    ["visitor_stay_duration", "visitor_route_log", "alert_log", "unpaired_scans"],
)
def test_ordered_queries_shuffle_once(plan_of, name):
    assert operators(plan_of(name), "Exchange") == 1


@pytest.mark.parametrize("name", ["alert_episodes", "top_route_sequences"])
def test_second_window_reuses_sort_order(plan_of, name):
    plan = plan_of(name)
    assert (operators(plan, "Window"), operators(plan, "Sort")) == (2, 1)


def test_date_filter_prunes_archive_partitions(spark, tmp_path, capsys):
    archive = Archive(spark, str(tmp_path), EVENTS)
    archive.add(create_events_df(spark, (0, "a", "in", "u"), (90_000, "a", "in", "u")))
    filter_date_range(archive.read(), at(90_000).date()).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-09-21", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name", ["traffic_anomalies", "weekly_traffic_profile", "area_current_alert"]
)
def test_reused_aggregate_is_materialized(plan_of, name):
    assert "visitor_events" not in plan_of(name)


def test_duplicate_detection_runs_in_multiple_small_tasks(spark, tmp_path):
    events = read_events(setup_small_files_session(spark, tmp_path), str(tmp_path))
    # Give each partition a distinct date so that the daily report counts rows per task.
    task_date = F.date_add(F.lit(at(0).date()), F.spark_partition_id()).cast(
        "timestamp_ntz"
    )
    row_counts, resends = zip(
        *collect_sorted_rows(
            daily_violations(events.withColumn("arrived_at", task_date)),
            "total_rows",
            "resends",
        )
    )
    assert sum(row_counts) == 12 and max(row_counts) <= 4 and not any(resends)


def test_threshold_changes_join_has_no_non_equi_condition(plan_of):
    assert re.findall(
        "Join condition: (.*)", plan_of("alert_log_changing_thresholds")
    ) == ["None"]


def test_plan_stays_small_with_many_block_boundaries(plan_of, tiny_blocks):
    assert len(plan_of("late_event_audit")) < 50_000


@pytest.mark.parametrize("topic", BATCH_TOPICS)
def test_plans_avoid_cross_joins_and_row_at_a_time_udfs(plan_of, topic):
    for name in plans.get_topic_queries(topic):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
        ), name
