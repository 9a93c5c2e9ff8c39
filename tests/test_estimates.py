"""Tests that compare approximate aggregations with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, time_literal
from footfall.operators import sketches
from footfall.plans import estimates
from footfall.plans import shared_sql as sql
from tests.support import OPENING_TIME, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "supplied"])
def data(request, odd_data, test_data) -> str:
    return str(odd_data if request.param == "odd" else test_data / "sf0.01")


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def load_entries(data_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(
            data_dir,
            f"WITH {sql.ARCHIVE_SCANS}, {sql.ENTRIES} SELECT area_id, event_date, user_id FROM entries",
        )
    )


def test_approx_unique_visitors_within_tolerance(spark, data):
    users = defaultdict(list)
    for area, day, user in load_entries(data):
        for group in (
            ("area_day", area, day),
            ("area", area, None),
            ("day", None, day),
            ("all", None, None),
        ):
            users[group].append(user)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_unique_visitors(spark, data))
    }
    assert actual.keys() == users.keys()
    for group, (entry_count, visitor_count) in actual.items():
        assert entry_count == len(users[group]) and is_within_tolerance(
            visitor_count, len(set(users[group]))
        )


def test_approx_rolling_visitors_within_tolerance(spark, data):
    users = defaultdict(set)
    for area, day, user in load_entries(data):
        users[area, day].add(user)
    actual = collect_sorted_rows(estimates.approx_rolling_visitors(spark, data))
    assert [row[:2] for row in actual] == sorted(users)
    for area, day, active_days, visitor_count in actual:
        daily_users = [
            users[key]
            for days_ago in range(7)
            if (key := (area, day - timedelta(days_ago))) in users
        ]
        assert active_days == len(daily_users) and is_within_tolerance(
            visitor_count, len(set().union(*daily_users))
        )


def test_high_cardinality_sketch_is_compact_accurate_and_ignores_duplicates(spark):
    def generate_entries(num_scans: int):
        return spark.range(num_scans).select(
            (time_literal(OPENING_TIME) + F.lit(DAY) * (F.col("id") % 2)).alias(
                "event_time"
            ),
            F.lit("a").alias("area_id"),
            F.lit("in").alias("action"),
            (F.col("id") % 300_000).cast("string").alias("user_id"),
        )

    without_duplicates, with_duplicates = (
        sketches.build_daily_visitor_sketches(df)
        for df in (generate_entries(300_000), generate_entries(700_000).repartition(5))
    )
    assert (
        max(
            len(sketch)
            for (sketch,) in collect_sorted_rows(without_duplicates, "sketch")
        )
        < 140_000
    )
    actual = collect_sorted_rows(
        sketches.estimate_visitors_cube(without_duplicates), "scope", "visitors"
    )
    assert actual == collect_sorted_rows(
        sketches.estimate_visitors_cube(with_duplicates), "scope", "visitors"
    )
    assert all(
        is_within_tolerance(visitor_count, 150_000 if "day" in scope else 300_000)
        for scope, visitor_count in actual
    )


def test_approx_stay_percentiles_within_rank_error(spark, data):
    durations = defaultdict(list)
    for area, entry_time, exit_time in collect_sorted_rows(
        run_sql(
            data,
            f"WITH {sql.ARCHIVE_SCANS}, {sql.STAYS} SELECT area_id, entry_time, exit_time FROM stays",
        )
    ):
        durations[area, entry_time.date()].append(
            (exit_time - entry_time).total_seconds()
        )
    actual = collect_sorted_rows(estimates.approx_stay_percentiles(spark, data))
    assert [row[:2] for row in actual] == sorted(durations)
    for area, day, stay_count, *percentiles in actual:
        sorted_durations = sorted(durations[area, day])
        assert stay_count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(1, math.floor((quantile - 0.005) * stay_count))
            max_rank = min(stay_count, math.ceil((quantile + 0.005) * stay_count))
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {
        user for user, scan_count in exact_counts.items() if scan_count >= 0.002 * total
    } <= {row[0] for row in actual}
    for user, scan_count, total_scans in actual:
        assert (
            exact_counts[user] >= 0.001 * total
            and abs(scan_count - exact_counts[user]) <= math.ceil(0.0005 * total)
            and total_scans == total
        )


def test_finds_heavy_hitter_passes(spark, data):
    exact_counts = dict(
        collect_sorted_rows(
            run_sql(
                data,
                "SELECT user_id, count(*) FROM visitor_events WHERE user_id IS NOT NULL GROUP BY 1",
            )
        )
    )
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_passes(spark, data)), exact_counts
    )


def test_finds_heavy_hitter_passes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user = (
        F.when(row_id % 3 == 0, "")
        .when(row_id % 499 == 1, "heavy")
        .when(row_id % 1009 == 2, "light")
    )
    events = spark.range(600_000).select(
        F.coalesce(
            user, F.when(row_id % 1009 < 3, "borderline"), row_id.cast("string")
        ).alias("user_id")
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitter_passes(events)),
        dict(collect_sorted_rows(events.groupBy("user_id").count())),
    )
