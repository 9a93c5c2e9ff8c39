"""Tests for the core metric definitions, using handwritten scans and manually computed expected results."""

from datetime import timedelta

from footfall.functions.clock import time_literal
from footfall.operators import (
    alerts,
    crowding,
    headcount,
    lateness,
    quality,
    routes,
    stays,
    traffic,
    visitors,
)
from footfall.schemas import MESSAGES
from tests.support import (
    at,
    create_events_df,
    create_df,
    collect_sorted_rows,
    create_thresholds_df,
)


def make_entry_scans(area: str, count: int) -> list[tuple]:
    return [(second, area, "in", None) for second in range(count)]


def test_headcount_is_clamped_to_zero_but_balance_is_not(spark):
    events = create_events_df(
        spark, (0, "a", "out", "u"), (1, "a", "out", "u"), (2, "a", "in", "u")
    )
    assert collect_sorted_rows(headcount.area_balances(events), "balance") == [(-1,)]
    assert collect_sorted_rows(headcount.area_headcounts(events)) == [("a", 0)]


def test_invalid_actions_decrement_balance_but_do_not_count_as_traffic(spark):
    events = create_events_df(
        spark,
        (0, "a", "in", "u"),
        (1, "a", None, "u"),
        (2, "a", "IN", "u"),
        (60, "a", "ping", "u"),
    )
    assert collect_sorted_rows(headcount.area_balances(events), "balance") == [(-2,)]
    assert collect_sorted_rows(traffic.compute_area_traffic(events)) == [
        ("a", at(60), 1, 0),
        ("a", at(120), 0, 0),
    ]


def test_minute_window_includes_start_and_excludes_end(spark):
    events = create_events_df(
        spark,
        (59.999, "a", "in", "u"),
        (60, "a", "out", "u"),
        (None, "a", "in", "u"),
        (1, None, "in", "u"),
    )
    assert collect_sorted_rows(traffic.compute_area_traffic(events)) == [
        ("a", at(60), 1, 0),
        ("a", at(120), 0, 1),
    ]


def test_area_headcounts_are_clamped_before_summing(spark):
    events = create_events_df(
        spark, *make_entry_scans("a", 5), *[(0, "b", "out", None)] * 3
    )
    assert collect_sorted_rows(
        headcount.park_headcount(headcount.area_headcounts(events))
    ) == [(5,)]


def test_alert_requires_count_strictly_above_threshold(spark):
    events = create_events_df(
        spark,
        *make_entry_scans("calm", 2),
        *make_entry_scans("busy", 3),
        *make_entry_scans("full", 4),
        *make_entry_scans("unknown", 9),
    )
    thresholds = create_thresholds_df(
        spark, calm=(1, 2, 3), busy=(1, 2, 3), full=(1, 2, 3)
    )
    states = alerts.alert_states(
        headcount.area_headcounts(events), thresholds, time_literal(at(0))
    )
    assert collect_sorted_rows(states, "area_id", "alert_level", "alert_message") == [
        (
            "busy",
            "黄色拥堵",
            "【黄色拥堵】区域: busy, 当前人数: 3, 已超过阈值: 2人, 请相关人员注意！",
        ),
        ("calm", None, None),
        (
            "full",
            "红色警戒",
            "【红色警戒】区域: full, 当前人数: 4, 已超过阈值: 3人, 请相关人员注意！",
        ),
        ("unknown", None, None),
    ]


def test_stays_require_consecutive_scans_in_same_area(spark):
    events = create_events_df(
        spark,
        *[
            (0, "a", "in", "twice"),
            (10, "a", "in", "twice"),
            (69.999, "a", "out", "twice"),
        ],
        *[
            (0, "a", "in", "broken"),
            (5, "a", "ping", "broken"),
            (9, "a", "out", "broken"),
        ],
        *[
            (0, "a", "in", "detour"),
            (5, "b", "in", "detour"),
            (60, "a", "out", "detour"),
        ],
        *[(0, "a", "in", None), (9, "a", "out", None)],
    )
    assert collect_sorted_rows(
        stays.find_stays(events), "user_id", "entry_time", "duration_minutes"
    ) == [
        ("detour", at(0), 1),
        ("twice", at(10), 0),
    ]
    assert collect_sorted_rows(
        stays.find_unpaired_scans(events), "user_id", "fault"
    ) == [
        ("broken", "interrupted"),
        ("broken", "interrupted"),
        ("detour", "still_open"),
        ("twice", "double_entry"),
    ]


def test_moves_require_consecutive_scans_in_different_areas(spark):
    events = create_events_df(
        spark,
        *[(0, "a", "out", "instant"), (0, "b", "in", "instant")],
        *[(0, "b", "in", "reversed"), (0, "a", "out", "reversed")],
        *[(0, "a", "out", "back"), (9, "a", "in", "back")],
        *[
            (0, "a", "out", "broken"),
            (5, None, "in", "broken"),
            (9, "b", "in", "broken"),
        ],
        *[(0, "b", "out", "slow"), (200_000, "a", "in", "slow")],
    )
    assert collect_sorted_rows(
        routes.find_moves(events),
        "user_id",
        "from_area",
        "to_area",
        "travel_time_minutes",
    ) == [
        ("instant", "a", "b", 0),
        ("slow", "b", "a", 3333),
    ]


def test_adjacent_stays_do_not_overlap(spark):
    events = create_events_df(
        spark,
        *[
            (0, "a", "in", "touch"),
            (9, "b", "in", "touch"),
            (9, "a", "out", "touch"),
            (20, "b", "out", "touch"),
        ],
        *[
            (0, "a", "in", "both"),
            (8, "b", "in", "both"),
            (9, "a", "out", "both"),
            (20, "b", "out", "both"),
        ],
    )
    assert collect_sorted_rows(stays.find_shared_passes(events)) == [
        ("both", 2, 2, at(8))
    ]


def test_alert_lifecycle(spark):
    events = create_events_df(
        spark,
        *[
            (0, "a", "in", "u"),
            (10, "a", "in", "v"),
            (20, "a", "in", "w"),
            (50, "a", "out", "w"),
            (90, "a", "out", "v"),
        ],
        *[(100, "a", "in", "v"), (130, "b", "in", "x")],
    )
    thresholds = create_thresholds_df(spark, a=(0, 1, 2))
    assert collect_sorted_rows(alerts.episodes(events, thresholds)) == [
        ("a", 1, at(10), at(90), 3, at(20)),
        ("a", 2, at(100), None, 2, None),
    ]
    assert collect_sorted_rows(alerts.seconds_per_level(events, thresholds)) == [
        ("a", at(0).date(), 80.0, 30.0)
    ]
    assert collect_sorted_rows(crowding.red_exposure(events, thresholds)) == [
        ("v", 1, 30.0),
        ("w", 1, 30.0),
    ]


def test_lateness_is_measured_against_all_earlier_arrivals(spark):
    events = create_events_df(
        spark,
        (65, "a", "in", "u"),
        (60.001, "b", "in", "u"),
        (60, "b", "in", "u"),
        (59, None, "in", "u"),
    )
    assert collect_sorted_rows(
        lateness.late_events(events), "event_id", "seconds_behind", "minute_closed"
    ) == [
        (3, 0.0, False),
        (4, 1.0, True),
    ]


def test_outage_scan_count_excludes_boundaries(spark):
    events = create_events_df(
        spark,
        (0, "a", "in", "u"),
        (3600, "a", "out", "u"),
        *[(second, "b", "in", "u") for second in (0, 1, 1, 3599, 3600)],
    )
    assert collect_sorted_rows(quality.find_area_outages(events)) == [
        ("a", at(0), at(3600), 60, 3)
    ]


def test_detects_gaps_within_and_across_64_offset_blocks(spark):
    offsets_by_partition = {
        0: [-65, -1, 0, 0, 62, 63, 64, 127, 2**62],
        1: [63],
        2: range(200),
    }
    rows = [
        (0, partition, offset, at(0), None)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    assert collect_sorted_rows(
        quality.offset_coverage(create_df(spark, MESSAGES, rows))
    ) == [
        (0, -65, 2**62, 8, 1, 4, 2**62 + 58, 2**62 - 128),
        (1, 63, 63, 1, 0, 0, 0, 0),
        (2, 0, 199, 200, 0, 0, 0, 0),
    ]


def test_visitors_inside_uses_latest_entry_or_exit_as_of_timestamp(spark):
    events = create_events_df(
        spark,
        (0, "a", "in", "u"),
        (60, "a", "ping", "u"),
        (999, "a", "out", "u"),
        (0, "a", "in", "v"),
        (120, "a", "out", "v"),
    )
    assert collect_sorted_rows(visitors.get_visitors_inside(events, at(120))) == [
        ("u", "a", at(0), 2, True)
    ]
    assert (
        collect_sorted_rows(
            visitors.get_visitors_inside(events, at(0) - timedelta(seconds=1))
        )
        == []
    )
