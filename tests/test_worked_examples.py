"""Tests for queries on small inputs with hand-computed results. Event times start on a Saturday at 10:00."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall import plans, schemas
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    event_rows,
    collect_sorted_rows,
)

HOUR, DAY = 3600, 86_400
SATURDAY = date(2025, 9, 20)
SUNDAY = date(2025, 9, 21)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the event table and the three threshold tables, then runs a named query."""

    def run_query(
        name: str,
        events: list[tuple],
        area_thresholds=(),
        park_thresholds=(),
        threshold_changes=(),
    ) -> list[tuple]:
        layouts = (
            schemas.EVENTS,
            schemas.AREA_THRESHOLDS,
            schemas.PARK_THRESHOLDS,
            schemas.THRESHOLD_CHANGES,
        )
        for layout, rows in zip(
            layouts, (events, area_thresholds, park_thresholds, threshold_changes)
        ):
            pq.write_table(
                create_arrow_table(layout, rows), tmp_path / f"{layout.name}.parquet"
            )
        return collect_sorted_rows(
            plans.get_query_catalogue()[name](spark, str(tmp_path))
        )

    return run_query


def make_route_entries(day: int = 0, **routes: str) -> list[tuple]:
    """Build entry scans one minute apart for each user's route, where each character is an area ID."""
    return [
        (day * DAY + 60 * step, area, "in", user)
        for user, route in routes.items()
        for step, area in enumerate(route)
    ]


def make_events_with_arrival_times(*scans: tuple) -> list[tuple]:
    """Build event rows from (event seconds, area, action, user, arrival seconds) tuples."""
    return [
        (*row[:-1], at(scan[-1]))
        for row, scan in zip(event_rows(scan[:-1] for scan in scans), scans)
    ]


def test_reader_timing_faults(answer):
    clock_ahead = [(second, "fast", "in", "u", second - 90) for second in range(20)] + [
        (30, "fast", "in", "u", 30)
    ]
    offline = [
        (900 + second, "dark", "in", "u", 900 + second + HOUR) for second in range(20)
    ]
    half_late = [
        (second, "half", "in", "u", second + HOUR * (second % 2))
        for second in range(40)
    ]
    assert answer(
        "reader_timing_faults",
        make_events_with_arrival_times(
            *clock_ahead, *offline, *half_late, (0, "once", "in", "u", HOUR)
        ),
    ) == [
        ("dark", at(900), "offline", 20, 3600.0, 20),
        ("fast", at(0), "clock_ahead", 20, -90.0, 21),
    ]


def test_unknown_area_ids(answer):
    scans = [
        (0, "Lake"),
        (5, " lake "),
        (9, " lake "),
        (None, ""),
        (1, "Café"),
        (2, None),
    ]
    known_areas = [(area, 1, 2, 3) for area in ("Lake", "LAKE", "café")]
    assert answer(
        "unknown_area_ids",
        event_rows((*scan, "in", "u") for scan in scans),
        known_areas,
    ) == [
        ("", 1, None, None, None),
        (" lake ", 2, at(5), at(9), "LAKE"),
        ("Café", 1, at(1), at(1), "café"),
    ]


def test_congestion_inflow_sources(answer):
    # The fourth entry (second 1000) triggers the alert. The first precedes the lookback window; the last follows the alert.
    transitions = [("a", 99), ("a", 100), ("b", 500), ("b", 1000), ("c", 1001)]
    scans = [
        scan
        for user, (origin, second) in enumerate(transitions)
        for scan in ((0, origin, "out", str(user)), (second, "hub", "in", str(user)))
    ]
    actual = answer("congestion_inflow_sources", event_rows(scans), [("hub", 1, 3, 9)])
    assert_same_rows(actual, [("hub", "a", 1, 1 / 3), ("hub", "b", 2, 2 / 3)])


def test_stay_by_crowding_level(answer):
    entries = [
        (second, "a", "in", user) for second, user in enumerate(["u", None, "v", "w"])
    ]
    exits = [(119, "a", "out", "u"), (122, "a", "out", "v"), (303, "a", "out", "w")]
    actual = answer(
        "stay_by_crowding_level", event_rows(entries + exits), [("a", 0, 1, 2)]
    )
    assert actual == [("a", "normal", 1, 1.0), ("a", "red", 2, 3.5)]


def test_park_alert_log(answer):
    # Park totals: 0, 1, 1, 2, 3, 2. The first entry into area b only offsets its earlier exit.
    steps = [
        ("b", "out"),
        ("a", "in"),
        ("b", "in"),
        ("b", "in"),
        ("a", "in"),
        ("a", "ping"),
    ]
    events = event_rows(
        (second, area, action, "u") for second, (area, action) in enumerate(steps)
    )
    assert answer(
        "park_alert_log",
        events,
        park_thresholds=[("storm", 0, 1, 2), ("open", None, None, None)],
    ) == [
        ("storm", 4, at(3), 2, "yellow"),
        ("storm", 5, at(4), 3, "red"),
        ("storm", 6, at(5), 2, "yellow"),
    ]


def test_alert_log_changing_thresholds(answer):
    changes = [
        (2, "a", at(20), False, 0, 0, 2),
        (1, "a", at(20), False, 9, 9, 9),
        (3, "a", at(35), True, 0, 0, 0),
    ]
    events = event_rows((second, "a", "in", "u") for second in (0, 10, 20, 30, 40))
    assert answer(
        "alert_log_changing_thresholds",
        events,
        [("a", 0, 1, 9)],
        threshold_changes=changes * 2,
    ) == [
        (2, at(10), "a", 2, "yellow", 1, 9),
        (3, at(20), "a", 3, "red", 0, 2),
        (5, at(40), "a", 5, "normal", 99999, 999999),
    ]


def test_traffic_anomalies(answer):
    entries = [
        (day * DAY, "a", "in", "u")
        for day, count in enumerate([6, 7, 6, 11, 0])
        for _ in range(count)
    ]
    assert answer(
        "traffic_anomalies", event_rows([*entries, (4 * DAY, "b", "out", "u")])
    ) == [
        ("a", at(3 * DAY), 11, 6.0, 5.0),
        ("a", at(4 * DAY), 0, 6.0, -6.0),
    ]


def test_weekly_traffic_profile(answer):
    entries = [(second, "a", "in", "u") for second in (0, 1, 7 * DAY, DAY + HOUR)]
    actual = answer(
        "weekly_traffic_profile", event_rows([*entries, (14 * DAY, "b", "out", "u")])
    )
    assert actual == [("a", 6, 10, 3, 1.0, 2), ("a", 7, 11, 1, 1.0, 1)]


def test_park_admissions(answer):
    departed_scans = [
        (0, "gate", "in", "u"),
        (9, "gate", "out", "u"),
        (10, "lake", "in", "u"),
        (HOUR, "lake", "out", "u"),
    ]
    on_site_scans = [
        (HOUR, "gate", "in", "v"),
        (HOUR + 1, "gate", "out", "v"),
        (HOUR + 2, "lake", "in", "v"),
    ]
    assert answer(
        "park_admissions",
        event_rows([*departed_scans, (2 * HOUR, "gate", "ping", "u"), *on_site_scans]),
    ) == [
        ("gate", at(0), 1, 0, 1),
        ("gate", at(HOUR), 1, 0, 2),
        ("lake", at(HOUR), 0, 1, 0),
    ]


def test_return_visit_cohorts(answer):
    events = event_rows(
        make_route_entries(0, u="ab", v="a")
        + make_route_entries(1, w="a")
        + make_route_entries(2, u="aa", w="b")
    )
    actual = answer("return_visit_cohorts", events)
    assert actual == [
        (SATURDAY, 0, 2, 1.0),
        (SATURDAY, 2, 1, 0.5),
        (SUNDAY, 0, 1, 1.0),
        (SUNDAY, 1, 1, 1.0),
    ]


def test_route_transition_matrix(answer):
    transitions = [
        ("u", 0, 1.5, "b"),
        ("u", 100, 104, "b"),
        ("v", 0, 7, "c"),
        ("w", 0, 5, "a"),
    ]
    scans = [
        scan
        for user, exit_time, entry_time, to_area in transitions
        for scan in ((exit_time, "a", "out", user), (entry_time, to_area, "in", user))
    ]
    actual = answer("route_transition_matrix", event_rows(scans))
    assert_same_rows(
        actual, [("a", "b", 2, 1, 2 / 3, 2.75), ("a", "c", 1, 1, 1 / 3, 7.0)]
    )


def test_top_route_sequences(answer):
    events = event_rows(
        make_route_entries(0, u="ababa", v="aabba", w="ab")
        + make_route_entries(1, w="c")
    )
    assert answer("top_route_sequences", events) == [
        ("a", "b", "a", 3, 2),
        ("b", "a", "b", 1, 1),
    ]


def test_threshold_recommendation(answer):
    events = event_rows(
        [*((60 * minute, "a", "in", "u") for minute in range(10)), (0, "b", "out", "u")]
    )
    actual = answer("threshold_recommendation", events, [("a", 1, 7, 9)])
    assert_same_rows(actual, [("a", 10, 8, 9, 10, 0.3), ("b", 1, 0, 0, 0, None)])


def test_watermark_delay_tuning(answer):
    events = event_rows(
        (second, area, "in", "u")
        for second, area in [(65, "a"), (0, "a"), (120, "a"), (59, "b")]
    )
    assert answer("watermark_delay_tuning", events) == [
        *((delay, 2, 0.5, 2) for delay in (0, 1, 5)),
        *((delay, 1, 0.25, 1) for delay in (30, 60)),
        *((delay, 0, 0.0, 0) for delay in (300, 3600)),
    ]


def test_event_quality_report(answer):
    events = make_events_with_arrival_times(
        (0, "a", "in", None, 1),
        (None, None, "IN", "", 2),
        (9, "湖" * 256, "out", "x" * 255, 3),
        (0, "a", "in", None, DAY),
    )
    actual = answer("event_quality_report", events)
    assert actual == [
        (SATURDAY, 3, 1, 1, 1, 1, 1, 1, 1, 0),
        (SUNDAY, 1, 0, 0, 1, 0, 0, 0, 0, 1),
    ]


def test_visitor_path(answer):
    scans = [
        (DAY, "c", "in", "u"),
        (0, "b", "in", "u"),
        (0, "a", "in", "u"),
        (1, "a", "in", "u"),
        (2, "d", "out", "u"),
    ]
    assert answer("visitor_path", event_rows([*scans, (0, "a", "out", "v")])) == [
        ("u", ["b", "a", "a", "c"])
    ]
