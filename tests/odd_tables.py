"""Synthetic input tables with edge cases and deliberate data quality issues.

Timestamps are coarse-grained, so ties, exact boundaries and exact gaps are common. The data is skewed:
one area and one pass each account for about a third of the scans.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from footfall import schemas
from tests.support import create_arrow_table

AREAS = ["square", "square", "square", "gate", "Café", "湖", "🎡", "maze", "tower"]
UNKNOWN_AREAS = [" gate", "CAFÉ", "", "x" * 300, None]
INVALID_ACTIONS = ["IN", "in ", "exit", "ping", "", None]
# The first timestamp falls in a daylight saving time gap in the test session's time zone.
DAY_STARTS = [
    datetime(2025, 3, 9, 2),
    *(
        datetime(2025, 9, day, hour)
        for day, hour in ((13, 4), (19, 22), (20, 4), (21, 4), (26, 23), (27, 4))
    ),
]
SCAN_INTERVALS = [0, 0, 1, 5, 55, 60, 60, 300, 900, 900, 3600, 7200, 10800]
ARRIVAL_DELAYS = [0] * 12 + [1, 5, 5, 60, 65, 4000, 200_000, -90]

AREA_THRESHOLDS = [
    ("square", 2, 4, 6),
    ("gate", None, 1, 2),
    ("Café", 1, 3, 2),
    ("湖", 0, 0, 0),
    ("🎡", 1, None, 2),
    ("maze", -2, -1, None),
    ("retired", 1, 2, 3),
    ("y" * 256, 1, 2, 3),
]
PARK_THRESHOLDS = [
    ("regular", 5, 10, 20),
    ("storm", 1, 3, 3),
    ("upside_down", 1, 12, 4),
    ("closed", None, -1, 8),
    ("draft", None, None, None),
]
THRESHOLD_CHANGES = [
    (5, "square", datetime(2025, 9, 20, 4, 30), False, 1, 2, 3),
    (5, "square", datetime(2025, 9, 20, 4, 30), False, 1, 2, 3),
    (2, "square", datetime(2025, 9, 21, 5), True, 1, 1, 1),
    (7, "gate", datetime(2025, 9, 20, 5), False, 0, 0, None),
    (6, "gate", datetime(2025, 9, 20, 5), True, None, None, None),
    (1, "tower", datetime(2025, 9, 13, 4), False, None, 1, 2),
    (3, "nowhere", datetime(2025, 9, 13, 4), True, None, None, None),
]


def _generate_journey(rng: random.Random, user: str, start: datetime) -> list[tuple]:
    scans = []
    event_time = start + timedelta(seconds=60 * rng.randrange(60))
    for _ in range(rng.randint(1, 5)):
        area = rng.choice(AREAS)
        for action in ("in", "out"):
            scans.append((event_time, area, action, user))
            event_time += timedelta(
                seconds=rng.choice(SCAN_INTERVALS[: rng.choice((9, 10, 13))]),
                milliseconds=rng.choice((0, 0, 0, 999)),
            )
    return scans


def _inject_scan_faults(rng: random.Random, scan: tuple) -> list[tuple]:
    """Randomly drop the scan, duplicate it, corrupt one field, or leave it unchanged."""
    event_time, area, action, user = scan
    outcomes = [
        [],
        [scan, scan],
        [(None, area, action, user)],
        [(event_time, rng.choice(UNKNOWN_AREAS), action, user)],
        [(event_time, area, rng.choice(INVALID_ACTIONS), user)],
        [(event_time, area, action, rng.choice(("", None)))],
        [scan],
    ]
    return rng.choices(
        outcomes, weights=(3 if action == "in" else 14, 4, 1, 2, 2, 2, 76)
    )[0]


def generate_edge_case_events(seed: int = 1, journeys_per_day: int = 18) -> list[tuple]:
    """Generate rows for the event table, in no particular order."""
    rng = random.Random(seed)
    scans = []
    for start in DAY_STARTS:
        for _ in range(journeys_per_day):
            journey = _generate_journey(
                rng,
                "shared" if rng.random() < 0.4 else f"user-{rng.randrange(40)}",
                start,
            )
            if rng.random() < 0.15:
                companion = f"user-{rng.randrange(40)}"
                journey += [(*scan[:3], companion) for scan in journey]
            scans += [
                (scan[0], received_scan)
                for scan in journey
                for received_scan in _inject_scan_faults(rng, scan)
            ]
    # Simulate clock skew: one reader temporarily runs five minutes ahead.
    skewed_times = (
        DAY_STARTS[3] - timedelta(minutes=minutes) for minutes in (1, 2, 3, 4, 5, 6)
    )
    scans += [
        (event_time - timedelta(minutes=5), (event_time, "kiosk", "in", None))
        for event_time in skewed_times
    ]
    event_ids = rng.sample(range(-100, 10 * len(scans)), len(scans))
    return [
        (event_id, *scan, sent_at + timedelta(seconds=rng.choice(ARRIVAL_DELAYS)))
        for event_id, (sent_at, scan) in zip(event_ids, scans)
    ]


def events_to_messages(events: list[tuple]) -> list[tuple]:
    """Convert events to topic messages, adding offset gaps, duplicates and malformed payloads."""
    messages = []
    events_by_arrival = sorted(events, key=lambda row: (row[5], row[0]))
    for index, (event_id, event_time, area, action, user, arrived_at) in enumerate(
        events_by_arrival
    ):
        fields = {
            "event_time": event_time and event_time.isoformat(timespec="milliseconds"),
            "area_id": area,
            "action": action,
            "user_id": user,
        }
        payload = json.dumps(fields, ensure_ascii=index % 2 == 0)
        if index % 97 == 0:
            payload = payload[:30] if index else None
        message = (
            event_id,
            index % 3,
            100 + index // 3 + 2 * (index // 150),
            arrived_at,
            payload,
        )
        messages += [message] * (2 if index % 41 == 0 else 1)
    return messages


def write_tables(data_dir: Path, events: list[tuple]) -> Path:
    """Write all input tables as Parquet: multiple files for events and messages, one for each small table."""
    first_minute = datetime(2025, 9, 20, 4, 31)
    tables = {
        "area_thresholds": (schemas.AREA_THRESHOLDS, AREA_THRESHOLDS),
        "park_thresholds": (schemas.PARK_THRESHOLDS, PARK_THRESHOLDS),
        "threshold_changes": (schemas.THRESHOLD_CHANGES, THRESHOLD_CHANGES),
        "prior_occupancy": (
            schemas.OCCUPANCY,
            [("square", -4), ("gate", None), ("retired", -3), ("closed", None)],
        ),
        "prior_traffic": (
            schemas.TRAFFIC,
            [
                ("square", first_minute + timedelta(minutes=step), 99, None)
                for step in range(30)
            ],
        ),
        "prior_alerts": (
            schemas.CURRENT_ALERTS,
            [(area, None, 7, "red", "old") for area in ("square", "tower", "retired")],
        ),
    }
    for name, (spec, rows) in tables.items():
        pq.write_table(create_arrow_table(spec, rows), data_dir / f"{name}.parquet")
    for spec, rows in (
        (schemas.EVENTS, events),
        (schemas.MESSAGES, events_to_messages(events)),
    ):
        (table_dir := data_dir / f"{spec.name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                create_arrow_table(spec, rows[part::2]),
                table_dir / f"part-{part}.parquet",
            )
    return data_dir
