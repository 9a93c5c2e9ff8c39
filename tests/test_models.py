"""Evaluate models on held-out days against simple baselines."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from footfall.functions.clock import time_literal
from footfall.models import behaviour, repair
from footfall.plans import shared_sql as sql
from footfall.schemas import EVENTS
from footfall.session import materialize
from footfall.sources.tables import read_events
from tests.support import at, create_events_df, create_df, collect_sorted_rows

NEXT_ENTRIES_SQL = f"""
WITH {sql.ARCHIVE_SCANS}, {sql.ENTRIES}
SELECT event_id, area_id,
       lead(area_id) OVER (PARTITION BY user_id, event_date ORDER BY event_time, event_id) AS actual_area, event_time
FROM entries QUALIFY actual_area IS NOT NULL"""


@pytest.fixture(params=["odd", "supplied"])
def data(request, odd_data, test_data) -> str:
    return str(odd_data if request.param == "odd" else test_data / "sf0.01")


@pytest.fixture
def is_realistic(data, odd_data) -> bool:
    """Return False for the edge-case dataset, which is random and only supports checking a result's shape."""
    return data != str(odd_data)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_cold_start_predictions(spark):
    events = create_events_df(
        spark, (0, "a", "in", "u"), (60, "a", "out", "u"), (70, "b", "in", "u")
    )
    assert collect_sorted_rows(behaviour.predict_next_area(events, at(0))) == [
        (1, "a", "b", "a")
    ]
    assert collect_sorted_rows(behaviour.predict_stay_length(events, at(0))) == [
        (1, "a", 1, 0.0)
    ]


def test_repair_infers_dropped_scans(spark, tiny_blocks):
    rng, observed, dropped = random.Random(2), [], []
    for visitor in range(120):
        time = 86_400 * (visitor % 3) + rng.randrange(3600)
        for area in rng.sample(["gate", "lake", "maze", "tower"], 3):
            stay = [
                (time, area, "in", f"user-{visitor}"),
                (time := time + rng.randint(500, 700), area, "out", f"user-{visitor}"),
            ]
            if rng.random() < 0.2:
                dropped.append(stay.pop(rng.choice((0, 1, 1, 1))))
            observed += stay
            time += 60
    unnormalized = [
        (time, area.upper(), {"in": "IN ", "out": "exit"}[action], user)
        for time, area, action, user in observed[:9]
    ]
    open_entry = (86_400 * 2 + 9000, "gate", "in", "latecomer")
    events = create_events_df(
        spark,
        *unnormalized,
        *observed[9:],
        *observed[-9:],
        (5, "gate", "ping", "user-1"),
        open_entry,
    )

    inferred = collect_sorted_rows(
        repair.infer_scans(events), "user_id", "area_id", "action", "event_time"
    )
    expected = sorted(
        (user, area, action, at(time)) for time, area, action, user in dropped
    )
    assert [row[:3] for row in inferred] == [row[:3] for row in expected]
    assert (
        max(
            abs(row[3] - expected_row[3]).total_seconds()
            for row, expected_row in zip(inferred, expected)
        )
        <= 150
    )

    closing_counts = to_pandas(repair.repaired_headcounts(events))
    assert (
        closing_counts.repaired_visitors.sum() == 1
        and closing_counts.repaired_visitors.min() == 0
    )
    assert closing_counts.counted_visitors.sum() > 20


@pytest.fixture
def stored_steps(monkeypatch) -> list:
    """Capture the intermediate DataFrames that the repair materializes."""
    materialized_dfs = []
    monkeypatch.setattr(
        repair, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    return materialized_dfs


def test_infer_scans_shuffles_by_pass_once(spark, odd_data, stored_steps, capsys):
    repair.infer_scans(read_events(spark, str(odd_data)))
    for df in stored_steps:
        df.explain()
    assert (
        len(re.findall(r"Exchange hashpartitioning\(_block", capsys.readouterr().out))
        == 1
    )


def test_splitting_shared_pass_into_blocks_preserves_inferred_scans(spark, request):
    rng = random.Random(2)
    choices = (range(0, 900, 30), "abcd", ("in", "out"), "uuv")
    events = create_events_df(
        spark, *(tuple(map(rng.choice, choices)) for _ in range(200))
    )
    expected = collect_sorted_rows(repair.infer_scans(events))
    request.getfixturevalue("tiny_blocks")
    assert expected and collect_sorted_rows(repair.infer_scans(events)) == expected


def test_repaired_headcounts_materialize_only_reused_data(spark, stored_steps):
    events = create_events_df(
        spark, (0, "a", "in", "u"), (60, "a", "out", "u"), (90, "a", "out", "v")
    )
    closing_counts = collect_sorted_rows(
        repair.repaired_headcounts(events),
        "inferred_entries",
        "inferred_exits",
        "repaired_visitors",
    )
    assert closing_counts == [(1, 0, 0)]
    assert not any("arrived_at" in df.columns for df in stored_steps)
    [classified_df] = (df for df in stored_steps if "length" in df.columns)
    assert collect_sorted_rows(classified_df, "user_id", "event_id") == [
        (None, None),
        ("v", 3),
    ]


def test_repaired_headcounts_shuffle_and_materialize_scans_once(
    spark, odd_data, stored_steps, capsys
):
    repair.repaired_headcounts(read_events(spark, str(odd_data)))
    scan_dfs = [df for df in stored_steps if "event_time" in df.columns]
    for df in scan_dfs:
        df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert len(scan_dfs) == 1


@pytest.mark.parametrize("divided", [False, True])
def test_repair_deduplicates_by_first_arrival_and_counts_by_event_date(
    spark, request, divided
):
    if divided:
        request.getfixturevalue("tiny_blocks")
    midnight = 14 * 3600
    scans = [
        (midnight - 600.000001, "in", "u"),
        (midnight, "out", "u"),
        (midnight + 60, "out", "v"),
    ]
    # Among the duplicates of a scan, the one with the highest id arrives first.
    duplicates = [
        (
            100 * scan_index + copy_index,
            at(time),
            "a",
            action,
            user,
            at(time + 100 - copy_index),
        )
        for scan_index, (time, action, user) in enumerate(scans)
        for copy_index in range(20)
    ]
    events = create_df(spark, EVENTS, duplicates)
    assert collect_sorted_rows(repair.infer_scans(events)) == [
        ("v", "a", "in", at(midnight - 540.000001), 219)
    ]
    assert collect_sorted_rows(repair.repaired_headcounts(events)) == [
        ("a", at(0).date(), 1, 0, 20, 2),
        ("a", at(midnight).date(), 0, 0, 0, 0),
    ]
