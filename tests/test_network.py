"""Compare graph and pattern results with brute-force references on edge-case tables and small graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from footfall.operators import graph, zones
from footfall.plans import shared_sql as sql
from footfall.schemas import Layout
from footfall.session import get_shared_dir
from tests.support import create_df, collect_sorted_rows, run_sql

TRIPS = Layout("trips", {"from_area": "string", "to_area": "string", "trips": "bigint"})
LINKS = Layout("links", {"source": "string", "target": "string"})


@pytest.fixture(params=["odd", "supplied"])
def data(request, odd_data, test_data) -> str:
    return str(odd_data if request.param == "odd" else test_data / "sf0.001")


def load_moves(data_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(
            data_dir,
            f"WITH {sql.ARCHIVE_SCANS}, {sql.MOVES} SELECT from_area, to_area, micros FROM moves",
        )
    )


def load_entries(data_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(
            data_dir,
            f"WITH {sql.ARCHIVE_SCANS}, {sql.ENTRIES} SELECT user_id, event_time, event_id, area_id FROM entries",
        )
    )


def load_daily_paths(data_dir: str) -> list[list[str]]:
    visits = groupby(load_entries(data_dir), key=lambda row: (row[0], row[1].date()))
    return [[area for area, _ in groupby(row[3] for row in rows)] for _, rows in visits]


def find_frequent_patterns(paths: list[list[str]], min_support_pct: int) -> list[tuple]:
    support = Counter()
    for path in paths:
        subsequences = {()}
        for area in path:
            subsequences |= {
                (*pattern, area) for pattern in subsequences if len(pattern) < 4
            }
        support.update(pattern for pattern in subsequences if len(pattern) >= 2)
    return [
        (list(pattern), n, n / len(paths))
        for pattern, n in support.items()
        if n * 100 >= min_support_pct * len(paths)
    ]


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


@pytest.mark.parametrize("max_task_links", [0, 1000])
def test_connected_components_of_long_chain_and_star(spark, max_task_links):
    chain = list(pairwise(f"chain-{number:03}" for number in range(150)))
    edges = [
        *chain,
        *(("hub", f"leaf-{number}") for number in range(50)),
        ("", "x"),
        ("x", ""),
        ("alone", "alone"),
    ]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        graph.connected_components(create_df(spark, LINKS, edges), max_task_links)
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)


@pytest.mark.parametrize("goes_on", [0.1, 0.9999])
def test_fixed_point_matches_direct_solution_even_with_high_damping_factor(
    spark, goes_on
):
    weights = np.random.default_rng(1).random((30, 30)) ** 8
    weights *= goes_on / weights.sum(axis=1, keepdims=True)
    node_spec = Layout("nodes", {"node": "int", "constant": "double"})
    edge_spec = Layout("links", {"source": "int", "target": "int", "weight": "double"})
    constants = create_df(spark, node_spec, [(node, node % 3) for node in range(30)])
    edges = create_df(
        spark, edge_spec, [(*edge, weight) for edge, weight in np.ndenumerate(weights)]
    )
    actual = [
        value
        for _, value in collect_sorted_rows(
            graph.solve_fixed_point(constants, edges, max_cycles=12)
        )
    ]
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(30) - weights, np.arange(30) % 3), rel=1e-6
    )
    with pytest.raises(ArithmeticError):
        graph.solve_fixed_point(constants, edges, max_cycles=1)


def test_intermediate_results_are_cleaned_up(spark):
    scratch_dir = Path(urlparse(get_shared_dir(spark)).path, "footfall")
    existing_paths = set(scratch_dir.glob("*"))
    graph.connected_components(
        create_df(spark, LINKS, pairwise("abcdefgh")), max_task_links=0
    )
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


def assert_modularity_locally_optimal(zone_rows: list[tuple], trips: Counter) -> None:
    degrees = Counter()
    for route, count in trips.items():
        degrees.update(dict.fromkeys(route, count))

    def modularity(zone_by_area: dict) -> float:
        intra_zone_trips = sum(
            count
            for (a, b), count in trips.items()
            if zone_by_area[a] == zone_by_area[b]
        )
        volumes = Counter()
        for area in zone_by_area:
            volumes[zone_by_area[area]] += degrees[area]
        return intra_zone_trips / trips.total() - sum(
            (volume / 2 / trips.total()) ** 2 for volume in volumes.values()
        )

    zone_by_area = {area: label for area, _, label in zone_rows}
    labels = set(zone_by_area.values())
    assert {area: count for area, count, _ in zone_rows} == degrees
    assert all(
        label == min(area for area in zone_by_area if zone_by_area[area] == label)
        for label in labels
    )
    reassignments = [
        {**zone_by_area, area: label}
        for area in zone_by_area
        for label in (*labels, None)
    ]
    merges = [
        {area: a if label == b else label for area, label in zone_by_area.items()}
        for a, b in combinations(labels, 2)
    ]
    assert (
        max(map(modularity, reassignments + merges)) <= modularity(zone_by_area) + 1e-6
    )


def compute_zones(spark, trips: Counter) -> list[tuple]:
    zone_rows = collect_sorted_rows(
        zones.find_zones(
            create_df(spark, TRIPS, [(*route, count) for route, count in trips.items()])
        )
    )
    assert_modularity_locally_optimal(zone_rows, trips)
    return zone_rows


def test_two_triangles_form_two_zones(spark):
    trips = Counter(
        {"ab": 9, "bc": 8, "ca": 7, "xy": 9, "yz": 6, "zx": 7, "cx": 2, "ba": 1}
    )
    assert [row[2] for row in compute_zones(spark, trips)] == list("aaaxxx")


def test_zones_of_equal_weight_ring_are_independent_of_input_order(spark):
    ring = list(pairwise("abcdefgha"))
    assert compute_zones(spark, Counter(ring)) == compute_zones(
        spark, Counter(reversed(ring))
    )
