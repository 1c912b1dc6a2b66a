"""Test graph queries against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from ridetally.graphs import communities, louvain, queries
from ridetally.graphs.components import connected_components
from ridetally.schemas import LONG, schema_of
from ridetally.workspace import get_shared_dir
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    select,
    make_trip,
    write_tables,
    make_zone_rows,
)

NOON = datetime(2021, 1, 5, 12)


def assert_pagerank(spark, data_dir):
    routes = select(data_dir, "SELECT pulocationid, dolocationid FROM valid")
    rows = sorted(collect_rows(queries.location_pagerank(spark, data_dir)))
    ids = sorted({node for route in routes for node in route})
    adjacency = np.zeros((len(ids), len(ids)))
    for origin, destination in routes:
        adjacency[ids.index(origin), ids.index(destination)] += 1
    assert [row[:3] for row in rows] == list(
        zip(ids, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    if ids:
        teleport = np.full(len(ids), 1 / len(ids))
        transition_matrix = [
            0.85 * row / row.sum() + 0.15 * teleport if row.any() else teleport
            for row in adjacency
        ]
        scores = [row[3] for row in rows]
        assert scores == pytest.approx(
            np.linalg.matrix_power(transition_matrix, 512)[0], rel=0.001
        )
        assert sum(scores) == pytest.approx(1, abs=1e-12)


def test_pagerank_converges_to_stationary_distribution(spark, data_dir):
    assert_pagerank(spark, data_dir)


def test_pagerank_handles_self_loops_cycles_and_dangling_nodes(spark, tmp_path):
    routes = [
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 3),
        (4, 1),
        (4, 5),
        *((n, 6) for n in range(7, 20)),
    ]
    assert_pagerank(
        spark, write_tables(tmp_path, trips=[make_trip(*route) for route in routes])
    )


def dijkstra_paths(data_dir):
    durations_by_route = defaultdict(list)
    for *route, seconds in select(
        data_dir,
        """SELECT pulocationid, dolocationid, trip_time
           FROM valid WHERE trip_time > 0 AND pulocationid <> dolocationid""",
    ):
        durations_by_route[tuple(route)].append(seconds)
    adjacency = defaultdict(dict)
    for (origin, destination), seconds in durations_by_route.items():
        adjacency[origin][destination] = sorted(seconds)[(len(seconds) - 1) // 2]
    for origin in list(adjacency):
        visited, queue = set(), [(0, 0, origin)]
        while queue:
            seconds, hops, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                if node != origin:
                    yield origin, node, seconds, hops, adjacency[origin].get(node)
                for neighbour, cost in adjacency[node].items():
                    heapq.heappush(queue, (seconds + cost, hops + 1, neighbour))


def test_quickest_paths_match_dijkstra(spark, data_dir):
    assert_rows_equal(
        queries.quickest_location_paths(spark, data_dir), dijkstra_paths(data_dir)
    )


def test_quickest_paths_handle_long_paths_and_break_ties_by_fewest_hops(
    spark, tmp_path
):
    ring = [make_trip(n, (n + 1) % 21, trip_time=10) for n in range(21)]
    shortcuts = [
        make_trip(2, 5, trip_time=30),
        make_trip(7, 9, trip_time=500),
        make_trip(30, 31, trip_time=1),
    ]
    data_dir = write_tables(tmp_path, trips=ring + shortcuts)
    result_df = queries.quickest_location_paths(spark, data_dir)
    assert_rows_equal(result_df, dijkstra_paths(data_dir))
    assert {(2, 5, 30, 1, 30), (7, 9, 20, 2, 500), (4, 3, 200, 20, None)} <= set(
        collect_rows(result_df)
    )


def test_connected_components_of_shuffled_chain(spark):
    chain = random.Random(3).sample(range(10, 26), 16)
    edges = [*pairwise(chain), (1, 2)]
    edge_rows = edges + [(b, a) for a, b in edges] + [(n, n) for n in (*chain, 1, 2, 5)]
    result_df = connected_components(
        create_df(spark, edge_rows, schema_of(locationid=LONG, neighbour=LONG))
    )
    assert_rows_equal(result_df, [(1, 1), (2, 1), (5, 5), *((n, 10) for n in chain)])


def modularity(routes, membership):
    internal_fraction = sum(membership[a] == membership[b] for a, b in routes) / len(
        routes
    )
    volumes = Counter(membership[node] for route in routes for node in route)
    return internal_fraction - sum(
        (volume / (2 * len(routes))) ** 2 for volume in volumes.values()
    )


def get_validated_communities(spark, data_dir):
    """Validate community invariants and return the membership and modularity gain over boroughs."""
    from_clause = "FROM valid WHERE pulocationid <> dolocationid"
    routes = select(data_dir, f"SELECT pulocationid, dolocationid {from_clause}")
    boroughs = defaultdict(
        lambda: None, select(data_dir, "SELECT locationid, borough FROM labels")
    )
    rows = collect_rows(queries.travel_communities(spark, data_dir))
    degrees = Counter(node for route in routes for node in route)
    expected_nodes = [(node, boroughs[node], degrees[node]) for node in sorted(degrees)]
    assert sorted(row[:3] for row in rows) == expected_nodes
    if not routes:
        return {}, 0

    membership = {row[0]: row[3] for row in rows}
    component_ids = {node: node for node in membership}
    internal_edges = {
        route for route in routes if membership[route[0]] == membership[route[1]]
    }
    while any(component_ids[a] != component_ids[b] for a, b in internal_edges):
        for a, b in internal_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert component_ids == membership

    (reported_modularity,) = {row[4] for row in rows}
    assert reported_modularity == pytest.approx(
        modularity(routes, membership), abs=1e-12
    )
    assert reported_modularity >= max(0, modularity(routes, boroughs) - 1e-12)
    return membership, reported_modularity - modularity(routes, boroughs)


def test_communities_are_connected_and_improve_on_borough_modularity(
    spark, data_dir, sample_dir
):
    _, modularity_gain = get_validated_communities(spark, data_dir)
    assert data_dir != sample_dir or modularity_gain > 0.03


@pytest.mark.parametrize("boroughs", [("Odd", "Even"), ("Only", "Only")])
def test_communities_recover_cliques_regardless_of_boroughs(spark, tmp_path, boroughs):
    cliques = [range(1, 6), range(6, 11), range(11, 16)]
    routes = [pair for clique in cliques for pair in combinations(clique, 2)] + [(5, 6)]
    zones = make_zone_rows(*((n, boroughs[n % 2], "z", "x") for n in range(1, 16)))
    data_dir = write_tables(
        tmp_path, trips=[make_trip(*route) for route in routes], zones=zones
    )
    membership, _ = get_validated_communities(spark, data_dir)
    assert membership == {n: clique[0] for clique in cliques for n in clique}


def test_two_node_graph_merges_without_oscillating(spark, tmp_path):
    zones = make_zone_rows((1, "North", "a", "x"), (2, "South", "b", "x"))
    data_dir = write_tables(tmp_path, trips=[make_trip(1, 2)], zones=zones)
    membership, _ = get_validated_communities(spark, data_dir)
    assert membership == {1: 1, 2: 1}


def test_stalled_optimisation_falls_back_to_boroughs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(communities, "optimise", lambda _graph, start: start)
    zones = make_zone_rows(
        *((n, "North" if n < 5 else "South", "z", "x") for n in range(1, 7))
    )
    trips = [make_trip(1, 2), make_trip(3, 4), make_trip(4, 5), make_trip(5, 6)]
    membership, _ = get_validated_communities(
        spark, write_tables(tmp_path, trips=trips, zones=zones)
    )
    assert membership == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5}


def test_louvain_cleans_up_intermediate_staging_tables(spark):
    ring = [(n, (n + step) % 12, abs(step)) for n in range(12) for step in (-1, 0, 1)]
    edges_df = create_df(
        spark, ring, schema_of(locationid=LONG, neighbour=LONG, weight=LONG)
    )
    singletons_df = spark.range(12).selectExpr(
        "id AS locationid", "2L AS degree", "id AS community"
    )
    graph = louvain.Graph(edges_df, total_weight=24)
    shared_dir = Path(get_shared_dir(spark))
    staged_before = set(shared_dir.glob("staged-*"))
    assignment = louvain.optimise(
        graph, louvain.evaluate_assignment(graph, singletons_df)
    )
    assert assignment.modularity > 0.3 and assignment.members.count() == 12
    assert len(set(shared_dir.glob("staged-*")) - staged_before) == 1


def count_tours_by_matching(data_dir):
    """Yield trip and tour counts per operator and day (tours = trips - maximum matching size)."""
    trips_by_operator_day = defaultdict(list)
    for operator, *trip in select(
        data_dir,
        """SELECT hvfhs_license_num, pulocationid, pickup_datetime, dolocationid, dropoff_datetime
           FROM valid WHERE dropoff_datetime > pickup_datetime""",
    ):
        trips_by_operator_day[operator, trip[1].date()].append(trip)
    for operator_day, trips in trips_by_operator_day.items():
        successors = [
            [
                index
                for index, (origin, start, _, _) in enumerate(trips)
                if origin == destination
                and timedelta(0) <= start - end <= timedelta(minutes=30)
            ]
            for _, _, destination, end in trips
        ]
        predecessors = {}
        matching_size = sum(
            find_augmenting_path(trip, successors, predecessors, set())
            for trip in range(len(trips))
        )
        yield *operator_day, len(trips), len(trips) - matching_size


def find_augmenting_path(trip, successors, predecessors, visited):
    for successor in successors[trip]:
        if successor not in visited:
            visited.add(successor)
            matched_trip = predecessors.get(successor)
            if matched_trip is None or find_augmenting_path(
                matched_trip, successors, predecessors, visited
            ):
                predecessors[successor] = trip
                return True
    return False


def make_timed_trip(origin, destination, start, minutes, **columns):
    end = start + timedelta(minutes=minutes)
    return make_trip(
        origin, destination, pickup_datetime=start, dropoff_datetime=end, **columns
    )


def test_tour_counts_agree_with_maximum_matching(spark, data_dir):
    assert_rows_equal(
        queries.minimum_vehicle_tours(spark, data_dir),
        count_tours_by_matching(data_dir),
    )


def test_tour_counts_agree_with_maximum_matching_on_random_data(spark, tmp_path):
    rng = random.Random(11)
    trips = []
    for day in range(400):
        num_locations, window_minutes, step_minutes = map(
            rng.choice, ([1, 2, 3], [60, 300, 720], [1, 15])
        )
        for _ in range(rng.randint(1, 70)):
            route = rng.choices(range(num_locations), k=2)
            start = NOON + timedelta(
                days=day, minutes=rng.randrange(0, window_minutes, step_minutes)
            )
            trips.append(
                make_timed_trip(*route, start, step_minutes * rng.randint(1, 6))
            )
    data_dir = write_tables(tmp_path, trips=trips)
    assert_rows_equal(
        queries.minimum_vehicle_tours(spark, data_dir),
        count_tours_by_matching(data_dir),
    )


def test_tours_allow_waits_from_zero_to_thirty_minutes_inclusive(spark, tmp_path):
    epsilon = timedelta(microseconds=1)
    max_wait = timedelta(minutes=30)
    waits = {
        "early": -epsilon,
        "at once": timedelta(0),
        "just in time": max_wait,
        "late": max_wait + epsilon,
    }
    trips = [
        trip
        for name, wait in waits.items()
        for trip in (
            make_timed_trip(1, 2, NOON, 10, hvfhs_license_num=name),
            make_timed_trip(
                2, 3, NOON + timedelta(minutes=10) + wait, 10, hvfhs_license_num=name
            ),
        )
    ]
    expected_tours = {"early": 2, "at once": 1, "just in time": 1, "late": 2}
    result_df = queries.minimum_vehicle_tours(
        spark, write_tables(tmp_path, trips=trips)
    )
    assert_rows_equal(
        result_df,
        [(name, date(2021, 1, 5), 2, count) for name, count in expected_tours.items()],
    )


def test_path_duration_overflow_keeps_row_with_null_total(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[make_trip(n, n + 1, trip_time=2**62) for n in (1, 2)]
    )
    direct_paths = [(n, n + 1, 2**62, 1, 2**62) for n in (1, 2)]
    assert_rows_equal(
        queries.quickest_location_paths(spark, data_dir),
        [*direct_paths, (1, 3, None, 2, None)],
    )
