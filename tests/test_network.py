"""Tests comparing the graph algorithms with dense-matrix reference implementations."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.operators import network
from farelake.plans import network as queries
from farelake.sources import storage
from tests import rows
from tests.comparison import assert_rows, select


def count_trips_by_route(data_dir, table="trip_history"):
    routes = select(data_dir, f"SELECT pulocationid, dolocationid FROM {table}")
    return Counter(routes)


def to_adjacency_matrix(weights, absent=0.0):
    ids = sorted({node for route in weights for node in route})
    matrix = np.full((len(ids), len(ids)), absent)
    for (origin, destination), weight in weights.items():
        matrix[ids.index(origin), ids.index(destination)] = weight
    return ids, matrix


def create_route_trips_df(spark, routes):
    trips = [
        rows.silver_trip(seconds=s, pulocationid=a, dolocationid=b)
        for a, b, s in routes
    ]
    return rows.history(spark, trips)


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    ids, adjacency = to_adjacency_matrix(count_trips_by_route(data_dir))
    departures = adjacency.sum(axis=1, keepdims=True)
    n = max(len(ids), 1)
    transitions = np.where(departures > 0, adjacency / np.maximum(departures, 1), 1 / n)
    ranks = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transitions.T, np.full(len(ids), 0.15 / n)
    )
    counts = (adjacency.sum(axis=axis).astype(int).tolist() for axis in (1, 0))
    assert_rows(
        queries.zone_flow_rank(spark, data_dir), zip(ids, *counts, ranks.tolist())
    )


def test_catchments_match_connected_components(spark, data_dir):
    ids, adjacency = to_adjacency_matrix(count_trips_by_route(data_dir))
    off_diag = adjacency * (1 - np.eye(len(ids)))
    top_dest = {
        ids[i]: ids[row.argmax()] if row.any() else None
        for i, row in enumerate(off_diag)
    }
    components = {location: {location} for location in ids}
    for location, destination in top_dest.items():
        merged = components[location] | components.get(destination, set())
        components |= dict.fromkeys(merged, merged)
    departures = dict(zip(ids, adjacency.sum(axis=1).astype(int).tolist()))
    expected = [
        (
            location,
            top_dest[location],
            min(nodes),
            len(nodes),
            sum(map(departures.get, nodes)),
        )
        for location, nodes in components.items()
    ]
    assert_rows(queries.zone_catchments(spark, data_dir), expected)


def test_long_path_into_long_cycle_forms_one_catchment(spark):
    edges = [(node, node + 1, 600) for node in range(1, 120)] + [(120, 60, 600)]
    catchments_df = network.zone_catchments(create_route_trips_df(spark, edges))
    assert_rows(
        catchments_df.select("catchment_id", "catchment_size").distinct(), [(1, 120)]
    )


def test_travel_times_match_floyd_warshall(spark, data_dir):
    durations = defaultdict(list)
    durations_sql = """SELECT pulocationid, dolocationid, trip_duration_mins FROM trip_history
               WHERE trip_duration_mins BETWEEN 1 AND 240 AND pulocationid <> dolocationid"""
    for origin, destination, minutes in select(data_dir, durations_sql):
        durations[origin, destination].append(minutes)
    edge_seconds = {
        route: int(sorted(times)[(len(times) - 1) // 2] * 60 + 0.5)
        for route, times in durations.items()
        if len(times) > 1
    }
    ids, cost = to_adjacency_matrix(
        {route: 1000 * time + 1 for route, time in edge_seconds.items()}, absent=np.inf
    )
    for via in range(len(ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[via])
    expected = [
        (
            ids[i],
            ids[j],
            *divmod(int(cost[i, j]), 1000),
            edge_seconds.get((ids[i], ids[j])),
        )
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]
    assert_rows(queries.zone_travel_times(spark, data_dir), expected)


def test_travel_times_prefer_multi_hop_path_over_slower_direct_edge(spark):
    edges = [(node, node + 1, 60) for node in range(12)] + [(0, 12, 721), (0, 2, 120)]
    times_df = network.zone_travel_times(create_route_trips_df(spark, edges * 2))
    assert_rows(
        times_df.filter("origin_id = 0 AND destination_id = 12"),
        [(0, 12, 720, 11, 721)],
    )


def test_balancing_matches_twenty_rounds_of_iterative_proportional_fitting(
    spark, data_dir
):
    counts = count_trips_by_route(data_dir)
    known_ids = [{route[axis] for route in counts} for axis in (0, 1)]
    targets = [Counter(), Counter()]
    for route, trip_count in count_trips_by_route(data_dir, "yellow_tripdata").items():
        if route[0] in known_ids[0] and route[1] in known_ids[1]:
            for axis in (0, 1):
                targets[axis][route[axis]] += trip_count
    cells = {route: float(trip_count) for route, trip_count in counts.items()}
    for axis in (0, 1) * 20:
        sums = Counter()
        for route, value in cells.items():
            sums[route[axis]] += value
        cells = {
            r: v and v * targets[axis][r[axis]] / sums[r[axis]]
            for r, v in cells.items()
        }
    expected = [(*route, counts[route], value) for route, value in cells.items()]
    assert_rows(queries.flow_matrix_balancing(spark, data_dir), expected)


def test_no_node_move_or_community_merge_improves_modularity(spark, data_dir):
    actual = sorted(queries.zone_communities(spark, data_dir).collect())
    ids, adjacency = to_adjacency_matrix(
        {r: n for r, n in count_trips_by_route(data_dir).items() if r[0] != r[1]}
    )
    weights = adjacency + adjacency.T
    degrees = weights.sum(axis=1)
    assert [row[:2] for row in actual] == list(zip(ids, degrees))
    if not actual:
        return
    modularity_matrix = (
        weights / degrees.sum() - np.outer(degrees, degrees) / degrees.sum() ** 2
    )

    def modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    labels = np.array([row.community_id for row in actual])
    score = modularity(labels)
    assert [row.modularity for row in actual] == pytest.approx([score] * len(actual))
    assert all(np.array(ids)[labels == label].min() == label for label in labels)
    for index, label in itertools.product(range(len(ids)), {-1, *labels}):
        assert (
            modularity(np.where(np.arange(len(ids)) == index, label, labels))
            <= score + 1e-4
        )
    for source_label, target_label in itertools.combinations(set(labels), 2):
        assert (
            modularity(np.where(labels == source_label, target_label, labels))
            <= score + 1e-4
        )
    boroughs = dict(select(data_dir, "SELECT locationid, borough FROM zone_lookup"))
    assert (
        score
        >= modularity(np.array([repr(boroughs.get(location)) for location in ids]))
        - 1e-12
    )


@pytest.mark.parametrize("query", [queries.zone_travel_times, queries.zone_catchments])
def test_result_is_unchanged_when_graph_is_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, query
):
    expected = query(spark, odd_dir).collect()
    monkeypatch.setattr(storage, "_ROWS_TO_BROADCAST", 0)
    monkeypatch.setattr(storage, "_ROWS_PER_TASK", 2)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_rows(query(no_broadcast_session, odd_dir), expected)
