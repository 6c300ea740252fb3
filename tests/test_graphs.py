"""Test the graph algorithms against dense-matrix reference implementations."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from aeromart.errors import ConvergenceError
from aeromart.network.routes import (
    airport_pagerank,
    aggregate_delay_by_region_pair,
    build_route_edges,
    route_network_communities,
    find_shortest_routes,
)
from aeromart.operators import linear
from aeromart.operators.communities import find_communities
from aeromart.operators.graphs import page_rank, shortest_paths, strong_components
from aeromart.plans.facts import get_loaded_flights, read_loaded_flights
from tests import sample
from tests.support import create_dataframe, rows

EDGES_SCHEMA = "source int, target int, weight bigint"


@pytest.fixture(scope="module")
def edges():
    """Return random weighted edges plus a long cycle, a chain of small cycles, a sink node and an isolated self-loop."""
    rng = Random(3)
    pairs = {(rng.randrange(15), rng.randrange(15)) for _ in range(24)}
    pairs |= {(20 + step, 20 + (step + 1) % 9) for step in range(9)}
    pairs |= {
        (30, 33),
        (33, 30),
        (33, 34),
        (34, 35),
        (35, 34),
        (35, 32),
        (32, 31),
        (31, 32),
        (31, 36),
        (40, 40),
    }
    return [(source, target, rng.randint(1, 50)) for source, target in sorted(pairs)]


def to_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def compute_shortest_distances(matrix):
    distances = np.where(matrix > 0, matrix, np.inf)
    np.fill_diagonal(distances, 0)
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return distances


def compute_reference_pagerank(edges):
    nodes, matrix = to_adjacency_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * matrix / matrix.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def compute_modularity(edges, communities):
    nodes, matrix = to_adjacency_matrix(edges)
    weights = matrix + matrix.T
    labels = np.array([communities[node] for node in nodes])
    expected_weights = (
        np.outer(weights.sum(axis=1), weights.sum(axis=1)) / weights.sum()
    )
    return (weights - expected_weights)[labels[:, None] == labels].sum() / weights.sum()


def test_page_rank_matches_stationary_distribution(spark, edges):
    assert dict(
        rows(page_rank(create_dataframe(spark, EDGES_SCHEMA, edges)))
    ) == pytest.approx(compute_reference_pagerank(edges), rel=1e-9)


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
def test_airport_pagerank_converges_to_reference(request, spark, folder):
    path = request.getfixturevalue(folder)
    expected = compute_reference_pagerank(
        rows(build_route_edges(read_loaded_flights(spark, path)))
    )
    assert dict(rows(airport_pagerank(spark, path))) == pytest.approx(
        expected, rel=1e-9
    )


def test_shortest_paths_minimize_each_cost_independently(spark, edges):
    nodes, matrix = to_adjacency_matrix(edges)
    weights = compute_shortest_distances(matrix)
    hops = compute_shortest_distances(np.sign(matrix))
    expected = [
        (nodes[a], nodes[b], weights[a, b], hops[a, b])
        for a, b in np.argwhere(np.isfinite(hops))
        if a != b
    ]
    assert (
        rows(
            shortest_paths(
                create_dataframe(spark, EDGES_SCHEMA, edges).selectExpr(
                    "*", "1 AS hops"
                ),
                ["weight", "hops"],
            )
        )
        == expected
    )


def test_route_length_is_mode_of_positive_distances(spark):
    route_distances = [
        ("NOR", "EAS", 300),
        ("NOR", "EAS", 200),
        ("EAS", "SOU", 2**31 - 1),
        ("SOU", "NOR", 0),
    ]
    route_distances += [("EAS", "NOR", 9), ("EAS", "NOR", 9), ("EAS", "NOR", 1)]
    flights = [
        sample.flight(
            line_no,
            origin_airport=origin,
            destination_airport=destination,
            distance=miles,
        )
        for line_no, (origin, destination, miles) in enumerate(route_distances)
    ]
    assert rows(
        find_shortest_routes(get_loaded_flights(sample.inputs(spark, flights)))
    ) == [
        ("EAS", "NOR", 1, 9),
        ("EAS", "SOU", 1, 2**31 - 1),
        ("NOR", "EAS", 1, 200),
        ("NOR", "SOU", 2, 2**31 + 199),
    ]


def test_strong_components_group_mutually_reachable_nodes(spark, edges):
    nodes, matrix = to_adjacency_matrix(edges)
    reachable = np.isfinite(compute_shortest_distances(matrix))
    actual = dict(rows(strong_components(create_dataframe(spark, EDGES_SCHEMA, edges))))
    assert [actual.get(node, node) for node in nodes] == [
        nodes[component_mask.argmax()] for component_mask in reachable & reachable.T
    ]


def test_planted_communities_are_detected(spark):
    cliques = [
        (10 * group + a, 10 * group + b, 5)
        for group in range(4)
        for a, b in combinations(range(5), 2)
    ]
    bridges = [(10 * group, 10 * ((group + 1) % 4), 2) for group in range(4)]
    actual = rows(
        find_communities(
            create_dataframe(spark, EDGES_SCHEMA, [*cliques, *bridges, (50, 50, 1)])
        )
    )
    assert actual == [
        (node, node // 10 * 10)
        for node in sorted({node for edge in cliques for node in edge[:2]} | {50})
    ]


def test_route_communities_exceed_modularity_threshold(spark, data_dir):
    regions = dict(
        rows(route_network_communities(spark, data_dir), "iata_code", "region")
    )
    assert all(regions[region] == region for region in regions.values())
    assert (
        compute_modularity(
            rows(build_route_edges(read_loaded_flights(spark, data_dir))), regions
        )
        > 0.24
    )


def test_delay_is_aggregated_within_and_between_regions(spark):
    flights = [("A", "B", 10, 20)] * 9 + [("C", "D", 0, 4)] * 9 + [("A", "C", 7, 8)]
    schema = "origin_airport string, destination_airport string, departure_delay int, arrival_delay int"
    flights_df = create_dataframe(spark, schema, flights)
    assert rows(aggregate_delay_by_region_pair(flights_df)) == [
        ("A", "A", 9, 10, 20),
        ("A", "C", 1, 7, 8),
        ("C", "C", 9, 0, 4),
    ]


@pytest.mark.parametrize("algorithm", [page_rank, strong_components, find_communities])
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert rows(algorithm(create_dataframe(spark, EDGES_SCHEMA, []))) == []


def test_residual_above_tolerance_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr(linear, "STEPS_PER_CYCLE", 1)
    monkeypatch.setattr(linear, "MAX_CYCLES", 2)
    with pytest.raises(ConvergenceError, match="residual"):
        page_rank(
            create_dataframe(
                spark, EDGES_SCHEMA, [(node, node // 2, 1) for node in range(20)]
            )
        )


@pytest.mark.parametrize("size", [300, 5000])
def test_page_rank_accuracy_is_independent_of_graph_size(spark, size):
    rng = np.random.default_rng(0)
    spokes = {(node, int(rng.integers(30))) for node in range(size)}
    sources, targets = np.array(
        sorted(spokes | {(hub, node) for node, hub in spokes})
    ).T
    scores = np.ones(size)
    edge_weights = 0.85 / np.bincount(sources)[sources]
    for _ in range(300):
        scores = 1 + np.bincount(targets, scores[sources] * edge_weights)
    actual_df = page_rank(
        create_dataframe(
            spark,
            EDGES_SCHEMA,
            [(source, target, 1) for source, target in zip(sources, targets)],
        )
    )
    assert [score for _, score in rows(actual_df)] == pytest.approx(
        scores / scores.sum(), rel=1e-9
    )


def test_nearly_singular_system_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(linear, "STEPS_PER_CYCLE", 25)
    monkeypatch.setattr(linear, "MAX_CYCLES", 3)
    # Simulate origin and destination effects for billions of flights, identifiable only through a small ridge penalty.
    rng = np.random.default_rng(0)
    flight_counts = np.round(10 ** rng.uniform(2, 8, (150, 150))) * (
        rng.random((150, 150)) < 0.03
    )
    matrix = np.block(
        [
            [np.diag(flight_counts.sum(1)), flight_counts],
            [flight_counts.T, np.diag(flight_counts.sum(0))],
        ]
    ) + 10 * np.eye(300)
    expected = rng.normal(size=300)
    terms = [
        (row, column, matrix[row, column]) for row, column in zip(*np.nonzero(matrix))
    ]
    schema = "equation bigint, unknown bigint, coefficient double, target double"
    actual_df = linear.solve(
        create_dataframe(
            spark, schema, [(*term, term[2] * expected[term[1]]) for term in terms]
        )
    )
    assert [value for _, value in rows(actual_df)] == pytest.approx(expected, abs=1e-5)
