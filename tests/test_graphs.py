"""Tests of graph algorithms against reference solutions, on topologies rare in route networks."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations, pairwise

import numpy as np
import pytest

from skytally.operators.graphs.communities import detect_communities
from skytally.operators.graphs.components import connected_components
from skytally.operators.graphs.offsets import resolve_offsets
from skytally.operators.graphs.pagerank import pagerank
from skytally.operators.graphs.paths import shortest_paths
from skytally.plans.network.journeys import earliest_arrival
from skytally.plans.network.structure import (
    detect_airport_communities,
    build_route_edges,
)
from skytally.plans.network.time_zones import infer_airport_clock_offsets
from skytally.sources.tables import read_flights
from tests.building import create_flights_df, records
from tests.comparing import assert_rows, collect_rows

WEIGHTED_EDGES_SCHEMA = "source string, target string, weight long"


def solve_exact_pagerank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 1 - damping) / len(nodes)),
        )
    )


@pytest.mark.parametrize("damping", [0.85, 0.2, 0])
def test_pagerank_converges_to_exact_solution(spark, damping):
    isolated_cycle = [("x", "y", 1), ("y", "x", 9)]
    sink_and_source_edges = [("hub", "end", 2), ("spring", "hub", 1)]
    spokes = [
        edge
        for n in range(4)
        for edge in [("hub", f"s{n}", n + 1), (f"s{n}", "hub", 3)]
    ]
    edges = isolated_cycle + sink_and_source_edges + spokes

    actual = pagerank(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA), damping)
    assert_rows(actual.drop("weight"), solve_exact_pagerank(edges, damping).items())


def test_connected_components_handles_long_chains_per_graph(spark):
    chain = [f"n{i:03d}" for i in range(300)]
    random.Random(3).shuffle(chain)
    components = [
        ("whole", chain),
        ("cut", chain[:2]),
        ("cut", chain[2:150]),
        ("cut", chain[150:]),
    ]
    edges = [(graph, *edge) for graph, nodes in components for edge in pairwise(nodes)]

    edges_df = spark.createDataFrame(
        edges, "graph string, source string, target string"
    )
    assert_rows(
        connected_components(edges_df, ["graph"]),
        [
            (graph, node, min(nodes), len(nodes))
            for graph, nodes in components
            for node in nodes
        ],
    )


def test_shortest_paths_minimizes_hops_before_distance_on_long_ring(spark):
    rng, node_count = random.Random(5), 40
    lengths = {
        (node, (node + 1) % node_count): rng.randrange(1, 9)
        for node in range(node_count)
    }
    lengths |= {
        (node, node + 2): rng.randrange(50, 99) for node in rng.sample(range(38), 12)
    }

    expected = []
    for start in range(node_count):
        frontier, visited, hops = {start: 0}, {start}, 0
        while frontier:
            paths = [
                (b, frontier[a] + weight)
                for (a, b), weight in lengths.items()
                if a in frontier
            ]
            frontier = dict(
                sorted((path for path in paths if path[0] not in visited), reverse=True)
            )
            visited, hops = visited | set(frontier), hops + 1
            expected += [
                (start, node, hops, length) for node, length in frontier.items()
            ]

    edges = [(*edge, length) for edge, length in lengths.items()]
    edges_df = spark.createDataFrame(edges, "source int, target int, length int")
    assert_rows(shortest_paths(edges_df), expected)


def test_earliest_arrival_counts_legs_of_optimal_journey(spark):
    rows = records(
        "Origin Dest CRSDepTime CRSArrTime",
        ("LAS", "A", 600, 700),
        ("A", "B", 730, 800),
        ("LAS", "B", 600, 900),
        # Both paths to B make this connection, so the later, direct one sets the leg count.
        ("B", "C", 1200, 1100),
        # In local time this departs before its inbound flight does, because C is further west.
        ("C", "D", 1130, 100),
        ("C", "E", 1129, 1300),
        Year=2008,
        Month=12,
        DayofMonth=31,
        Cancelled=0,
    )
    day = date(2008, 12, 31)
    assert_rows(
        earliest_arrival(create_flights_df(spark, rows)),
        [
            (day, "A", datetime(2008, 12, 31, 7), 1),
            (day, "B", datetime(2008, 12, 31, 8), 2),
            (day, "C", datetime(2008, 12, 31, 11), 2),
            (day, "D", datetime(2009, 1, 1, 1), 3),
        ],
    )


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_detects_planted_communities(spark, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcd"]
    internal_edges = [
        (*pair, 10) for clique in cliques for pair in combinations(clique, 2)
    ]
    bridges = [(left[0], right[1], 1) for left, right in pairwise(cliques)]
    assert_rows(
        detect_communities(
            spark.createDataFrame(internal_edges + bridges, WEIGHTED_EDGES_SCHEMA)
        ),
        [(node, clique[0], 6) for clique in cliques for node in clique],
    )


def test_airport_communities_skip_invalid_rows_and_report_internal_share(spark):
    rows = records(
        "Origin Dest Cancelled",
        *[("A", "B", 0), ("B", "A", 0), ("", "a", 0), ("a", "", 0)] * 2,
        ("B", "a", 0),
        *[("A", "", 1), ("A", "a", None), ("X", "X", 0), (None, "B", 0)] * 9,
    )
    assert_rows(
        detect_airport_communities(create_flights_df(spark, rows)),
        [
            ("A", "A", 2, 4, 1.0),
            ("B", "A", 2, 5, 0.8),
            ("", "", 2, 4, 1.0),
            ("a", "", 2, 5, 0.8),
        ],
    )


def test_merging_detected_communities_does_not_improve_modularity(spark, sample_dir):
    flights = read_flights(spark, sample_dir)
    membership = {
        row.airport: row.community
        for row in detect_airport_communities(flights).collect()
    }
    pair_weights, volume = Counter(), Counter()
    for source, target, weight in collect_rows(build_route_edges(flights)):
        for a, b in [
            (membership[source], membership[target]),
            (membership[target], membership[source]),
        ]:
            pair_weights[a, b] += weight
            volume[a] += weight

    def modularity_term(a, b):
        return (
            pair_weights[a, b] / volume.total()
            - volume[a] * volume[b] / volume.total() ** 2
        )

    assert sum(modularity_term(community, community) for community in volume) > 0.25
    assert all(modularity_term(a, b) <= 0 for a, b in combinations(volume, 2))


def test_offsets_match_applying_constraints_sequentially(spark):
    rng = random.Random(6)
    constraints = [
        (rank, *rng.sample(range(60), 2), rng.randint(-99, 99)) for rank in range(75)
    ]
    components = {
        node: {node: 0} for constraint in constraints for node in constraint[1:3]
    }
    for _, source, target, shift in constraints:
        if target not in components[source]:
            delta = components[source][source] + shift - components[target][target]
            merged = components[source] | {
                node: value + delta for node, value in components[target].items()
            }
            components |= dict.fromkeys(merged, merged)

    constraints_df = spark.createDataFrame(
        constraints, ["rank", "source", "target", "shift"]
    )
    actual = collect_rows(resolve_offsets(constraints_df))
    assert sorted(node for node, _, _ in actual) == sorted(components)
    assert len({root for _, root, _ in actual}) == len(
        set(map(min, components.values()))
    )
    assert all(
        offset == components[node][node] - components[node][root]
        for node, root, offset in actual
    )


def test_clock_offsets_use_majority_vote_and_handle_overnight_flights(spark):
    rows = records(
        "Origin Dest CRSDepTime CRSArrTime CRSElapsedTime",
        *[("LAS", "JFK", 2300, 700, 300)] * 3,
        ("JFK", "LAS", 800, 1100, 300),
        ("LAS", "DEN", 800, 1100, 120),
        ("DEN", "LAS", 800, 1100, 0),
        ("X", "Y", 800, 900, 60),
    )
    assert_rows(
        infer_airport_clock_offsets(create_flights_df(spark, rows)),
        [("JFK", 0, 4, 1), ("LAS", -180, 5, 1), ("DEN", -120, 1, 0)]
        + [("X", None, 1, None), ("Y", None, 1, None)],
    )
