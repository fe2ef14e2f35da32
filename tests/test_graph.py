"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter

import pytest

from fleetledger.operators.graph import connected_components, page_rank
from fleetledger.queries.analyses import location_flow_rank
from tests.by_hand import read_rentals
from tests.compare import assert_rows, collect_rows
from tests.tables import EDGE_CASE_TABLES


def _reference_pagerank(weights: dict[tuple, int], damping: float) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def test_connected_components_of_chains_stars_and_loops(spark):
    nodes = [f"n{i}" for i in range(80)] + ["Ａ", "\U0001f697"]
    random.Random(5).shuffle(nodes)
    chain = nodes[:50]
    star = nodes[50:80]
    pair = nodes[80:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    edges_df = spark.createDataFrame(
        [*map(tuple, edges), ("alone", "alone"), ("x", None)], ["a", "b"]
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in sorted(component)[1:]
    ]
    assert_rows(connected_components(edges_df, "a", "b"), expected)


@pytest.mark.parametrize("sources, targets, trips", [(40, 50, 200), (1, 2, 3)])
def test_page_rank_converges_within_tolerance(spark, sources, targets, trips):
    rng = random.Random(6)
    weights = Counter(
        (rng.randrange(sources), rng.randrange(targets)) for _ in range(trips)
    )
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight int",
    )
    scores = dict(collect_rows(page_rank(edges)))
    expected = _reference_pagerank(weights, damping=0.85)
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[node] - expected[node]) for node in expected) <= 1e-9


def test_location_flow_rank(spark, odd_dir):
    routes = [
        (row.pickup, row.drop_off)
        for row in read_rentals(EDGE_CASE_TABLES["rental_transactions"])
    ]
    trips = [route for route in routes if None not in route and route[0] != route[1]]
    departures, arrivals = (
        Counter(trip[endpoint] for trip in trips) for endpoint in (0, 1)
    )
    scores = _reference_pagerank(Counter(trips), damping=0.85)
    expected = [
        (location, departures[location], arrivals[location], score)
        for location, score in scores.items()
    ]
    assert_rows(location_flow_rank(spark, odd_dir), expected)


def test_location_flow_rank_without_trips(spark, empty_dir):
    assert location_flow_rank(spark, empty_dir).isEmpty()
