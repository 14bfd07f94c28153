"""Test connected components and shortest paths against a breadth-first search reference."""

from collections import defaultdict
from random import Random

import pytest

from panelweave.operators.graphs import connected_components, shortest_paths
from panelweave.queries.households import household_lineages
from panelweave.settings import overriding
from tests.support import assert_rows_equal, stated


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    return neighbours


def shortest_distances(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_connected_components(edges):
    neighbours = build_adjacency([*edges, *((b, a) for a, b in edges)])
    unvisited = set(neighbours)
    while unvisited:
        component = frozenset(shortest_distances(neighbours, unvisited.pop()))
        unvisited -= component
        yield component


@pytest.mark.parametrize("edges_per_batch", [10000, 7])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_batch):
    rng = Random(3)
    chain = [f"c{number}" for number in rng.sample(range(150), 150)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("hub", f"s{n}") for n in range(100)),
    ]
    edges += [tuple(f"r{n}" for n in rng.sample(range(150), 2)) for _ in range(70)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], ("alone", "alone"), ("hub", None)], ["x", "y"]
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        labelled_nodes = connected_components(edges_df, edges_per_batch).collect()
    nodes_by_component = build_adjacency(
        (component, node) for node, component in labelled_nodes
    )
    assert set(map(frozenset, nodes_by_component.values())) == set(
        reference_connected_components(edges)
    )
    assert len(labelled_nodes) == len({node for edge in edges for node in edge})


def test_shortest_paths_with_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(40)] + [
        (3, 9),
        (30, 20),
        (5, 5),
        (50, 51),
        (51, 50),
    ]
    neighbours = build_adjacency(edges)
    expected = [
        (a, b, d)
        for a in range(52)
        for b, d in shortest_distances(neighbours, a).items()
        if d
    ]
    assert_rows_equal(
        shortest_paths(spark.createDataFrame(edges * 2, ["x", "y"])), expected
    )


def test_household_lineages(spark, tables):
    memberships = stated(tables, "roster")[["individual_id", "household_id"]].dropna()
    edges = [
        (("person", person), ("home", household))
        for person, household in memberships.itertuples(index=False)
    ]
    expected = []
    for component in reference_connected_components(edges):
        households = [
            node_id for node_type, node_id in component if node_type == "home"
        ]
        expected += [
            (h, min(households), len(households), len(component) - len(households))
            for h in households
        ]
    assert_rows_equal(household_lineages(spark, tables), expected)
