"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration ends with a checkpoint, so query plans stay small and losing an executor costs at
most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import checkpointed

# Target number of edges that a task contracts in memory per batch.
BATCH_EDGES = 250_000


def connected_components(
    input_edges: DataFrame, batch_size: int = BATCH_EDGES
) -> DataFrame:
    """Label each ``node`` connected to another node with a representative of its ``component``.

    ``input_edges`` has two string or integer columns. The graph is contracted until no edges remain:
    each iteration assigns pseudo-random ranks to the nodes and merges each node into the lowest-ranked
    node reachable within any single batch of about ``batch_size`` edges. Regardless of batching, an
    iteration is expected to remove at least a quarter of the nodes, so the edges of a high-degree
    node never need to be collected in one task.
    """
    edges = checkpointed(_normalize_edges(input_edges.toDF("a", "b")))
    node_type = edges.schema["a"].dataType.simpleString()
    merge_history: list[DataFrame] = []
    while n_edges := edges.count():
        rank_exprs = (
            f"xxhash64({endpoint}, {len(merge_history)}) AS rank_{endpoint}"
            for endpoint in "ab"
        )
        leaders = checkpointed(
            edges.coalesce(math.ceil(n_edges / batch_size))
            .selectExpr("a", "b", *rank_exprs)
            .mapInPandas(
                lambda batches: map(_find_batch_roots, _rebatch(batches, batch_size)),
                f"node {node_type}, leader {node_type}, rank long",
            )
            .groupBy("node")
            .agg(*parse_exprs("min(struct(rank, leader)).leader AS leader"))
        )
        for endpoint in "ab":
            joined = null_safe_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = checkpointed(_normalize_edges(edges))
        merge_history.append(leaders)

    labels = merge_history.pop() if merge_history else edges
    while merge_history:
        resolved = null_safe_join(
            merge_history.pop(), labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = checkpointed(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels.toDF("node", "component")


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``a``-``b`` into the union-find forest ``roots`` and return each node's smallest reachable node."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest directed ``distance`` from each ``source`` to every other reachable ``target``.

    Uses path doubling: once all pairs up to distance d are known, extending those at exactly d by all
    known pairs yields all pairs up to 2d. Cycles add no new pairs, so they do not prevent termination.
    """
    pair_cols = ["source", "target"]
    direct_edges = edges.toDF(*pair_cols).where("source != target").distinct()
    paths = new_paths = checkpointed(direct_edges.selectExpr("*", "1 AS distance"))
    max_distance = 1
    while not (frontier := new_paths.where(f"distance = {max_distance}")).isEmpty():
        segments = frontier.selectExpr("source", "target AS via"), paths.toDF(
            "via", "target", "rest"
        )
        extended = (
            null_safe_join(*segments, ["via"])
            .where("source != target")
            .groupBy(*pair_cols)
            .agg(*parse_exprs(f"{max_distance} + min(rest) AS distance"))
        )
        new_paths = checkpointed(extended.join(paths, pair_cols, "left_anti"))
        paths = paths.union(new_paths)
        max_distance = 2 * max_distance
    return paths


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _rebatch(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_batch_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node it is connected to within a batch of edges."""
    endpoints = pd.DataFrame(
        {"node": np.r_[edges.a, edges.b], "rank": np.r_[edges.rank_a, edges.rank_b]}
    )
    nodes = endpoints.drop_duplicates("node").sort_values(
        ["rank", "node"], ignore_index=True
    )
    a, b = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
    roots = merge_roots(np.arange(len(nodes)), a, b)
    return nodes.assign(
        leader=nodes.node.to_numpy()[roots], rank=nodes["rank"].to_numpy()[roots]
    )
