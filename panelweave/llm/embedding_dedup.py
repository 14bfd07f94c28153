"""Find near-duplicate vectors with an exact range join on cosine similarity.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance (the radius).
Each label's vectors are partitioned into Voronoi cells by nearest pivot. A vector is also replicated to
every higher-numbered cell where the triangle inequality cannot rule out a neighbour, so each matching
pair is compared in exactly one cell and the cells can be joined independently.

Each cell is joined in tiles of bounded size, which spreads skewed cells across tasks. A tile emits a count
and one edge per vector rather than all pairs. How much the pivots prune depends on the data: uniformly
distributed high-dimensional vectors are replicated to most cells, a cost that no exact join can avoid.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.functions.sql import parse_exprs
from panelweave.llm.frames import (
    WorkerCachedObject,
    checkpoint_frame,
    with_batch_columns,
)
from panelweave.operators.graphs import connected_components, merge_roots
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import broadcast_if_small

MIN_COSINE = 0.93
CELL_VECTORS = 1000
TILE_VECTORS = 2048

# Pivots for all labels are broadcast together, using up to 32 KB per dimension.
MAX_PIVOTS = 4096

# Ensures rounding errors can only cause extra replication, never a missed pair.
_TOLERANCE = 1e-6
_BLOCK_ROWS = 256

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_vectors: int = CELL_VECTORS,
    tile_vectors: int = TILE_VECTORS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of other directly linked rows), ``component_id``
    (smallest id in its connected component) and ``kept`` (whether that id is its own). One in every
    ``cell_vectors`` distinct vectors is sampled as a pivot for its label, up to ``max_pivots`` in total, and
    each tile has about ``tile_vectors`` vectors per side. These three parameters do not affect the result.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows link to
    each other, a shared id alone does not create a link, and empty input returns an empty result.
    """
    rows = embeddings.selectExpr(
        "vec_id", "label", f"if({_IS_VALID_VECTOR}, embedding, NULL) AS embedding"
    )
    # Join results back to the input rows on this digest to avoid shuffling the vectors with them.
    rows = rows.withColumn("digest", F.expr("unhex(sha2(string(embedding), 256))"))
    points = checkpoint_frame(
        rows.where("embedding IS NOT NULL")
        .groupBy("label", "digest", "embedding")
        .agg(*parse_exprs("count(*) AS copies", "min(vec_id) AS first_id"))
        .withColumn("point", F.monotonically_increasing_id())
    )

    def process_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        *_, low, high = key
        return _join_tile(tile, low.as_py(), high.as_py(), min_cosine)

    assigned_points = checkpoint_frame(
        _place(points, math.sqrt(max(2 - 2 * min_cosine, 0)), cell_vectors, max_pivots)
    )
    tiles = _build_tiles(assigned_points, tile_vectors).groupBy(
        "label", "dimensions", "cell", "low", "high"
    )
    matches = checkpoint_frame(
        tiles.applyInArrow(process_tile, "point long, n_links long, leader long")
    )

    degrees = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.select("point", "leader")).toDF(
        "point", "component"
    )
    clustered = (
        points.drop("embedding")
        .join(degrees, "point", "left")
        .join(components, "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return null_safe_join(
        rows,
        null_safe_join(clustered, component_ids, ["component"]),
        ["label", "digest"],
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "bigint(coalesce(component_id, vec_id)) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _place(
    points: DataFrame, radius: float, cell_vectors: int, max_pivots: int
) -> DataFrame:
    """Add ``cells``: each point's primary cell, followed by the cells it is replicated to."""
    n_pivots = min(math.ceil(points.count() / cell_vectors), max_pivots)
    inputs = F.xxhash64("label"), F.col("embedding")
    samples = defaultdict(list)
    for label, vector in (
        points.orderBy(F.xxhash64("label", "embedding")).select(*inputs).take(n_pivots)
    ):
        samples[label, len(vector)].append(vector)
    centres = {
        group_key: _l2_normalise(np.array(vectors, np.float64))
        for group_key, vectors in samples.items()
    }
    pivots = WorkerCachedObject(points.sparkSession, dict, centres)
    return with_batch_columns(
        points, partial(_assign_cells, pivots, radius), "cells array<int>", *inputs
    )


def _build_tiles(assigned_points: DataFrame, tile_vectors: int) -> DataFrame:
    """Slice each cell (primary points first, then replicas) and pair slices into tiles, skipping replica-only pairs."""
    cell_keys = ["label", "dimensions", "cell"]
    members = assigned_points.selectExpr(
        "*", "size(embedding) AS dimensions", "posexplode(cells) AS (visit, cell)"
    )
    slice_counts = members.groupBy(*cell_keys).agg(
        *parse_exprs(
            f"ceil(count_if(visit = 0) / {tile_vectors}) AS n_home",
            f"ceil(count_if(visit > 0) / {tile_vectors}) AS n_away",
        )
    )
    sliced = null_safe_join(
        members, broadcast_if_small(slice_counts.where("n_home > 0")), cell_keys
    ).selectExpr(
        "*",
        "if(visit = 0, pmod(xxhash64(point), n_home), n_home + pmod(xxhash64(point), n_away)) AS slice",
        "explode(sequence(0, if(visit = 0, n_home + n_away, n_home) - 1)) AS other",
    )
    return sliced.selectExpr(
        *cell_keys,
        "least(slice, other) AS low",
        "greatest(slice, other) AS high",
        "slice",
        "point",
        "copies",
        "embedding",
    )


def _assign_cells(
    pivots: WorkerCachedObject[dict[tuple[int, int], np.ndarray]],
    radius: float,
    labels: pa.Array,
    vectors: pa.ListArray,
) -> list[list[list[int]]]:
    """Assign each vector to cells using the pivots for its label and dimension, or to cell 0 if there are none."""
    cells = [[0] for _ in range(len(vectors))]
    rows_by_group = defaultdict(list)
    for row, group_key in enumerate(
        zip(labels.to_pylist(), vectors.value_lengths().to_pylist(), strict=True)
    ):
        if group_key in pivots.get():
            rows_by_group[group_key].append(row)
    for group_key, rows in rows_by_group.items():
        centres = pivots.get()[group_key]
        for block in np.array_split(rows, math.ceil(len(rows) / _BLOCK_ROWS)):
            dists = _pairwise_distances(
                _l2_normalise(_to_matrix(vectors.take(block))), centres
            )
            nearest = dists.argmin(axis=1)
            min_dist = dists.min(axis=1, keepdims=True)
            # Triangle inequality: a neighbour is within the radius and no farther from its pivot than from this vector's.
            cell_mask = dists - min_dist <= 2 * radius + _TOLERANCE
            # Tighter Euclidean bound: the hyperplane bisecting the two pivots must be within the radius.
            cell_mask &= (
                dists**2 - min_dist**2
                <= 2 * radius * _pairwise_distances(centres[nearest], centres)
                + _TOLERANCE
            )
            cell_mask &= np.arange(len(centres)) >= nearest[:, None]
            for row, row_mask in zip(block, cell_mask, strict=True):
                cells[row] = np.flatnonzero(row_mask).tolist()
    return [cells]


def _join_tile(tile: pa.Table, low: int, high: int, min_cosine: float) -> pa.Table:
    """Return the linked row count and local component root for each point with links in the tile."""
    vectors = _rescale_vectors(_to_matrix(tile["embedding"].combine_chunks()))
    norms = np.linalg.norm(vectors, axis=1)
    points, copies, slices = (
        tile[name].to_numpy() for name in ("point", "copies", "slice")
    )
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)
    right_vectors = vectors[right].T
    n_links = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    for start in range(0, len(left), _BLOCK_ROWS):
        block = left[start : start + _BLOCK_ROWS]
        is_match = (
            vectors[block] @ right_vectors / np.outer(norms[block], norms[right])
            >= min_cosine
        )
        if low == high:
            is_match &= block[:, None] < right
        block_indices, right_indices = np.nonzero(is_match)
        src = block[block_indices]
        dst = right[right_indices]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = merge_roots(roots, src, dst)
    return pa.table(
        {"point": points, "n_links": n_links, "leader": points[roots]}
    ).filter(n_links > 0)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors so that squaring cannot overflow, using powers of two to preserve precision."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_dists = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))
