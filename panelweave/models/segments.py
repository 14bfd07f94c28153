"""Cluster households into segments with similar hardships."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelweave.analysis.households import HARDSHIPS
from panelweave.runtime import checkpointed, collect_small, local_table
from panelweave.spec import HOUSEHOLD_YEAR

SEGMENT_COUNT = 5

_PATTERN_COUNT = 2 ** len(HARDSHIPS)
_NUM_RESTARTS = 50


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments per household-year, and the size and centroid of each segment."""

    members: DataFrame
    segments: DataFrame


def living_condition_segments(
    household_survey: DataFrame, k: int = SEGMENT_COUNT, seed: int = 42
) -> Segmentation:
    """Cluster household-years with k-means on nine hardship flags. Segment 0 is the least deprived.

    Nine binary flags allow only 512 patterns. Spark counts each pattern, and k-means runs on the
    driver with the counts as weights, which is equivalent to clustering all records.
    """
    bitmask_expr = " + ".join(
        f"{flag} * {2**bit}" for bit, flag in enumerate(HARDSHIPS.values())
    )
    records = checkpointed(
        household_survey.selectExpr(*HOUSEHOLD_YEAR, f"{bitmask_expr} AS pattern")
    )
    pattern_counts = collect_small(
        records.groupBy("pattern").count(), "the patterns", _PATTERN_COUNT
    )
    patterns, counts = np.array(sorted(pattern_counts), dtype=np.int64).reshape(-1, 2).T
    points = (patterns[:, None] >> np.arange(len(HARDSHIPS)) & 1).astype(float)

    centroids = points if len(points) <= k else _fit_kmeans(points, counts, k, seed)
    centroids = centroids[np.argsort(centroids.sum(axis=1), kind="stable")]
    segment_by_pattern = np.zeros(_PATTERN_COUNT, dtype=int)
    if len(points):
        segment_by_pattern[patterns] = _squared_distances(points, centroids).argmin(
            axis=1
        )

    members = records.selectExpr(
        *HOUSEHOLD_YEAR,
        "bit_count(pattern) AS n_hardships",
        f"array({', '.join(map(str, segment_by_pattern))})[pattern] AS segment",
    )
    segments = local_table(
        household_survey.sparkSession,
        (
            (
                segment,
                int(counts[segment_by_pattern[patterns] == segment].sum()),
                *centroid.tolist(),
            )
            for segment, centroid in enumerate(centroids)
        ),
        ", ".join(
            ["segment int", "n_records long", *(f"{name} double" for name in HARDSHIPS)]
        ),
    )
    return Segmentation(members, segments)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run Lloyd's algorithm from several k-means++ starts and return the lowest-inertia centroids."""
    rng = np.random.default_rng(seed)
    runs = (
        _run_lloyd(points, weights, _init_centroids(points, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    )
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    indices = []
    sampling_weights = weights.astype(float)
    for _ in range(k):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    inertia = np.inf
    while True:
        distances = _squared_distances(points, centroids)
        min_distances = distances.min(axis=1)
        membership = (
            distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        ) * weights
        cluster_weights = membership.sum(axis=1)
        if not cluster_weights.all():
            centroids[cluster_weights.argmin()] = points[min_distances.argmax()]
        elif weights @ min_distances < inertia:
            inertia = weights @ min_distances
            centroids = membership @ points / cluster_weights[:, None]
        else:
            return centroids
