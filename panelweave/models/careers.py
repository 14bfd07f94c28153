"""Find typical careers by clustering people's monthly activity sequences.

Two sequences are compared by the time they spend in each activity in each quarter of their length:
the Euclidean distance between state distributions of Studer and Ritschard (2016). This distinguishes
"school, then work" from "work, then school". Unlike an edit distance it maps each sequence to a feature
vector, so k-means applies and no pairwise comparison is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from panelweave.analysis.labour import ACTIVITIES, MONTHS
from panelweave.functions.sql import parse_exprs, literal
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import checkpointed

CAREER_COUNT = 10
PHASES = 4

# A sequence has one character per observed month: the activity's code, or ? for an unlisted one.
_STATES = {**{str(code): name for code, name in ACTIVITIES.items()}, "?": "unlisted"}


@dataclass(frozen=True)
class CareerClusters:
    """Career cluster assignments per person and wave, and each cluster's size and most typical sequence."""

    people: DataFrame
    types: DataFrame


def activity_sequences(person_survey: DataFrame) -> DataFrame:
    """Concatenate observed months in order into a ``sequence`` per wave and person, dropping empty sequences."""
    activity_codes = ", ".join(map(str, ACTIVITIES))
    months = ", ".join(
        f"CASE WHEN {month} IN ({activity_codes}) THEN string({month}) WHEN {month} IS NOT NULL THEN '?' END"
        for month in MONTHS
    )
    return (
        person_survey.selectExpr("*", f"concat_ws('', {months}) AS months")
        .groupBy("wave", "individual_id")
        .agg(
            *parse_exprs(
                "listagg(months, '') WITHIN GROUP (ORDER BY survey_year) AS sequence"
            )
        )
        .where("sequence != ''")
    )


def cluster_careers(
    sequences: DataFrame, n_clusters: int = CAREER_COUNT, seed: int = 42
) -> CareerClusters:
    """Cluster :func:`activity_sequences` into at most ``n_clusters`` careers.

    Identical sequences are clustered as one weighted point. ``distance`` is measured to the cluster centroid.
    """
    people = checkpointed(sequences)
    sequence_counts = people.groupBy("sequence").agg(
        *parse_exprs("count(*) AS n_people")
    )
    points = checkpointed(
        sequence_counts.selectExpr("*", f"{_time_shares('sequence')} AS features")
    )
    assigned = checkpointed(
        _assign_nearest_centroid(points, _fit_centroids(points, n_clusters, seed))
    )
    cluster_summary = assigned.groupBy("career", "career_label").agg(
        *parse_exprs(
            "sum(n_people) AS n_people",
            "sum(n_people * distance) / sum(n_people) AS mean_distance",
            "min(struct(distance, -n_people, sequence)).sequence AS typical_sequence",
        )
    )
    return CareerClusters(
        null_safe_join(people, assigned.drop("n_people"), ["sequence"]), cluster_summary
    )


def _time_shares(sequence: str) -> str:
    """Build a SQL array of the share of time spent in each state in each phase.

    Each month is first repeated once per phase, so that any length divides into equal phases.
    """
    upsampled = f"regexp_replace({sequence}, '(.)', '{'$1' * PHASES}')"
    size = f"length({sequence})"
    shares = (
        f"1 - length(replace(substr({upsampled}, {phase} * {size} + 1, {size}), '{state}')) / {size}"
        for phase in range(PHASES)
        for state in _STATES
    )
    return f"array({', '.join(shares)})"


def _fit_centroids(points: DataFrame, n_clusters: int, seed: int) -> list[np.ndarray]:
    first_rows = points.select("features").take(n_clusters + 1)
    if len(first_rows) <= n_clusters:
        centroids = [np.array(row.features) for row in first_rows] or [
            np.zeros(PHASES * len(_STATES))
        ]
    else:
        vectors = points.withColumn("features", array_to_vector("features"))
        centroids = (
            KMeans(k=n_clusters, seed=seed, weightCol="n_people")
            .fit(vectors)
            .clusterCenters()
        )
    return sorted(centroids, key=lambda centroid: (-centroid).tolist())


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[np.ndarray]
) -> DataFrame:
    def build_candidate_expr(career: int, centroid: np.ndarray) -> str:
        coordinates = ", ".join(f"{value!r}D" for value in centroid.tolist())
        squared_diffs = (
            f"zip_with(features, array({coordinates}), (x, y) -> (x - y) * (x - y))"
        )
        distance = (
            f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
        )
        return f"struct({distance} AS distance, {career} AS career, {literal(_format_career_label(centroid))} AS label)"

    candidates = ", ".join(
        build_candidate_expr(career, centroid)
        for career, centroid in enumerate(centroids)
    )
    return points.selectExpr("*", f"array_min(array({candidates})) AS best").selectExpr(
        "sequence",
        "n_people",
        "best.career",
        "best.label AS career_label",
        "best.distance",
    )


def _format_career_label(centroid: np.ndarray) -> str:
    """The main activity of each phase, such as ``studying → full-time employee``."""
    names = list(_STATES.values())
    dominant_states = centroid.reshape(PHASES, len(names)).argmax(axis=1)
    return " → ".join(names[state] for state, _ in groupby(dominant_states))
