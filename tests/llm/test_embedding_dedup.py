"""Test the embedding range join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from panelweave.llm import embedding_dedup, queries
from panelweave.llm.embedding_dedup import find_near_duplicate_vectors
from panelweave.runtime import local_table
from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = np.array(reference_component_ids(ids.tolist(), adjacency))
    return zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
        (ids == component_ids).tolist(),
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(3, 0.99), (6, 0.93), (64, 0.3)]
)
def test_partitioned_join_finds_each_pair_exactly_once(spark, dimensions, min_cosine):
    random = np.random.default_rng(dimensions)
    base_vectors = random.normal(size=(500, dimensions))
    dense_cluster = base_vectors[0] + random.normal(scale=0.01, size=(250, dimensions))
    vectors = np.vstack(
        [base_vectors, dense_cluster, base_vectors[:30], 3 * base_vectors[:30]]
    ).tolist()
    ids = random.permutation(len(vectors)).tolist()
    labels = random.choice([1, 1, 1, 2], len(vectors)).tolist()
    rows = list(zip(ids, vectors, labels))
    result_df = find_near_duplicate_vectors(
        local_table(spark, rows, SCHEMA), min_cosine, cell_vectors=40, tile_vectors=60
    )
    assert_rows_equal(result_df, brute_force_dedup(rows, min_cosine))


def test_vectors_are_assigned_only_to_nearby_cells(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 3)).tolist()
    vectors_df = local_table(spark, [(0, vector, 1) for vector in vectors], SCHEMA)
    assignments = embedding_dedup._place(
        vectors_df, radius=0.05, cell_vectors=25, max_pivots=100
    ).collect()
    assert len({row.cells[0] for row in assignments}) == 40
    assert 1 < np.mean([len(row.cells) for row in assignments]) < 2


def test_each_label_is_partitioned_by_its_own_pivots(spark):
    random = np.random.default_rng(1)
    clusters = np.eye(3)[:, None] + random.normal(scale=0.05, size=(3, 600, 3))
    rows = [
        (0, vector, label)
        for label, cluster in enumerate(clusters.tolist())
        for vector in cluster
    ]
    assignments_df = embedding_dedup._place(
        local_table(spark, rows, SCHEMA), radius=0.002, cell_vectors=30, max_pivots=100
    )
    cell_counts = (
        assignments_df.selectExpr("label", "cells[0] AS home")
        .groupBy("label", "home")
        .count()
        .collect()
    )
    assert len(cell_counts) == 60
    assert max(row["count"] for row in cell_counts) < 150


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    cases = [
        ((3, [1.0, 1.0], 1), (3, 3, 2, False)),
        ((3, [1.0, 1.0], 1), (3, 3, 2, False)),
        ((2, [1e300, 1e300], 1), (2, 3, 2, True)),
        ((4, [1e-300, 1e-300], 1), (4, 3, 2, False)),
        ((4, [-1.0, 1.0], 1), (4, 0, 4, True)),
        ((5, [1.0, 1.0, 0.0], 1), (5, 0, 5, True)),
        ((6, [1.0, 1.0], None), (6, 0, 6, True)),
        ((7, [1.0, 1.0], None), (7, 0, 7, True)),
        ((None, [1.0, 1.0], 1), (None, 0, None, True)),
        ((10, [0.0, 1.0], 3), (10, 1, 10, True)),
        ((11, [-0.0, 1.0], 3), (11, 1, 10, False)),
        # The second vector has norm 100, so this pair's cosine similarity is exactly the threshold.
        ((8, [1.0, 0.0, 0.0, 0.0, 0.0], 2), (8, 1, 8, True)),
        ((9, [93.0, 35.0, 11.0, 2.0, 1.0], 2), (9, 1, 8, False)),
    ]
    vectors_df = with_conflicting_columns(
        local_table(spark, rows + [row for row, _ in cases], SCHEMA)
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, cell_vectors=1),
        expected + [result for _, result in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(local_table(spark, [], SCHEMA)).isEmpty()


def test_duplicates_report_matches_brute_force_on_sample(spark, sample):
    rows = (
        queries.read_table(spark, sample, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert_rows_equal(
        queries.embedding_duplicates(spark, sample), brute_force_dedup(rows, 0.93)
    )
