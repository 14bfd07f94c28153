"""Test text statistics against hand-computed values, and evaluate the rule ensemble on held-out rows."""

from random import Random

import pytest

from panelweave.llm import queries
from panelweave.llm.quality import (
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    extract_tree_rules,
)
from panelweave.llm.text_statistics import STATISTICS, with_statistics
from panelweave.runtime import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 1 <= 0.5)
   If (feature 1 <= 2.5E-4)
    Predict: 0.0
   Else (feature 1 > 2.5E-4)
    Predict: 1.0
  Else (feature 1 > 0.5)
   Predict: 0.0
"""


def test_statistics_for_short_empty_and_null_texts(spark):
    text = "Éa b, 12#\n\nÉa b, 12#\nlonger."
    stats_df = with_statistics(
        with_conflicting_columns(documents(spark, enumerate([None, text, "", text]), 1))
    )
    expected = (
        7.0,
        3.0,
        7 / 3,
        12 / 21,
        4 / 21,
        2 / 21,
        2 / 12,
        3 / 7,
        4 / 7,
        2 / 7,
        4 / 7,
        2 / 7,
        1 / 5,
        1 / 3,
    )
    assert_rows_equal(
        stats_df.select(*STATISTICS), [expected, (0.0,) * len(STATISTICS)] * 2
    )


def test_extracts_one_rule_per_tree_path():
    expected_rules = [
        "b <= 0.5D",
        "b <= 0.00025D",
        "b <= 0.5D AND b > 0.00025D",
        "b > 0.5D",
    ]
    assert list(extract_tree_rules(TREE_DEBUG_STRING, ["a", "b"])) == expected_rules


def test_learns_conjunction_with_few_rules_and_scores_without_python_workers(spark):
    random = Random(1)
    points = [(random.random(), random.random(), random.random()) for _ in range(3000)]
    rows = [(a, b, c, int(a > 0.3 and b < 0.6)) for a, b, c in points]
    schema = "a double, b double, c double, quality int"
    invalid_rows = [(None, 0.1, 0.1, 1), (0.9, 0.1, 0.1, None), (0.9, 0.1, 0.1, 7)]
    model = fit_rule_ensemble(
        local_table(spark, rows[:2000] + invalid_rows, schema),
        statistics="abc",
        max_rows=1500,
    )
    scored_df = score_quality(
        local_table(spark, rows[2000:], schema).repartition(2), model
    )
    assert 0 < len(model.weights) <= 30
    assert not uses_python_workers(scored_df)
    assert scored_df.where("predicted != quality").count() < 30


def test_score_threshold_is_inclusive(spark):
    scored_df = score_quality(
        documents(spark, [(1, "a")]), RuleEnsemble(0.0, {}), min_score=0.5
    )
    assert_rows_equal(scored_df.select("score", "predicted"), [(0.5, 1)])


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [
        ([], [], None),
        (EDGE_CASE_TEXTS, [], 0.5),
        ([*EDGE_CASE_TEXTS, "long " * 200_000], [(3, 1), (3, 1), (4, None)], 2 / 3),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, tmp_path, texts, labels, score
):
    rows = [*enumerate(texts), *((None, text) for text in texts[:4] * 2)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    local_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    report_df = queries.quality_scores(spark, str(tmp_path))
    assert_rows_equal(
        report_df.select("doc_id", "score"), [(doc_id, score) for doc_id, _ in rows]
    )


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    report_df = queries.quality_scores(spark, sample)
    eval_df = report_df.join(queries.read_table(spark, sample, "labels"), "doc_id")
    hits_df = eval_df.where("held_out").selectExpr(
        "quality", "int(predicted = quality) AS hit"
    )
    recall_df = hits_df.groupBy("quality").avg("hit")
    assert min(row[1] for row in recall_df.collect()) > 0.85

    queries.read_table(spark, sample, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mislabelled_df = eval_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    mislabelled_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), report_df.collect())
