"""An interpretable quality classifier based on a sparse rule ensemble.

Each root-to-node path in a shallow random forest is a rule: a conjunction of thresholds on statistics.
A lasso logistic regression fits the rule weights and shrinks most to zero (Friedman and Popescu,
"Predictive learning via rule ensembles", 2008). The remaining rules compile to one column expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelweave.functions.sql import identifier
from panelweave.llm.frames import checkpoint_frame
from panelweave.llm.text_statistics import STATISTICS

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.3

_ROWS_PER_TASK = 10_000
_MIN_LEAF_ROWS = 3
_LASSO_ITERATIONS = 50

# Matches a branch in a Spark tree's debug string, where indentation indicates depth.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of all matching rules.

    Each rule is a Spark SQL predicate on the statistics columns.
    """

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as a column expression. Rules on null statistics do not match."""
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )


def fit_rule_ensemble(
    training_df: DataFrame,
    label: str = "quality",
    statistics: Sequence[str] = tuple(STATISTICS),
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 20,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_rows`` rows with ``statistics`` columns and a 0/1 ``label``.

    Rows are sampled by hash. Rows with nulls or other labels are dropped, and the rest are deduplicated
    on statistics and label so that a large group of duplicates cannot dominate. Unless both classes
    are present, the model has no rules and always predicts the smoothed fraction of positive rows.
    """
    feature_cols = list(map(identifier, statistics))
    labelled_df = training_df.select(
        *feature_cols, F.col(identifier(label)).cast("double").alias("label")
    )
    valid_df = labelled_df.dropna().where("label IN (0, 1)").distinct()
    sample_df = checkpoint_frame(
        valid_df.orderBy(F.xxhash64(*feature_cols, "label")).limit(max_rows)
    )
    n_rows, n_positive = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    baseline_model = RuleEnsemble(
        math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
    )
    if n_positive in (0, n_rows):
        return baseline_model
    sample_df = checkpoint_frame(
        sample_df.repartition(math.ceil(n_rows / _ROWS_PER_TASK)).sortWithinPartitions(
            *feature_cols, "label"
        )
    )

    def assemble_features(expressions: Sequence[str]) -> DataFrame:
        feature_array = F.expr(
            f"array({', '.join(f'double({expr})' for expr in expressions)})"
        )
        return sample_df.select(
            "label", array_to_vector(feature_array).alias("features")
        )

    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=_MIN_LEAF_ROWS,
        maxBins=128,
        seed=0,
    ).fit(assemble_features(feature_cols))
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in extract_tree_rules(tree.toDebugString, feature_cols)
        }
    )
    if not rules:
        return baseline_model
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=l1_penalty,
        standardization=False,
        maxIter=_LASSO_ITERATIONS,
        tol=1e-4,
    ).fit(assemble_features(rules))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    features_df: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= min_score``) to a DataFrame of statistics.

    Rows are scored independently, so duplicates get the same score. Null and empty texts are scored
    normally, with all statistics equal to 0.
    """
    scored_df = features_df.withColumn("score", model.probability())
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def extract_tree_rules(debug_string: str, feature_cols: Sequence[str]) -> Iterator[str]:
    """Yield the path predicate for each node in a tree's debug string, keeping only the tightest bounds."""
    path: list[tuple[int, str, float]] = []
    for indent, feature_index, comparison, threshold in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = [split for split in path if split[0] < len(indent)]
        path.append(
            (
                len(indent),
                f"{feature_cols[int(feature_index)]} {comparison}",
                float(threshold),
            )
        )
        # For the same feature and comparison operator, the deeper split always has the tighter bound.
        bounds = {condition: value for _, condition, value in path}
        yield " AND ".join(
            f"{condition} {value!r}D" for condition, value in sorted(bounds.items())
        )
