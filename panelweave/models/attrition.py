"""Predict which households drop out of the panel next year, as a basis for non-response weights."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.analysis.households import HAS_JOINED, HAS_LEFT
from panelweave.functions.sql import parse_exprs
from panelweave.functions.waves import WAVE_SPAN, YEAR_OF_WAVE
from panelweave.models.features import (
    LIVING_CONDITIONS,
    bounded_features,
    with_features,
)
from panelweave.operators.columns import mask_incomparable
from panelweave.spec import HOUSEHOLD_YEAR, PanelSpec

LAST_TRAINING_YEAR = 2017

# A model trained only on dropouts predicts 1, which would make a retained household's weight infinite.
MAX_DROPOUT_PROBABILITY = 1 - 1e-9

FEATURES = {
    **LIVING_CONDITIONS,
    **bounded_features("head_age", "head_age", 15, 110),
    "size": "least(coalesce(n_members, 0), 8)",
    "someone_joined": "coalesce(n_joined, 0) > 0",
    "someone_left": "coalesce(n_left, 0) > 0",
}

_EXAMPLE_COLUMNS = ("household_id", "survey_year", "wave", "dropped_out")


def build_attrition_examples(
    roster: DataFrame, household_survey: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Build one example per household and year, from the latest wave that also covers the next year.

    Features come from that year alone and include no weight or id.
    """
    latest_wave = (
        "max(wave) OVER (PARTITION BY household_id, survey_year) AS newest_wave"
    )
    return _with_visit_features(
        _label_dropouts(household_survey)
        .selectExpr("*", latest_wave)
        .where("wave = newest_wave"),
        roster,
        spec,
    )


def nonresponse_weights(
    model: PipelineModel | None,
    roster: DataFrame,
    household_survey: DataFrame,
    spec: PanelSpec,
) -> DataFrame:
    """Score every wave's visits and apply inverse probability weighting to retained households."""
    examples = _with_visit_features(_label_dropouts(household_survey), roster, spec)
    scored = predict_attrition(model, examples, "base_weight").selectExpr(
        *HOUSEHOLD_YEAR,
        "NOT dropped_out AS stayed",
        f"least(probability, {MAX_DROPOUT_PROBABILITY}D) AS probability",
        "base_weight",
    )
    factors = scored.selectExpr(
        "*", "IF(stayed, 1 / (1 - probability), NULL) AS factor"
    )
    return factors.selectExpr("*", "base_weight * factor AS adjusted_weight")


def weight_report(weights: DataFrame) -> DataFrame:
    """Report total and retained households, and the sum and maximum of their factors, per wave and year."""
    counts = "count(*) AS n_households", "count_if(stayed) AS n_stayers"
    factors = "sum(factor) AS factor_sum", "max(factor) AS factor_max"
    return weights.groupBy("wave", "survey_year").agg(*parse_exprs(*counts, *factors))


def fit_attrition(training: DataFrame) -> PipelineModel | None:
    """Fit a lightly regularised logistic regression, or return None if there are no examples."""
    if training.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=0.01, tol=1e-4, probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(
        training.selectExpr("*", "double(dropped_out) AS label")
    )


def predict_attrition(
    model: PipelineModel | None, examples: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Predict each example's dropout ``probability``, defaulting to 0.5 if there is no model."""
    if model is None:
        return examples.select(
            *_EXAMPLE_COLUMNS, *passthrough_cols, F.lit(0.5).alias("probability")
        )
    probability = vector_to_array("chances")[1].alias("probability")
    return model.transform(examples).select(
        *_EXAMPLE_COLUMNS, *passthrough_cols, probability
    )


def evaluate_attrition(predictions: DataFrame) -> DataFrame:
    """Return one row with the actual and predicted dropout rates, Brier score and ROC AUC.

    For the AUC, probabilities that agree to four decimals count as tied.
    """
    bins = predictions.groupBy(*parse_exprs("floor(probability * 10000) AS level")).agg(
        *parse_exprs(
            "count_if(dropped_out) AS lost",
            "count_if(NOT dropped_out) AS kept",
            "sum(probability) AS expected",
            "sum(pow(probability - int(dropped_out), 2)) AS squared_error",
        )
    )
    ranked = bins.selectExpr(
        "*", "sum(kept) OVER (ORDER BY level) - kept / 2 AS kept_below"
    )
    return ranked.selectExpr(
        "coalesce(sum(lost + kept), 0) AS n_examples",
        "sum(lost) / sum(lost + kept) AS true_rate",
        "sum(expected) / sum(lost + kept) AS mean_probability",
        "sum(squared_error) / sum(lost + kept) AS brier_score",
        "try_divide(sum(lost * kept_below), double(sum(lost)) * sum(kept)) AS area_under_roc",
    )


def _label_dropouts(household_survey: DataFrame) -> DataFrame:
    """Label records ``dropped_out`` if the next year's record is missing. Excludes each wave's final year."""
    next_year = (
        "lead(survey_year) OVER (PARTITION BY household_id, wave ORDER BY survey_year)"
    )
    return (
        household_survey.repartition("household_id")
        .selectExpr("*", f"NOT ({next_year} <=> survey_year + 1) AS dropped_out")
        .where(f"{YEAR_OF_WAVE} BETWEEN 1 AND {WAVE_SPAN - 1}")
    )


def _with_visit_features(
    visits: DataFrame, roster: DataFrame, spec: PanelSpec
) -> DataFrame:
    member_stats = (
        mask_incomparable(roster, "age", spec.banded_age_waves)
        .groupBy(*HOUSEHOLD_YEAR)
        .agg(
            *parse_exprs(
                f"count_if(NOT {HAS_LEFT}) AS n_members",
                f"count_if({HAS_LEFT}) AS n_left",
                f"count_if({HAS_JOINED}) AS n_joined",
                "avg(age) FILTER (WHERE tie_to_head = 1) AS head_age",
                "avg(weight) FILTER (WHERE weight > 0) AS base_weight",
            )
        )
    )
    return with_features(
        visits.join(member_stats, list(HOUSEHOLD_YEAR), "left"),
        (*_EXAMPLE_COLUMNS, "base_weight"),
        FEATURES,
    )
