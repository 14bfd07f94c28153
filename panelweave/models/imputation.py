"""Impute household income from living conditions and members' employment."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from panelweave.analysis.labour import (
    FULL_TIME,
    OWN_BUSINESS,
    PART_TIME,
    RETIRED,
    months_in,
)
from panelweave.functions.sql import parse_exprs
from panelweave.models.features import (
    LIVING_CONDITIONS,
    bounded_features,
    with_features,
)
from panelweave.operators.columns import replace_columns
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import broadcast_if_small, checkpointed
from panelweave.spec import HOUSEHOLD_YEAR

_WORK_YEARS = (
    f"({months_in(FULL_TIME, OWN_BUSINESS)} + {months_in(PART_TIME)} / 2) / 12"
)
_PENSION_YEARS = f"{months_in(RETIRED)} / 12"

FEATURES = {
    **LIVING_CONDITIONS,
    "log_adults": "log1p(coalesce(n_adults, 0))",
    "no_answers": "n_adults IS NULL",
    "no_earner": "coalesce(work_years + pension_years = 0, false)",
    "log_earning_years": "ln(coalesce(work_years + pension_years / 2, 0) + 0.1)",
    "pension_share": "coalesce(try_divide(pension_years, work_years + pension_years), 0)",
    **bounded_features("earner_schooling", "earner_schooling", 0, 6),
    **bounded_features("earner_hours", "earner_hours", 1, 97),
    **bounded_features("earner_experience", "earner_experience", 0, 70),
}

# Split by household ID so that no household appears in both the training and test sets.
_ROW_USE_EXPR = r"""CASE WHEN NOT coalesce(hh_income > 0, false) THEN 'imputed'
    WHEN household_id RLIKE r'[05][^0-9]*\z' THEN 'test' ELSE 'train' END"""

# Clamping log income to this bound keeps the predicted income finite and positive.
_LOG_LIMIT = 700


def predict_incomes(person_survey: DataFrame, household_survey: DataFrame) -> DataFrame:
    """Return ``row_use`` and the ``reported`` and ``predicted`` income for each household-year.

    Incomes are nominal, so the linear model predicts only the deviation of log income from
    ``baseline``, the mean over that year's training rows. It is fitted in a single pass using
    the normal equations.
    """
    examples = checkpointed(_build_examples(person_survey, household_survey))
    yearly_baselines = (
        examples.groupBy("survey_year")
        .agg(*parse_exprs("sum(known_log) AS total", "count(known_log) AS n"))
        .selectExpr(
            "survey_year",
            """coalesce(try_divide(total, n), try_divide(sum(total) OVER (), sum(n) OVER ()), 0)
               AS baseline""",
        )
    )
    with_baseline = null_safe_join(
        examples, broadcast_if_small(yearly_baselines), ["survey_year"]
    )
    labelled = with_baseline.selectExpr("*", "known_log - baseline AS label")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    train_df = assembled.where("row_use = 'train'")
    if train_df.where("abs(label) > 1e-9").isEmpty():
        scored = assembled.selectExpr("*", "0D AS prediction")
    else:
        scored = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(assembled)
        )
    log_income = f"greatest(least(baseline + prediction, {_LOG_LIMIT}), -{_LOG_LIMIT})"
    return scored.selectExpr(
        *HOUSEHOLD_YEAR,
        "row_use",
        "reported",
        f"exp({log_income}) AS predicted",
        "baseline",
    )


def fill_incomes(household_survey: DataFrame, predictions: DataFrame) -> DataFrame:
    """Replace missing or non-positive incomes with predictions and add an ``income_imputed`` flag."""
    imputed = predictions.where("row_use = 'imputed'").select(
        *HOUSEHOLD_YEAR, "predicted"
    )
    flagged = household_survey.join(imputed, list(HOUSEHOLD_YEAR), "left").selectExpr(
        "*", "predicted IS NOT NULL AS income_imputed"
    )
    return replace_columns(
        flagged, {"hh_income": "coalesce(predicted, hh_income)"}
    ).drop("predicted")


def imputation_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the model and baseline RMSE of log income on the test set."""
    return predictions.where("row_use = 'test'").selectExpr(
        "count(*) AS n_test",
        "sqrt(avg(pow(ln(reported) - ln(predicted), 2))) AS rmse",
        "sqrt(avg(pow(ln(reported) - baseline, 2))) AS baseline_rmse",
    )


def _build_examples(person_survey: DataFrame, household_survey: DataFrame) -> DataFrame:
    def work_weighted_mean_expr(measure: str, max_value: int) -> str:
        range_filter = f"FILTER (WHERE {measure} >= 0 AND {measure} <= {max_value})"
        return f"try_divide(sum(worked * {measure}) {range_filter}, sum(worked) {range_filter})"

    member_stats = (
        person_survey.selectExpr("*", f"{_WORK_YEARS} AS worked")
        .groupBy(*HOUSEHOLD_YEAR)
        .agg(
            *parse_exprs(
                "count(*) AS n_adults",
                "sum(worked) AS work_years",
                f"sum({_PENSION_YEARS}) AS pension_years",
                f"{work_weighted_mean_expr('schooling', 6)} AS earner_schooling",
                f"{work_weighted_mean_expr('weekly_hours', 97)} AS earner_hours",
                f"{work_weighted_mean_expr('years_worked', 70)} AS earner_experience",
            )
        )
    )
    households = household_survey.join(
        member_stats, list(HOUSEHOLD_YEAR), "left"
    ).selectExpr("*", f"{_ROW_USE_EXPR} AS row_use")
    target_expr = "CASE WHEN row_use = 'train' THEN ln(hh_income) END AS known_log"
    return with_features(
        households,
        [*HOUSEHOLD_YEAR, "row_use", "hh_income AS reported", target_expr],
        FEATURES,
    )
