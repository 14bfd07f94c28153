"""Panel weight diagnostics and calibration to cross-sectional totals."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs
from panelweave.functions.waves import LAST_YEAR
from panelweave.operators.columns import mask_incomparable
from panelweave.operators.joins import null_safe_join
from panelweave.operators.quantiles import exact_median
from panelweave.runtime import broadcast_if_small, checkpointed
from panelweave.spec import HOUSEHOLD_YEAR, PANEL_LENGTHS, PanelSpec

RAKING_ITERATIONS = 20

# Raking margins, in fitting order. Nulls are treated as a separate category.
_MARGINS = {
    "sex": "sex",
    "age_group": "CASE WHEN age < 15 THEN 0 WHEN age < 65 THEN 15 WHEN age >= 65 THEN 65 END",
    "settlement": "urban_rural",
}


def weight_diagnostics(roster: DataFrame) -> DataFrame:
    """Summarise weights per wave and panel length: total, median, max, Kish design effect and ratio to prior wave."""
    group_cols = ["wave", "panel_length"]
    weight_cols = {length: f"panel_weight_{length}y" for length in PANEL_LENGTHS}
    stack_args = ", ".join(
        f"{length}, {column}" for length, column in weight_cols.items()
    )
    weights = (
        checkpointed(roster.select("wave", *weight_cols.values()))
        .selectExpr(
            "wave", f"stack({len(weight_cols)}, {stack_args}) AS (panel_length, given)"
        )
        .selectExpr("*", "CASE WHEN given > 0 THEN given END AS positive")
    )
    stats = weights.groupBy(*group_cols).agg(
        *parse_exprs(
            "count_if(given = 0) AS n_zero",
            "count(positive) AS n_positive",
            "sum(positive) AS total_weight",
            "max(positive) AS max_weight",
            "sum(positive * positive) AS squares",
        )
    )
    medians = exact_median(weights, group_cols, "positive", "median_weight")
    return stats.join(medians, group_cols, "left").selectExpr(
        *group_cols,
        "n_zero",
        "n_positive",
        "total_weight",
        "median_weight",
        "max_weight",
        "n_positive * squares / total_weight / total_weight AS design_effect",
        "total_weight / lag(total_weight) OVER (PARTITION BY panel_length ORDER BY wave) AS total_ratio",
    )


def rake_panel_weights(
    roster: DataFrame,
    household_survey: DataFrame,
    spec: PanelSpec,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Rake four-year weights to the last year's totals by sex, age group and settlement.

    People in the same combination of categories always get the same factor, so fitting runs on each
    wave's contingency table. Person-level records are scanned twice regardless of the iteration count.
    """
    is_last_year = f"survey_year = {LAST_YEAR}"
    people = mask_incomparable(roster.where(is_last_year), "age", spec.banded_age_waves)
    households = household_survey.where(is_last_year).select(
        *HOUSEHOLD_YEAR, "urban_rural"
    )
    records = checkpointed(
        null_safe_join(people, households, HOUSEHOLD_YEAR, "left").selectExpr(
            "wave",
            "individual_id",
            *(
                f"coalesce(string({expr}), 'unknown') AS {name}"
                for name, expr in _MARGINS.items()
            ),
            "greatest(weight, 0) AS target",
            "greatest(panel_weight_4y, 0) AS start_weight",
        )
    )
    cell_key = ["wave", *_MARGINS]

    def fit_wave(cells: pd.DataFrame) -> pd.DataFrame:
        return cells[cell_key].assign(factor=_fit_raking_factors(cells, iterations))

    factors = (
        records.groupBy(*cell_key)
        .agg(*parse_exprs("sum(target) AS target", "sum(start_weight) AS start_weight"))
        .groupBy("wave")
        .applyInPandas(
            fit_wave,
            ", ".join([*(f"{name} string" for name in cell_key), "factor double"]),
        )
    )
    return null_safe_join(
        records.where("start_weight > 0"), broadcast_if_small(factors), cell_key
    ).selectExpr(
        "wave", "individual_id", "start_weight", "start_weight * factor AS raked_weight"
    )


def _fit_raking_factors(cells: pd.DataFrame, iterations: int) -> pd.Series:
    """Run iterative proportional fitting, skipping categories whose target or current weight is zero."""
    factor = pd.Series(1.0, cells.index)
    targets = {
        margin: cells.target.groupby(cells[margin]).transform("sum")
        for margin in _MARGINS
    }
    for _ in range(iterations):
        for margin, target in targets.items():
            current_total = (
                (cells.start_weight * factor).groupby(cells[margin]).transform("sum")
            )
            factor *= (target / current_total).where(
                (target > 0) & (current_total > 0), 1.0
            )
    return factor
