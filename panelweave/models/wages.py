"""Wage regression with individual fixed effects."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from panelweave.analysis.labour import FULL_TIME, PART_TIME, months_in
from panelweave.functions.sql import parse_exprs
from panelweave.functions.waves import IN_LABEL_YEARS

_REGRESSORS = {
    "hours": "weekly_hours",
    "log_months": "ln(months)",
    "year": "survey_year",
}
_TERMS = {**_REGRESSORS, "log_wage": "ln(wage)"}

# Regressors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-10


def wage_fixed_effects(person_survey: DataFrame) -> DataFrame:
    """Regress log wage on weekly hours, log months employed and year, separately for each wave.

    Demeaning by person removes the fixed effects, leaving three normal equations per wave built
    from sums of cross-products. The coefficients are null if there is no unique solution.
    """
    person_window = "OVER (PARTITION BY individual_id, wave)"
    # Subtract each person's minimum first so that a constant term demeans to exactly zero.
    shifted_exprs = (
        f"double({expr}) - min(double({expr})) {person_window} AS {name}"
        for name, expr in _TERMS.items()
    )
    cross_product_exprs = (
        f"sum({a} * {b}) AS {a}_{b}" for a, b in product(_REGRESSORS, _TERMS)
    )
    cross_products = (
        person_survey.selectExpr("*", f"{months_in(FULL_TIME, PART_TIME)} AS months")
        .where(
            f"{IN_LABEL_YEARS} AND wage > 0 AND months > 0 AND weekly_hours IS NOT NULL"
        )
        .selectExpr(
            "wave",
            "individual_id",
            f"count(*) {person_window} AS n_years",
            *shifted_exprs,
        )
        .where("n_years > 1")
        .selectExpr(
            "wave",
            "year = 0 AS is_first",
            *(f"{t} - avg({t}) {person_window} AS {t}" for t in _TERMS),
        )
        .groupBy("wave")
        .agg(
            *parse_exprs(
                "count(*) AS n_records",
                "count_if(is_first) AS n_people",
                *cross_product_exprs,
            )
        )
    )
    diagonal_product = " * ".join(f"{name}_{name}" for name in _REGRESSORS)
    gram_determinant = _determinant(list(_REGRESSORS))
    coefficient_exprs = (
        f"""CASE WHEN {gram_determinant} > {_SINGULARITY_TOLERANCE}D * {diagonal_product} THEN
            {_determinant(["log_wage" if other == name else other for other in _REGRESSORS])}
            / {gram_determinant} END AS b_{name}"""
        for name in _REGRESSORS
    )
    return cross_products.selectExpr(
        "wave", "n_records", "n_people", *coefficient_exprs
    )


def _determinant(terms: list[str]) -> str:
    """Build SQL for the determinant of the regressor-by-term cross-product matrix (Cramer's rule)."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [f"{row}_{term}" for term in terms] for row in _REGRESSORS
    )
    return (
        f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})"
        f" + {c} * ({d} * {h} - {e} * {g}))"
    )
