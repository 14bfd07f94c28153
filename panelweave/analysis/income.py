"""Equivalised income and the poverty measures derived from it.

All members of a household share one income. Distributions are therefore computed at household level
using the sum of member weights, so even a very large household contributes only one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.analysis.histories import value_in_wave_year
from panelweave.analysis.labour import transition_matrix
from panelweave.functions.sql import parse_exprs
from panelweave.functions.waves import IN_LABEL_YEARS, WAVE_SPAN, YEAR_OF_WAVE
from panelweave.operators.joins import null_safe_join
from panelweave.operators.quantiles import weighted_quantiles
from panelweave.runtime import broadcast_if_small, checkpointed
from panelweave.spec import HOUSEHOLD_YEAR, PERSON_YEAR

WAVE_YEAR = ("wave", "survey_year")

# The poverty line as a share of the median income.
POVERTY_LINE_RATIO = 0.6


def household_incomes(roster: DataFrame, household_survey: DataFrame) -> DataFrame:
    """Compute equivalised size (``needs``) and equivalised ``income`` per household-year.

    Also returns the count and total weight of members with a positive weight.
    """
    member_totals = (
        roster.where("household_id IS NOT NULL")
        .groupBy(*HOUSEHOLD_YEAR)
        .agg(
            *parse_exprs(
                "sum(double(needs_share)) AS needs",
                "count_if(weight > 0) AS n_people",
                "sum(weight) FILTER (WHERE weight > 0) AS weight",
            )
        )
    )
    reported_incomes = household_survey.select(*HOUSEHOLD_YEAR, "hh_income")
    return member_totals.join(
        reported_incomes, list(HOUSEHOLD_YEAR), "left"
    ).selectExpr(
        *member_totals.columns,
        "CASE WHEN needs > 0 THEN hh_income / needs END AS income",
    )


def equivalised_income(roster: DataFrame, households: DataFrame) -> DataFrame:
    """Join ``needs`` and ``income`` from :func:`household_incomes` onto each roster record."""
    incomes = households.select(*HOUSEHOLD_YEAR, "needs", "income")
    return null_safe_join(roster, incomes, HOUSEHOLD_YEAR, "left")


def income_distribution(households: DataFrame) -> DataFrame:
    """Filter the output of :func:`household_incomes` to rows with a non-null income and a positive weight."""
    return households.where("income IS NOT NULL AND n_people > 0").drop("needs")


def income_deciles(distribution: DataFrame) -> DataFrame:
    """Compute the nine weighted decile cut points per wave and year from a materialised distribution."""
    probabilities = {f"decile_{decile}": decile / 10 for decile in range(1, 10)}
    cut_points = weighted_quantiles(
        distribution, WAVE_YEAR, "income", "weight", probabilities
    )
    person_counts = distribution.groupBy(*WAVE_YEAR).agg(
        *parse_exprs("sum(n_people) AS n_people")
    )
    stack_args = ", ".join(
        f"{decile}, {name}" for decile, name in enumerate(probabilities, 1)
    )
    return cut_points.join(person_counts, list(WAVE_YEAR)).selectExpr(
        *WAVE_YEAR,
        f"stack({len(probabilities)}, {stack_args}) AS (decile, cut_point)",
        "n_people",
    )


def poverty_lines(distribution: DataFrame) -> DataFrame:
    """Compute the poverty line per wave and year from a materialised distribution."""
    medians = weighted_quantiles(
        distribution, WAVE_YEAR, "income", "weight", {"median": 0.5}
    )
    return broadcast_if_small(
        medians.selectExpr(
            *WAVE_YEAR, f"{POVERTY_LINE_RATIO}D * median AS poverty_line"
        )
    )


def poverty_rates(distribution: DataFrame) -> DataFrame:
    """Compute the poverty line, weighted poverty rate and mean gap among the poor, per wave and year."""
    return (
        null_safe_join(distribution, poverty_lines(distribution), WAVE_YEAR)
        .selectExpr("*", "IF(income < poverty_line, weight, 0) AS poor_weight")
        .groupBy(*WAVE_YEAR)
        .agg(
            *parse_exprs(
                "sum(n_people) AS n_people",
                "max(poverty_line) AS poverty_line",
                "100 * sum(poor_weight) / sum(weight) AS pct_poor",
                "try_divide(sum(poor_weight * (poverty_line - income)), sum(poor_weight)) AS mean_gap",
            )
        )
    )


def persistent_poverty(roster: DataFrame, household_survey: DataFrame) -> DataFrame:
    """Compute the weighted percentage of each wave's four-year panel that is ever, persistently or always poor.

    A person is persistently poor if they are poor in the last year and at least two of the previous three.
    """
    people, distribution = _build_longitudinal_incomes(roster, household_survey)
    is_poor = "coalesce(income < poverty_line, false)"
    histories = (
        null_safe_join(
            people.where(IN_LABEL_YEARS), poverty_lines(distribution), WAVE_YEAR, "left"
        )
        .groupBy("wave", "individual_id")
        .agg(
            *parse_exprs(
                f"{value_in_wave_year(WAVE_SPAN, 'panel_weight_4y')} AS weight",
                f"{value_in_wave_year(WAVE_SPAN, is_poor)} AS poor_at_end",
                f"count_if({is_poor}) AS years_poor",
                "count(income) AS years_known",
            )
        )
    )
    conditions = {
        "pct_ever_poor": "years_poor > 0",
        "pct_persistent": "poor_at_end AND years_poor >= 3",
        "pct_always_poor": f"years_poor = {WAVE_SPAN}",
    }
    pct_exprs = (
        f"100 * sum(IF({v}, weight, 0)) / sum(weight) AS {k}"
        for k, v in conditions.items()
    )
    balanced = histories.where(f"weight > 0 AND years_known = {WAVE_SPAN}")
    return balanced.groupBy("wave").agg(
        *parse_exprs("count(*) AS n_people", *pct_exprs)
    )


def income_mobility(roster: DataFrame, household_survey: DataFrame) -> DataFrame:
    """Compute weighted transitions between income quintiles from each wave's first year to its last.

    An income equal to a cut point is assigned to the lower quintile.
    """
    people, distribution = _build_longitudinal_incomes(roster, household_survey)
    is_endpoint = f"{YEAR_OF_WAVE} IN (1, {WAVE_SPAN})"
    probabilities = {f"cut_{quintile}": quintile / 5 for quintile in range(1, 5)}
    cut_points = weighted_quantiles(
        distribution.where(is_endpoint), WAVE_YEAR, "income", "weight", probabilities
    )
    quintile_expr = " + ".join(
        ["1", *(f"int({cut_col} < income)" for cut_col in probabilities)]
    )
    transitions = (
        null_safe_join(
            people.where(is_endpoint), broadcast_if_small(cut_points), WAVE_YEAR
        )
        .groupBy("wave", "individual_id")
        .agg(
            *parse_exprs(
                f"{value_in_wave_year(WAVE_SPAN, 'panel_weight_4y')} AS weight",
                f"{value_in_wave_year(1, quintile_expr)} AS from_fifth",
                f"{value_in_wave_year(WAVE_SPAN, quintile_expr)} AS to_fifth",
            )
        )
    )
    return transition_matrix(transitions.where("weight > 0"), "from_fifth", "to_fifth")


def _build_longitudinal_incomes(
    roster: DataFrame, household_survey: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return person-years with income and four-year weight, and the corresponding income distribution."""
    members = checkpointed(
        roster.select(
            *PERSON_YEAR, "household_id", "needs_share", "weight", "panel_weight_4y"
        )
    )
    households = checkpointed(household_incomes(members, household_survey))
    return equivalised_income(members, households), income_distribution(households)
