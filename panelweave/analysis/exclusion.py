"""At risk of poverty or social exclusion (AROPE) rates, based on Eurostat's Europe 2020 indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.analysis.households import DEPRIVATION_THRESHOLD, HARDSHIP_COUNT
from panelweave.analysis.income import (
    WAVE_YEAR,
    household_incomes,
    income_distribution,
    poverty_lines,
)
from panelweave.analysis.labour import (
    ACTIVITIES,
    FULL_TIME,
    OWN_BUSINESS,
    PART_TIME,
    STUDYING,
    months_in,
)
from panelweave.functions.sql import parse_exprs
from panelweave.operators.columns import mask_incomparable
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import checkpointed
from panelweave.spec import HOUSEHOLD_YEAR, PERSON_YEAR, PanelSpec

_IS_WORKING_AGE = (
    f"age >= 18 AND age < 60 AND NOT (age < 25 AND activity <=> {STUDYING})"
)
_MONTHS_WORKED = f"{months_in(FULL_TIME, OWN_BUSINESS)} + {months_in(PART_TIME)} / 2"


def poverty_or_exclusion(
    roster: DataFrame,
    person_survey: DataFrame,
    household_survey: DataFrame,
    spec: PanelSpec,
) -> DataFrame:
    """Compute the weighted percentage of people with each of three risks, and with any, per wave and year.

    People are poor if below the poverty line, and deprived if they have at least four of the nine
    hardships. Those under 60 have low work intensity if their household's working-age members worked at
    most 20% of their reported months. This requires exact ages, so both the work intensity rate and the
    overall rate are null in waves with banded ages.

    ``n_people`` counts people with a positive weight. Each rate excludes only those whose indicator is
    null: ``n_no_income``, ``n_no_hardships`` (no household response) and ``n_no_work`` (not under 60, or
    no working-age member reported a month). The overall rate excludes ``n_unjudged`` (all three null).
    """
    members = checkpointed(
        roster.select(*PERSON_YEAR, "household_id", "needs_share", "weight", "age")
    )
    households = checkpointed(
        household_survey.selectExpr(
            *HOUSEHOLD_YEAR,
            "hh_income",
            f"{HARDSHIP_COUNT} >= {DEPRIVATION_THRESHOLD} AS deprived",
        )
    )
    incomes = checkpointed(household_incomes(members, households))
    lines = poverty_lines(income_distribution(incomes))
    poverty = null_safe_join(incomes, lines, WAVE_YEAR).selectExpr(
        *HOUSEHOLD_YEAR, "income < poverty_line AS poor"
    )
    age_groups = (
        mask_incomparable(
            _aggregate_age_groups(members, person_survey),
            "low_work",
            spec.banded_age_waves,
        )
        .join(poverty, list(HOUSEHOLD_YEAR), "left")
        .join(households, list(HOUSEHOLD_YEAR), "left")
        .selectExpr("*", "greatest(poor, deprived, low_work) AS at_risk")
    )
    null_count_cols = {
        "poor": "n_no_income",
        "deprived": "n_no_hardships",
        "low_work": "n_no_work",
        "at_risk": "n_unjudged",
    }
    pct_exprs = (
        f"100 * sum(weight * int({r})) / sum(IF({r} IS NULL, NULL, weight)) AS pct_{r}"
        for r in null_count_cols
    )
    count_exprs = (
        f"sum(IF({risk} IS NULL, n_people, 0)) AS {name}"
        for risk, name in null_count_cols.items()
    )
    rates = age_groups.groupBy(*WAVE_YEAR).agg(
        *parse_exprs("sum(n_people) AS n_people", *pct_exprs, *count_exprs)
    )
    return mask_incomparable(rates, "pct_at_risk", spec.banded_age_waves)


def _aggregate_age_groups(members: DataFrame, person_survey: DataFrame) -> DataFrame:
    """Aggregate weighted members by household-year and age group (under 60 or not), and flag ``low_work``."""
    work_months = person_survey.selectExpr(
        *PERSON_YEAR,
        "activity",
        f"{_MONTHS_WORKED} AS worked",
        f"{months_in(*ACTIVITIES)} AS reported",
    )
    household_window = f"OVER (PARTITION BY {', '.join(HOUSEHOLD_YEAR)})"
    has_low_work_intensity = (
        f"5 * sum(worked) {household_window} <= sum(reported) {household_window}"
    )
    return (
        members.join(work_months, list(PERSON_YEAR), "left")
        .selectExpr(
            "*", f"{_IS_WORKING_AGE} AND reported > 0 AS able", "age < 60 AS young"
        )
        .groupBy(*HOUSEHOLD_YEAR, "young")
        .agg(
            *parse_exprs(
                "count_if(weight > 0) AS n_people",
                "sum(weight) FILTER (WHERE weight > 0) AS weight",
                "sum(worked) FILTER (WHERE able) AS worked",
                "sum(reported) FILTER (WHERE able) AS reported",
            )
        )
        .selectExpr(
            "*",
            f"IF(young AND household_id IS NOT NULL, {has_low_work_intensity}, NULL) AS low_work",
        )
        .where("n_people > 0")
    )
