"""Longitudinal person histories across years and overlapping waves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs
from panelweave.functions.waves import (
    FIRST_YEAR,
    IN_LABEL_YEARS,
    WAVE_SPAN,
    YEAR_OF_WAVE,
)
from panelweave.operators.columns import mask_incomparable
from panelweave.operators.joins import null_safe_join
from panelweave.spec import HOUSEHOLD_YEAR, PERSON_YEAR, PanelSpec

_WAVE_YEARS = range(1, WAVE_SPAN + 1)


def overlap_conflicts(roster: DataFrame, spec: PanelSpec) -> DataFrame:
    """Find person-years whose household, age, birth year or sex differs between waves."""
    variable_codes = {"household_id": spec.household}
    variable_codes |= {
        name: spec.measures[name] for name in ("age", "birth_year", "sex")
    }
    stack_args = ", ".join(
        f"'{code}', string({name})" for name, code in variable_codes.items()
    )
    window = "OVER (PARTITION BY individual_id, survey_year)"
    has_conflict = " OR ".join(
        f"min({name}) {window} < max({name}) {window}" for name in variable_codes
    )
    return (
        mask_incomparable(roster, "age", spec.banded_age_waves)
        .selectExpr("*", f"{has_conflict} AS disputed")
        .where("disputed")
        .selectExpr(
            *PERSON_YEAR,
            f"stack({len(variable_codes)}, {stack_args}) AS (variable_code, value)",
        )
        .where("value IS NOT NULL")
        .groupBy("individual_id", "survey_year", "variable_code")
        .agg(
            *parse_exprs(
                "int(count(*)) AS n_waves",
                "size(collect_set(value)) AS n_values",
                "min_by(value, wave) AS earliest_value",
                "max_by(value, wave) AS latest_value",
            )
        )
        .where("n_values > 1")
    )


def person_history_conflicts(roster: DataFrame, spec: PanelSpec) -> DataFrame:
    """Find records where sex or birth year changed, or age is inconsistent with the years elapsed."""
    window = "OVER (PARTITION BY individual_id, wave ORDER BY survey_year)"
    lag_cols = ("survey_year", "sex", "birth_year", "age")
    return (
        mask_incomparable(roster, "age", spec.banded_age_waves)
        .selectExpr(
            "*", *(f"int(lag({name}) {window}) AS last_{name}" for name in lag_cols)
        )
        .selectExpr(
            *PERSON_YEAR,
            "smallint(last_survey_year) AS previous_year",
            """stack(3,
                'sex_changed', last_sex, int(sex), sex != last_sex,
                'birth_year_changed', last_birth_year, int(birth_year), birth_year != last_birth_year,
                'age_jump', last_age, int(age),
                    abs((age - last_age) - (survey_year - last_survey_year)) > 1
            ) AS (problem, previous_value, current_value, applies)""",
        )
        .where("applies")
        .select(
            *PERSON_YEAR, "problem", "previous_year", "previous_value", "current_value"
        )
    )


def unique_person_years(
    roster: DataFrame,
    person_survey: DataFrame,
    household_survey: DataFrame,
    spec: PanelSpec,
) -> DataFrame:
    """Deduplicate to one row per person-year, taking all values from the latest wave that contains it."""
    latest_exprs = (
        f"max_by({name}, wave) AS {name}" for name in ("household_id", "sex", "age")
    )
    latest = (
        mask_incomparable(roster, "age", spec.banded_age_waves)
        .groupBy("individual_id", "survey_year")
        .agg(
            *parse_exprs("max(wave) AS wave", "int(count(*)) AS n_waves", *latest_exprs)
        )
    )
    with_wages = latest.join(
        person_survey.select(*PERSON_YEAR, "wage"), list(PERSON_YEAR), "left"
    )
    incomes = household_survey.select(*HOUSEHOLD_YEAR, "hh_income")
    return null_safe_join(with_wages, incomes, HOUSEHOLD_YEAR, "left").select(
        *latest.columns, "wage", "hh_income"
    )


def balanced_panel_wide(roster: DataFrame, person_survey: DataFrame) -> DataFrame:
    """Build a wide-format panel of people who have a four-year weight and are on the roster in all four years."""
    person_key = ["wave", "individual_id"]
    balanced = (
        roster.where(IN_LABEL_YEARS)
        .groupBy(*person_key)
        .agg(
            *parse_exprs(
                "count(*) AS n_years",
                f"{value_in_wave_year(WAVE_SPAN, 'panel_weight_4y')} AS weight",
                "size(collect_set(household_id)) AS n_households",
            )
        )
        .where(f"n_years = {WAVE_SPAN} AND weight IS NOT NULL")
    )
    pivot_exprs = {
        f"{prefix}_{year}": value_in_wave_year(year, measure)
        for prefix, measure in (("activity", "activity"), ("income", "personal_income"))
        for year in _WAVE_YEARS
    }
    responses = person_survey.groupBy(*person_key).agg(
        *parse_exprs(*(f"{v} AS {k}" for k, v in pivot_exprs.items()))
    )
    return balanced.join(responses, person_key, "left").select(
        *person_key, "weight", *pivot_exprs, "n_households"
    )


def value_in_wave_year(year_of_wave: int, value_expr: str) -> str:
    """Build a SQL aggregate over a person's records in a wave that selects ``value_expr`` in a 1-based label year."""
    return f"max(CASE WHEN {YEAR_OF_WAVE} = {year_of_wave} THEN {value_expr} END)"


def participation_patterns(roster_rows: DataFrame) -> DataFrame:
    """Count people per wave by participation pattern over the label years (e.g. ``0111``) and weight length.

    ``roster_rows`` must include a ``row_length`` column.
    """
    year_bit = f"IF({IN_LABEL_YEARS}, shiftleft(1, {WAVE_SPAN} - {YEAR_OF_WAVE}), 0)"
    return (
        roster_rows.where("individual_id IS NOT NULL")
        .groupBy("wave", "individual_id")
        .agg(
            *parse_exprs(
                f"lpad(bin(bit_or({year_bit})), {WAVE_SPAN}, '0') AS pattern",
                "coalesce(max(row_length), 0) AS weight_length",
            )
        )
        .groupBy("wave", "pattern", "weight_length")
        .agg(*parse_exprs("count(*) AS n_people"))
    )


def cohort_retention(patterns: DataFrame) -> DataFrame:
    """Compute yearly retention for each entry cohort from the output of :func:`participation_patterns`."""
    return (
        patterns.selectExpr("*", "instr(pattern, '1') AS entry")
        .where("entry > 0")
        .selectExpr("*", f"explode(sequence(entry, {WAVE_SPAN})) AS year")
        .selectExpr(
            "wave",
            f"{FIRST_YEAR} + entry - 1 AS entry_year",
            f"{FIRST_YEAR} + year - 1 AS survey_year",
            "n_people",
            "substr(pattern, year, 1) = '1' AS present",
            "NOT contains(substr(pattern, entry, year - entry + 1), '0') AS unbroken",
        )
        .groupBy("wave", "entry_year", "survey_year")
        .agg(
            *parse_exprs(
                "sum(n_people) AS n_entered",
                "sum(IF(present, n_people, 0)) AS n_present",
                "sum(IF(unbroken, n_people, 0)) AS n_unbroken",
            )
        )
        .selectExpr("*", "100 * n_present / n_entered AS pct_retained")
    )
