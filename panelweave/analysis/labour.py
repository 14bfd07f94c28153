"""Labour-market histories: activity spells, state transitions and unemployment duration."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelweave.analysis.histories import value_in_wave_year
from panelweave.functions.sql import parse_exprs
from panelweave.functions.waves import WAVE_SPAN, YEAR_OF_WAVE
from panelweave.spec import PERSON_YEAR

MONTHS = tuple(f"month_{month}" for month in range(1, 13))

# Activity codes and their labels.
ACTIVITIES = {
    1: "full-time employee",
    2: "part-time employee",
    3: "own business",
    4: "unemployed",
    5: "studying",
    6: "retired",
    7: "other",
}
FULL_TIME, PART_TIME, OWN_BUSINESS, UNEMPLOYED, STUDYING, RETIRED, OTHER = ACTIVITIES


def months_in(*activities: int) -> str:
    """Build an expression that counts the months of a record's year spent in any of the given activities."""
    codes = ", ".join(map(str, activities))
    return "(" + " + ".join(f"IF({month} IN ({codes}), 1, 0)" for month in MONTHS) + ")"


def activity_spells(person_survey: DataFrame) -> DataFrame:
    """Collapse consecutive months with the same activity into spells, per wave and person.

    ``start_seen`` and ``end_seen`` indicate whether the months before and after the spell were observed.
    To limit shuffle size, records are shuffled at yearly grain and only months with a change are kept.
    """
    month_window = "OVER (PARTITION BY individual_id, wave ORDER BY month_no)"
    return (
        _build_monthly_transitions(person_survey)
        .where("NOT (before <=> activity)")
        .selectExpr("*", "12 * survey_year + month AS month_no")
        .selectExpr(
            "wave",
            "individual_id",
            "int(survey_year) AS start_year",
            "month AS start_month",
            "activity",
            f"lead(month_no) {month_window} - month_no AS n_months",
            "before IS NOT NULL AS start_seen",
            f"lead(activity) {month_window} IS NOT NULL AS end_seen",
        )
        .where("activity IS NOT NULL")
    )


def calendar_seam_effect(person_survey: DataFrame) -> DataFrame:
    """Compute the month-over-month activity change rate per wave and calendar month.

    ``ratio`` divides a month's rate by the pooled rate of the other eleven. January and the preceding
    December come from different interviews, so a high January ratio reflects recall error, not real change.
    """
    other_months_sum = "(sum({0}) OVER (PARTITION BY wave) - {0})"
    other_months_rate = f"try_divide({other_months_sum.format('n_changes')}, {other_months_sum.format('n_pairs')})"
    return (
        _build_monthly_transitions(person_survey)
        .where(
            f"month <= {len(MONTHS)} AND before IS NOT NULL AND activity IS NOT NULL"
        )
        .groupBy("wave", "month")
        .agg(
            *parse_exprs(
                "count(*) AS n_pairs", "count_if(before != activity) AS n_changes"
            )
        )
        .selectExpr(
            "*",
            "100 * n_changes / n_pairs AS pct_changed",
            f"try_divide(n_changes / n_pairs, {other_months_rate}) AS ratio",
        )
    )


def spell_survival(spells: DataFrame, activity: int = UNEMPLOYED) -> DataFrame:
    """Estimate the Kaplan-Meier curve of an activity's spells per wave, excluding left-censored spells."""
    cumulative_window = Window.partitionBy("wave").orderBy("n_months")
    return (
        spells.where(f"activity = {activity:d} AND start_seen")
        .groupBy("wave", "n_months")
        .agg(
            *parse_exprs(
                "count_if(end_seen) AS n_exits", "count_if(NOT end_seen) AS n_censored"
            )
        )
        .selectExpr(
            "wave",
            "n_months",
            "sum(n_exits + n_censored) OVER (PARTITION BY wave ORDER BY n_months DESC) AS n_at_risk",
            "n_exits",
            "n_censored",
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - n_exits / n_at_risk")).over(cumulative_window),
        )
    )


def activity_transitions(roster: DataFrame, person_survey: DataFrame) -> DataFrame:
    """Compute weighted activity transitions between the third and last years of each wave's label."""
    person_key = ["wave", "individual_id"]
    weights = roster.where(
        f"{YEAR_OF_WAVE} = {WAVE_SPAN} AND panel_weight_2y > 0"
    ).selectExpr(*person_key, "panel_weight_2y AS weight")
    transitions = (
        person_survey.where(f"{YEAR_OF_WAVE} IN ({WAVE_SPAN - 1}, {WAVE_SPAN})")
        .groupBy(*person_key)
        .agg(
            *parse_exprs(
                f"{value_in_wave_year(WAVE_SPAN - 1, 'activity')} AS from_activity",
                f"{value_in_wave_year(WAVE_SPAN, 'activity')} AS to_activity",
            )
        )
    )
    return transition_matrix(
        transitions.join(weights, person_key), "from_activity", "to_activity"
    )


def transition_matrix(
    transitions: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Compute the person count, total weight and transition probability per wave and non-null state pair."""
    origin_weight = f"sum(total_weight) OVER (PARTITION BY wave, {origin_col})"
    return (
        transitions.dropna(subset=[origin_col, destination_col])
        .groupBy("wave", origin_col, destination_col)
        .agg(*parse_exprs("count(*) AS n_people", "sum(weight) AS total_weight"))
        .selectExpr("*", f"total_weight / {origin_weight} AS probability")
    )


def _build_monthly_transitions(person_survey: DataFrame) -> DataFrame:
    """Unpivot each record to one row per ``month``, with its ``activity`` and the previous one in ``before``.

    A sentinel month 13 has a null activity if the next year has no record, which closes any open spell.
    """
    year_window = "OVER (PARTITION BY individual_id, wave ORDER BY survey_year)"
    activity_exprs = ["last_december", *MONTHS, f"IF(continues, {MONTHS[-1]}, NULL)"]
    stack_rows = [
        f"{month}, {prev}, {curr}"
        for month, (prev, curr) in enumerate(pairwise(activity_exprs), 1)
    ]
    person_years = person_survey.selectExpr(
        *PERSON_YEAR,
        *MONTHS,
        f"""CASE WHEN lag(survey_year) {year_window} = survey_year - 1
            THEN lag({MONTHS[-1]}) {year_window} END AS last_december""",
        f"lead(survey_year) {year_window} = survey_year + 1 AS continues",
    )
    return person_years.selectExpr(
        *PERSON_YEAR,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (month, before, activity)",
    )
