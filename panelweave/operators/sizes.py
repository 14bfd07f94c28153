"""Count people and reconcile the counts with the raw roster and published figures.

``people`` is any DataFrame with ``wave``, ``individual_id`` and ``max_panel_length``: the panel, its
per-key counts, or a table with one row per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs, identifier
from panelweave.operators.columns import (
    standardize_key_names,
    coerce_numeric,
    normalize_missing,
    cast_role_table,
)
from panelweave.operators.joins import shuffle_join
from panelweave.spec import HOUSEHOLD_YEAR, PANEL_LENGTHS, PanelSpec, Role


def extract_roster_keys(raw_roster: DataFrame, spec: PanelSpec) -> DataFrame:
    """Extract wave, person and year from the raw roster as an independent check on the typed load.

    The year is parsed leniently, so rows the load drops for a value like ``2011.0`` still appear.
    """
    key_codes = (spec.person, spec.years[Role.PERSON_ROSTER])
    raw_keys = raw_roster.selectExpr("wave", *map(identifier, key_codes))
    keys = standardize_key_names(
        normalize_missing(raw_keys, spec.missing_tokens), Role.PERSON_ROSTER, spec
    )
    return coerce_numeric(keys, "survey_year")


def count_people_by_wave_year(df: DataFrame) -> DataFrame:
    """Count rows and distinct people (possibly zero) per wave and non-null year."""
    return (
        df.where("survey_year IS NOT NULL")
        .groupBy("wave", "survey_year")
        .agg(
            *parse_exprs(
                "count(*) AS n_rows", "count(DISTINCT individual_id) AS n_people"
            )
        )
    )


def reconcile_raw_counts(panel_keys: DataFrame, roster_keys: DataFrame) -> DataFrame:
    """Compare panel and raw roster person counts per wave and year. A year missing on one side is a mismatch.

    ``panel_keys`` must have one row per wave, person and year, like the panel's per-key counts.
    """
    join_key = ["wave", "survey_year"]
    valid_year_df = panel_keys.where("survey_year IS NOT NULL")
    panel_counts = valid_year_df.groupBy(*join_key).agg(
        *parse_exprs("count(individual_id) AS n_pooled")
    )
    roster_counts = count_people_by_wave_year(roster_keys).selectExpr(
        *join_key, "n_people AS n_raw"
    )
    return panel_counts.join(roster_counts, join_key, "full").selectExpr(
        "*", "n_pooled - n_raw AS delta", "NOT (n_pooled <=> n_raw) AS mismatch"
    )


def people_lost_in_join(
    raw_roster: DataFrame, register: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Return the people who account for :func:`reconcile_raw_counts` mismatches, per wave and year.

    ``cause`` is ``unreadable_year`` if the year on their rows can only be parsed leniently, and
    ``unregistered_household`` otherwise.
    """
    role = Role.PERSON_ROSTER
    year_col = identifier(spec.years[role])
    raw_keys = raw_roster.selectExpr(
        "wave", *map(identifier, spec.key_names(role)), f"{year_col} AS raw_year"
    )
    typed_keys = coerce_numeric(cast_role_table(raw_keys, role, spec), "raw_year")
    registered_df = (
        register.select(*HOUSEHOLD_YEAR)
        .distinct()
        .selectExpr("*", "true AS registered")
    )
    return (
        shuffle_join(
            typed_keys.dropna(subset=["individual_id", "raw_year"]),
            registered_df,
            HOUSEHOLD_YEAR,
            "left",
        )
        .groupBy("wave", "individual_id", "raw_year")
        .agg(
            *parse_exprs(
                "count(*) AS n_rows",
                "count(survey_year) AS n_readable",
                "count_if(survey_year IS NOT NULL AND registered) AS n_in_panel",
            )
        )
        .where("n_in_panel = 0")
        .selectExpr(
            "wave",
            "individual_id",
            "raw_year AS survey_year",
            "n_rows",
            "IF(n_readable = 0, 'unreadable_year', 'unregistered_household') AS cause",
        )
    )


def count_distinct_people(people: DataFrame) -> DataFrame:
    """Return one row with the distinct person count across all waves, including people with no weight."""
    return people.selectExpr("count(DISTINCT individual_id) AS people_all_waves")


def count_people_by_panel_length(people: DataFrame) -> DataFrame:
    """Count people per wave for each exact panel length (null if none), plus a ``total`` column."""
    count_exprs = (
        f"nullif(count_if(max_panel_length = {n}), 0) AS len_{n}" for n in PANEL_LENGTHS
    )
    return (
        people.where("max_panel_length IS NOT NULL")
        .select("wave", "individual_id", "max_panel_length")
        .distinct()
        .groupBy("wave")
        .agg(*parse_exprs(*count_exprs, "count(*) AS total"))
    )


def panel_length_pivot(people: DataFrame) -> DataFrame:
    """Return :func:`count_people_by_panel_length` with :func:`count_distinct_people` added to every row."""
    return count_people_by_panel_length(people).withColumn(
        "people_all_waves", count_distinct_people(people).scalar()
    )


def cumulative_sample_sizes(length_counts: DataFrame) -> DataFrame:
    """Count people with at least each panel length, given :func:`count_people_by_panel_length` output."""

    def build_cumulative_expr(min_length: int) -> str:
        return " + ".join(
            f"coalesce(len_{n}, 0)" for n in PANEL_LENGTHS if n >= min_length
        )

    stack_args = ", ".join(
        f"{length}, {build_cumulative_expr(length)}" for length in PANEL_LENGTHS
    )
    return length_counts.selectExpr(
        "wave",
        f"stack({len(PANEL_LENGTHS)}, {stack_args}) AS (panel_length, n_individuals)",
    )


def reconcile_published(
    observed_sizes: DataFrame, published_sizes: DataFrame
) -> DataFrame:
    """Compare each published sample size with the observed cumulative size (0 for a missing wave)."""
    return (
        published_sizes.join(observed_sizes, ["wave", "panel_length"], "left")
        .selectExpr(
            "wave",
            "panel_length",
            "published",
            "coalesce(n_individuals, 0) AS observed",
        )
        .selectExpr(
            "*", "observed - published AS delta", "observed != published AS mismatch"
        )
    )
