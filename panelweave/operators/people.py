"""Compute person-level attributes: panel length and duplicate key flags.

Window functions never run over a person's raw rows, because a single ID, or the null ID, can be heavily
skewed. Rows are first aggregated by wave, person and year, and the attributes are then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs, identifier
from panelweave.operators.joins import shuffle_join
from panelweave.spec import PANEL_KEY, PANEL_LENGTHS, PanelSpec

PERSON_WAVE_KEY = ("individual_id", "wave")


def with_row_panel_length(roster: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add ``row_length``, the longest panel for which the row has a non-null weight, including zero."""
    weight_cols = {
        length: spec.measures[f"panel_weight_{length}y"] for length in PANEL_LENGTHS
    }
    length_exprs = [
        f"CASE WHEN {identifier(code)} IS NOT NULL THEN {length} END"
        for length, code in reversed(weight_cols.items())
        if code in roster.columns
    ]
    return roster.selectExpr(
        "*", f"tinyint(coalesce({', '.join([*length_exprs, 'NULL'])})) AS row_length"
    )


def max_panel_length(df: DataFrame) -> DataFrame:
    """Return the maximum ``row_length`` per wave and person, or null where the ID is null."""
    return df.groupBy(*PERSON_WAVE_KEY).agg(*parse_exprs(_max_panel_length_expr()))


def compute_person_attributes(person_years: DataFrame) -> DataFrame:
    """Return one row per wave and person with their panel length and duplicate flags.

    ``person_years`` has one row per wave, person and year, with ``n_rows`` and ``row_length``.
    ``duplicate_in_wave`` is true if the person has multiple rows for the same year in that wave, and
    ``is_duplicate`` is true if they do in any wave. All rows with a null ID count as one person.
    """
    return (
        person_years.repartition("individual_id")
        .groupBy(*PERSON_WAVE_KEY)
        .agg(
            *parse_exprs(
                _max_panel_length_expr(), "max(n_rows) > 1 AS duplicate_in_wave"
            )
        )
        .selectExpr(
            "*",
            "max(duplicate_in_wave) OVER (PARTITION BY individual_id) AS is_duplicate",
        )
    )


def with_person_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Replace ``row_length`` with the columns from :func:`compute_person_attributes` or :func:`max_panel_length`."""
    return shuffle_join(df.drop("row_length"), attributes, PERSON_WAVE_KEY, "left")


def key_counts(panel: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_households`` for each panel key, including keys with nulls.

    All key and sample size checks read this narrow table instead of the full panel.
    """
    count_exprs = parse_exprs(
        "count(*) AS n_rows", "count(DISTINCT household_id) AS n_households"
    )
    return panel.groupBy(*PANEL_KEY).agg(*count_exprs)


def as_key_counts(person_years: DataFrame) -> DataFrame:
    """Derive :func:`key_counts` from counts by wave, person and year, without reading the panel."""
    length_expr = _max_panel_length_expr("OVER (PARTITION BY individual_id, wave)")
    return person_years.selectExpr("*", length_expr).select(
        *PANEL_KEY, "n_rows", "n_households"
    )


def _max_panel_length_expr(window: str = "") -> str:
    return (
        f"IF(individual_id IS NULL, NULL, max(row_length) {window}) AS max_panel_length"
    )
