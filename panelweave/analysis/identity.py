"""Record linkage for roster rows with a misspelt or missing person id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.functions.sql import all_present, parse_exprs
from panelweave.functions.text import canonical_id
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import checkpointed

# Sets of fields that must match for two rows to be linked, highest priority first.
MATCH_KEYS = {
    "id_and_household": ("person", "household"),
    "id_and_sex": ("person", "sex"),
    "birth_date": ("household", "birth_year", "birth_month", "sex"),
    "spouse": ("spouse", "sex"),
    "mother_and_birth_year": ("mother", "birth_year", "sex"),
    "father_and_birth_year": ("father", "birth_year", "sex"),
    "birth_year": ("household", "birth_year", "tie_to_head", "sex"),
    "head_or_spouse": ("household", "leading_role", "sex"),
}

_RECORD_COLUMNS = ("record_id", "wave", "household_id", "survey_year", "individual_id")


def id_spelling_variants(roster_rows: DataFrame) -> DataFrame:
    """Find person ids that differ from another id only by spaces or leading zeros."""
    variants = (
        roster_rows.where("individual_id IS NOT NULL")
        .groupBy("individual_id")
        .agg(
            *parse_exprs(
                "count(*) AS n_rows",
                "min(wave) AS first_wave",
                "max(wave) AS last_wave",
            )
        )
        .selectExpr("*", f"{canonical_id('individual_id')} AS canonical_id")
    )
    variants = checkpointed(variants)
    counts = variants.groupBy("canonical_id").agg(
        *parse_exprs("int(count(*)) AS n_spellings")
    )
    return null_safe_join(
        variants, counts.where("n_spellings > 1"), ["canonical_id"]
    ).select(
        "individual_id",
        "canonical_id",
        "n_spellings",
        "n_rows",
        "first_wave",
        "last_wave",
    )


def link_people(roster_rows: DataFrame) -> DataFrame:
    """Link each record whose id is missing or is not the preferred variant to a person.

    Records with a preferred id are aggregated to one row per match key. A key is usable only if it
    identifies exactly one person, so ambiguous keys (e.g. twins or collective dwellings) are ignored,
    as are candidates with a conflicting birth year. The highest-priority remaining match is used.
    There are no pairwise comparisons, so the cost does not depend on household size.

    Returns one row per such record with ``damage``, ``linked_id`` and ``matched_on``. The last two
    are null if no key uniquely identifies a person.
    """
    records = checkpointed(_with_match_fields(roster_rows))
    person_lookup = (
        _unpivot_match_keys(records.where("regular"))
        .where("match_key IS NOT NULL")
        .groupBy("match_key")
        .agg(
            *parse_exprs(
                "min(individual_id) AS linked_id",
                "max(individual_id) AS other_id",
                "min(birth_year) AS born_from",
                "max(birth_year) AS born_until",
            )
        )
        .where("linked_id = other_id")
    )
    is_match = "linked_id IS NOT NULL AND coalesce(birth_year BETWEEN born_from AND born_until, true)"
    return (
        null_safe_join(
            _unpivot_match_keys(records.where("NOT regular")),
            person_lookup,
            ["match_key"],
            "left",
        )
        .groupBy(*_RECORD_COLUMNS)
        .agg(
            *parse_exprs(
                f"min(struct(priority, matched_on, linked_id)) FILTER (WHERE {is_match}) AS best"
            )
        )
        .selectExpr(
            *_RECORD_COLUMNS,
            "IF(individual_id IS NULL, 'missing', 'misspelt') AS damage",
            "best.linked_id",
            "best.matched_on",
        )
    )


def _with_match_fields(roster_rows: DataFrame) -> DataFrame:
    """Add the match fields and flag records that use their id's preferred variant as ``regular``.

    Variants are ranked by no spaces, then no leading or trailing spaces, then length (most leading zeros).
    """
    id_cols = {"person": "individual_id", "household": "household_id"}
    id_cols |= {
        relative: f"{relative}_id" for relative in ("father", "mother", "spouse")
    }
    records = roster_rows.selectExpr(
        *_RECORD_COLUMNS,
        *(f"{canonical_id(column)} AS {name}" for name, column in id_cols.items()),
        "birth_year",
        "birth_month",
        "sex",
        "tie_to_head",
        "CASE WHEN tie_to_head IN (1, 2) THEN tie_to_head END AS leading_role",
    )
    sort_key = """struct(NOT contains(individual_id, ' '), individual_id = trim(individual_id),
        length(individual_id), individual_id)"""
    preferred_ids = records.groupBy("person").agg(
        *parse_exprs(f"max({sort_key}).individual_id AS preferred_id")
    )
    return null_safe_join(records, preferred_ids, ["person"], "left").selectExpr(
        *records.columns, "coalesce(individual_id = preferred_id, false) AS regular"
    )


def _unpivot_match_keys(records: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{priority}, '{name}',"
        f" CASE WHEN {all_present(fields)} THEN xxhash64({priority}, {', '.join(fields)}) END"
        for priority, (name, fields) in enumerate(MATCH_KEYS.items())
    )
    return records.selectExpr(
        *_RECORD_COLUMNS,
        "birth_year",
        f"stack({len(MATCH_KEYS)}, {stack_args}) AS (priority, matched_on, match_key)",
    )
