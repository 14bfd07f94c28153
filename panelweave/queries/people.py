"""Person-level jobs: longitudinal histories, record linkage, family relationships and employment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelweave.analysis import histories, identity, kinship, labour, weights
from panelweave.operators.people import with_row_panel_length
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role

FAMILY_ANSWERS = {
    "schooling": "schooling",
    "activity": "activity",
    "income": "personal_income",
}


def overlap_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find person-years whose household, age, birth year or sex differs between waves."""
    warehouse = Warehouse(spark, tables)
    return histories.overlap_conflicts(
        warehouse.current(Role.PERSON_ROSTER), warehouse.spec
    )


def person_history_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find people whose sex, birth year or age is inconsistent between two interviews."""
    warehouse = Warehouse(spark, tables)
    return histories.person_history_conflicts(
        warehouse.current(Role.PERSON_ROSTER), warehouse.spec
    )


def unique_person_years(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate person-years across overlapping waves, keeping the row from the newest wave."""
    warehouse = Warehouse(spark, tables)
    return histories.unique_person_years(
        warehouse.current(Role.PERSON_ROSTER),
        warehouse.current(Role.PERSON_SURVEY),
        warehouse.current(Role.HOUSEHOLD_SURVEY),
        warehouse.spec,
    )


def balanced_panel_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each wave's balanced four-year panel to one row per person and one column per year."""
    warehouse = Warehouse(spark, tables)
    roster_df = warehouse.current(Role.PERSON_ROSTER)
    person_survey_df = warehouse.current(Role.PERSON_SURVEY)
    return histories.balanced_panel_wide(roster_df, person_survey_df)


def participation_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Count people by the years in which they appear and the panel length implied by their weights."""
    warehouse = Warehouse(spark, tables)
    roster_df = with_row_panel_length(
        warehouse.typed(Role.PERSON_ROSTER), warehouse.spec
    )
    return histories.participation_patterns(roster_df)


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each entry cohort that is on the roster in each later year."""
    return histories.cohort_retention(participation_patterns(spark, tables))


def weight_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Check the panel weights for zeros, extreme values, precision loss and jumps between waves."""
    return weights.weight_diagnostics(
        Warehouse(spark, tables).current(Role.PERSON_ROSTER)
    )


def rake_panel_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Correct for attrition by raking four-year weights to the last year's cross-section."""
    warehouse = Warehouse(spark, tables)
    roster_df = warehouse.current(Role.PERSON_ROSTER)
    household_survey_df = warehouse.current(Role.HOUSEHOLD_SURVEY)
    return weights.rake_panel_weights(roster_df, household_survey_df, warehouse.spec)


def id_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Build a crosswalk of person ids that fail to link only because of spaces or leading zeros."""
    return identity.id_spelling_variants(
        Warehouse(spark, tables).rows(Role.PERSON_ROSTER)
    )


def link_people_across_waves(spark: SparkSession, tables: str) -> DataFrame:
    """Link records with a missing or corrupt id to a person, matching on household, birth, sex and family."""
    return identity.link_people(Warehouse(spark, tables).rows(Role.PERSON_ROSTER))


def family_pointer_audit(spark: SparkSession, tables: str) -> DataFrame:
    """List the father, mother and spouse ids that reference a missing or implausible person."""
    return kinship.family_pointer_audit(
        Warehouse(spark, tables).current(Role.PERSON_ROSTER)
    )


def attach_relatives(
    spark: SparkSession, tables: str, *, answers: Mapping[str, str] = FAMILY_ANSWERS
) -> DataFrame:
    """Join the father's, mother's and spouse's survey responses to each person's own, for family studies."""
    warehouse = Warehouse(spark, tables)
    return kinship.attach_relatives(
        warehouse.current(Role.PERSON_ROSTER),
        warehouse.current(Role.PERSON_SURVEY),
        answers,
    )


def ancestor_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link each person to all their recorded ancestors, for intergenerational studies."""
    return kinship.ancestor_links(Warehouse(spark, tables).rows(Role.PERSON_ROSTER))


def activity_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the twelve monthly activity columns into spells that can span years."""
    return labour.activity_spells(Warehouse(spark, tables).current(Role.PERSON_SURVEY))


def calendar_seam_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the seam effect: excess activity changes at the year boundary between two interviews."""
    return labour.calendar_seam_effect(
        Warehouse(spark, tables).current(Role.PERSON_SURVEY)
    )


def activity_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate transitions between labour-market states over each wave's last two years."""
    warehouse = Warehouse(spark, tables)
    roster_df = warehouse.current(Role.PERSON_ROSTER)
    person_survey_df = warehouse.current(Role.PERSON_SURVEY)
    return labour.activity_transitions(roster_df, person_survey_df)


def unemployment_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate unemployment duration, accounting for right-censored spells."""
    return labour.spell_survival(activity_spells(spark, tables), labour.UNEMPLOYED)
