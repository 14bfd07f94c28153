"""Household-level analysis: composition, material deprivation, lineages and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.functions.sql import all_present, parse_exprs
from panelweave.functions.text import sampling_digest
from panelweave.operators.columns import mask_incomparable, union_by_name
from panelweave.operators.graphs import connected_components
from panelweave.operators.joins import null_safe_join
from panelweave.operators.records import get_current_records
from panelweave.runtime import checkpointed
from panelweave.spec import HOUSEHOLD_YEAR, MEMBER_YEAR, PanelSpec

# The nine material hardship indicators, each 1 or 0. A missing response counts as 0.
HARDSHIPS = {
    name: f"IF({condition}, 1, 0)"
    for name, condition in {
        "no_trip": "can_pay_trip = 2",
        "no_meals": "can_pay_meals = 2",
        "no_reserve": "can_pay_sudden_bill = 2",
        "no_heating": "can_pay_heating = 2",
        "no_telephone": "telephone = 2",
        "no_television": "television = 2",
        "no_washer": "washer = 2",
        "no_car": "car = 2",
        "in_arrears": "late_bills IN (1, 2)",
    }.items()
}
HARDSHIP_COUNT = f"({' + '.join(HARDSHIPS.values())})"
DEPRIVATION_THRESHOLD = 4

HAS_LEFT = "coalesce(member_state IN (5, 6), false)"
HAS_JOINED = "member_state IN (2, 3, 4)"


def household_composition(roster_rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count members, arrivals, departures, children and elderly per household-year, with the yearly size change.

    A person who moves is counted in both households in the year of the move.
    """
    counts = (
        get_current_records(
            roster_rows.select("record_id", *MEMBER_YEAR, "member_state", "age"),
            MEMBER_YEAR,
        )
        .groupBy(*HOUSEHOLD_YEAR)
        .agg(
            *parse_exprs(
                f"count_if(NOT {HAS_LEFT}) AS n_members",
                f"count_if({HAS_LEFT}) AS n_left",
                f"count_if({HAS_JOINED}) AS n_joined",
                f"count_if(NOT {HAS_LEFT} AND age < 15) AS n_children",
                f"count_if(NOT {HAS_LEFT} AND age >= 65) AS n_elderly",
            )
        )
    )
    for age_count_col in ("n_children", "n_elderly"):
        counts = mask_incomparable(counts, age_count_col, spec.banded_age_waves)
    window = "OVER (PARTITION BY household_id, wave ORDER BY survey_year)"
    return counts.selectExpr(
        "*",
        f"""CASE WHEN lag(survey_year) {window} = survey_year - 1
            THEN n_members - lag(n_members) {window} END AS size_change""",
    )


def deprivation_cube(household_survey: DataFrame) -> DataFrame:
    """Aggregate material deprivation by wave, settlement type and tenure, including all subtotals.

    Records are pre-aggregated at the finest grain, so the cube does not expand each one into eight grouping sets.
    """
    dimensions = ["wave", "urban_rural", "tenure"]
    scored = household_survey.selectExpr(*dimensions, f"{HARDSHIP_COUNT} AS score")
    return (
        scored.groupBy(*dimensions, "score")
        .agg(*parse_exprs("count(*) AS n"))
        .cube(*dimensions)
        .agg(
            *parse_exprs(
                "int(grouping_id()) AS group_level",
                "sum(n) AS n_records",
                "sum(n * score) / sum(n) AS mean_score",
                f"100 * sum(IF(score >= {DEPRIVATION_THRESHOLD}, n, 0)) / sum(n) AS pct_deprived",
            )
        )
        .select("group_level", *dimensions, "n_records", "mean_score", "pct_deprived")
    )


def household_lineages(roster_rows: DataFrame) -> DataFrame:
    """Assign each household to a lineage: a connected component of households linked by shared members."""
    membership_key = ["individual_id", "household_id"]
    memberships = roster_rows.select(*membership_key).where(all_present(membership_key))
    people = checkpointed(
        memberships.groupBy("individual_id").agg(
            *parse_exprs(
                "min(household_id) AS home",
                "min(household_id) < max(household_id) AS moved",
            )
        )
    )
    # Link one of each mover's households to the others to avoid generating an edge for every pair.
    edges = null_safe_join(
        memberships, people.where("moved"), ["individual_id"]
    ).select("home", "household_id")
    components = connected_components(edges).toDF("household_id", "component")
    households = checkpointed(
        union_by_name(
            [
                memberships.select("household_id"),
                people.selectExpr("home AS household_id", "home"),
            ]
        )
        .groupBy("household_id")
        .agg(*parse_exprs("count(home) AS at_home"))
        .join(components, "household_id", "left")
        .selectExpr(
            "household_id", "at_home", "coalesce(component, household_id) AS component"
        )
    )
    lineages = households.groupBy("component").agg(
        *parse_exprs(
            "min(household_id) AS lineage_id",
            "count(*) AS n_households",
            "sum(at_home) AS n_people",
        )
    )
    return null_safe_join(households, lineages, ["component"]).drop(
        "at_home", "component"
    )


def sample_households(
    register_rows: DataFrame, sampling_interval: int = 10, seed: int = 42
) -> DataFrame:
    """Deterministically sample one in ``sampling_interval`` households, stratified by first registered wave.

    Selects the households with the smallest hash digests. Households are bucketed by digest prefix
    and ranked within each bucket, which avoids sorting a whole stratum in a single partition.
    """
    sampling_frame = checkpointed(
        register_rows.where("household_id IS NOT NULL")
        .groupBy("household_id")
        .agg(*parse_exprs("min(wave) AS stratum"))
        .selectExpr("*", f"{sampling_digest('household_id', seed)} AS digest")
        .selectExpr("*", "left(digest, 4) AS bucket")
    )
    buckets = (
        sampling_frame.groupBy("stratum", "bucket")
        .count()
        .selectExpr(
            "stratum",
            "bucket",
            "sum(count) OVER (PARTITION BY stratum ORDER BY bucket) - count AS n_before",
            "sum(count) OVER (PARTITION BY stratum) AS n_stratum",
        )
        .selectExpr(
            "*",
            f"(n_stratum + {sampling_interval - 1}) DIV {sampling_interval} AS n_taken",
        )
        .where("n_before < n_taken")
    )
    rank_in_bucket = (
        "row_number() OVER (PARTITION BY stratum, bucket ORDER BY digest, household_id)"
    )
    return (
        sampling_frame.join(buckets, ["stratum", "bucket"])
        .selectExpr("*", f"n_before + {rank_in_bucket} AS place")
        .where("place <= n_taken")
        .selectExpr("household_id", "stratum", "n_stratum / n_taken AS expansion")
    )
