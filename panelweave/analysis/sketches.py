"""Approximate aggregations using fixed-size sketches.

Each task aggregates its own partition and only the sketches are shuffled, so every estimate takes a
single scan, regardless of cardinality or group skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelweave.functions.sql import all_present, parse_exprs
from panelweave.operators.columns import melt, union_by_name
from panelweave.spec import PERSON_YEAR, PanelSpec, Roles

MONEY_MEASURES = (
    "wage",
    "business_income",
    "pension",
    "personal_income",
    "rent",
    "shared_income",
    "hh_income",
)

# Amounts reported directly by respondents, as opposed to derived totals.
REPORTED_MONEY_MEASURES = ("wage", "business_income", "pension", "rent")

# 2^14 buckets give distinct counts a standard error of about 0.8 percent.
_SKETCH_LG_K = 14

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# With this many counters, the error in a frequent amount's count is under 0.2 percent of the total count.
_MAX_ITEMS_TRACKED = 2000
MIN_HEAPING_SHARE = 0.015


def people_sketches(roster_rows: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of individual IDs per wave and year."""
    return (
        roster_rows.where(all_present(PERSON_YEAR))
        .groupBy("wave", "survey_year")
        .agg(
            *parse_exprs(
                "count(*) AS n_rows",
                f"hll_sketch_agg(individual_id, {_SKETCH_LG_K}) AS people",
            )
        )
    )


def approx_distinct_people(sketches: DataFrame) -> DataFrame:
    """Merge :func:`people_sketches` from one or more loads into distinct counts by year, by wave and overall."""
    agg_exprs = parse_exprs(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "hll_sketch_estimate(hll_union_agg(people)) AS approx_people",
    )
    grouping_sets = {"year": ["wave", "survey_year"], "wave": ["wave"], "all": []}
    return union_by_name(
        sketches.groupBy(*group_cols)
        .agg(*agg_exprs)
        .selectExpr(f"'{level}' AS group_level", "*")
        for level, group_cols in grouping_sets.items()
    )


def approx_wave_overlap(roster_rows: DataFrame) -> DataFrame:
    """Estimate the number of people in the union and intersection of each wave pair using theta sketches."""
    wave_sketches = (
        roster_rows.where("individual_id IS NOT NULL")
        .groupBy("wave")
        .agg(*parse_exprs(f"theta_sketch_agg(individual_id, {_SKETCH_LG_K}) AS people"))
        .selectExpr("*", "row_number() OVER (ORDER BY wave) AS place")
    )
    later_sketches = wave_sketches.where("place > 1").selectExpr(
        "wave AS wave_b",
        "people AS people_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_size = f"theta_sketch_estimate(theta_union(people, people_b, {_SKETCH_LG_K}))"
    intersection_size = "theta_sketch_estimate(theta_intersection(people, people_b))"
    return wave_sketches.join(later_sketches, "place").selectExpr(
        "wave AS wave_a",
        "wave_b",
        f"{union_size} AS approx_union",
        f"least({intersection_size}, {union_size}) AS approx_shared",
    )


def unpivot_amounts(
    surveys: Roles, measures: Sequence[str], spec: PanelSpec
) -> DataFrame:
    """Unpivot measures to one row per non-zero ``amount``. Expects typed tables with source column names."""
    codes = [spec.measures[name] for name in measures]
    return union_by_name(
        melt(
            table,
            ["wave", "survey_year"],
            [c for c in codes if c in table.columns],
            "amount",
        )
        for table in surveys.values()
    ).where("amount != 0")


def approx_quantiles(
    amounts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute counts and approximate percentiles of :func:`unpivot_amounts` per variable, wave and year."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    group_cols = ["variable_code", "wave", "survey_year"]
    quantiles_expr = (
        f"percentile_approx(amount, array({probabilities}), {_RANK_ACCURACY}) AS cuts"
    )
    return (
        amounts.where("survey_year IS NOT NULL")
        .groupBy(*group_cols)
        .agg(*parse_exprs("count(*) AS n_values", quantiles_expr))
        .selectExpr(
            *group_cols,
            "n_values",
            *(f"cuts[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def approx_heaped_amounts(amounts: DataFrame) -> DataFrame:
    """Find :func:`unpivot_amounts` values with a frequency of about 1.5 percent or more per variable and wave."""
    top_k_expr = f"approx_top_k(amount, {int(1 / MIN_HEAPING_SHARE) * 2}, {_MAX_ITEMS_TRACKED}) AS frequent"
    return (
        amounts.groupBy("variable_code", "wave")
        .agg(*parse_exprs("count(*) AS n_values", top_k_expr))
        .selectExpr(
            "variable_code",
            "wave",
            "inline(frequent) AS (amount, approx_count)",
            "n_values",
        )
        .where(f"approx_count >= {MIN_HEAPING_SHARE}D * n_values")
    )
