"""Weighted Gini coefficient, computed from pairwise income differences without a self-join.

With rows sorted by income, two cumulative sums give the total difference between a row and all preceding
rows. The same applies between a slice of rows and all preceding slices, so no task sorts more than a slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.analysis.income import WAVE_YEAR
from panelweave.functions.sql import parse_exprs

_SUM_EXPRS = [
    f"sum({name}) AS {name}" for name in ("n_people", "weight", "amount", "gaps")
]


def repartition_by_income(distribution: DataFrame) -> DataFrame:
    """Range-partition households evenly by wave, year and income."""
    return distribution.repartitionByRange(*WAVE_YEAR, "income", "household_id")


def income_gini(distribution: DataFrame) -> DataFrame:
    """Compute the person count, weighted mean income and Gini coefficient per wave and year."""
    slice_key = [*WAVE_YEAR, "slice"]
    slices = (
        repartition_by_income(distribution)
        .selectExpr("*", "spark_partition_id() AS slice", "weight * income AS amount")
        .selectExpr("*", f"{_pairwise_gaps_expr(slice_key, 'income')} AS gaps")
        .groupBy(*slice_key)
        .agg(*parse_exprs(*_SUM_EXPRS))
    )
    return compute_gini_from_slices(slices, WAVE_YEAR)


def compute_gini_from_slices(slices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's mean income and Gini from slice aggregates numbered in income order.

    Each slice has ``n_people``, ``weight``, ``amount`` (weight times income) and ``gaps`` (the weighted
    sum of pairwise income differences within the slice).
    """
    return (
        slices.withColumn(
            "gaps", F.expr(f"gaps + ({_pairwise_gaps_expr(group_cols, 'slice')})")
        )
        .groupBy(*group_cols)
        .agg(*parse_exprs(*_SUM_EXPRS))
        .selectExpr(
            *group_cols,
            "n_people",
            "amount / weight AS mean_income",
            "CASE WHEN amount > 0 THEN round(gaps / weight / amount, 8) END AS gini",
        )
    )


def _pairwise_gaps_expr(partition_cols: Sequence[str], order_col: str) -> str:
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    return f"amount * sum(weight) {window} - weight * sum(amount) {window}"
