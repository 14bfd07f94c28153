"""Exact medians and weighted quantiles for groups of any size.

``median`` and ``percentile`` hold an entire group in one task's memory, and a windowed cumulative
sum sorts it in one task. This module instead uses a histogram to locate the bin containing each
target rank. Those bins are refined until they are small, and only they are sorted. Every pass
aggregates before its shuffle, so the input rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs
from panelweave.operators.joins import null_safe_join
from panelweave.runtime import SMALL_TABLE_ROWS, checkpointed

MAX_SORTED_ROWS = 1_000_000

# 16 bins per power of two, numbered in value order. 2^-1074 is the smallest positive double.
_LOG_BIN_EXPR = (
    "coalesce(bigint(signum(value) * floor(16 * (log2(abs(value)) + 1075))), 0)"
)
_LINEAR_BIN_EXPR = "floor(try_divide(value - low, high - low) * 4096)"
_BIN_AGG_EXPRS = (
    "sum(weight) AS weight",
    "count(*) AS n",
    "min(value) AS low",
    "max(value) AS high",
)

# A cumulative weight that should equal a rank may fall just below it due to floating-point error.
SUM_TOLERANCE = 1e-12


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    weight_expr: str,
    probabilities: Mapping[str, float],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight fraction reaches each probability.

    The result has one column per key of ``probabilities``. Weights must be positive. ``df`` is
    scanned at least twice, so it should be materialized.
    """
    rank_exprs = {
        name: f"total * {prob * (1 - SUM_TOLERANCE)!r}D"
        for name, prob in probabilities.items()
    }
    return _values_at_ranks(
        df, group_cols, value_expr, weight_expr, rank_exprs, max_sorted_rows
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    output_col: str,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return each group's median as ``output_col``, averaging the two middle values for even counts.

    All-null groups are omitted. ``df`` is scanned at least twice, so it should be materialized.
    """
    rank_exprs = {
        "lower": "double(ceil(total / 2))",
        "upper": "double(floor(total / 2) + 1)",
    }
    middle_values = _values_at_ranks(
        df, group_cols, value_expr, "1", rank_exprs, max_sorted_rows
    )
    return middle_values.selectExpr(
        *group_cols, f"lower / 2 + upper / 2 AS {output_col}"
    )


def with_cumulative_weights(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Add per-group cumulative weights ``before`` (exclusive) and ``through`` (inclusive), plus ``total``."""
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING"
    return df.selectExpr(
        "*",
        f"coalesce(sum(weight) OVER ({window} AND 1 PRECEDING), 0) AS before",
        f"sum(weight) OVER ({window} AND CURRENT ROW) AS through",
        f"sum(weight) OVER ({window} AND UNBOUNDED FOLLOWING) AS total",
    )


def _values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    weight_expr: str,
    rank_exprs: Mapping[str, str],
    max_sorted_rows: int,
) -> DataFrame:
    binned_df = (
        df.selectExpr(
            *group_cols,
            f"double({value_expr}) AS value",
            f"double({weight_expr}) AS weight",
        )
        .where("value IS NOT NULL")
        .selectExpr("*", f"{_LOG_BIN_EXPR} AS bin")
    )
    rank_bins = _find_initial_rank_bins(binned_df, group_cols, rank_exprs)
    sortable = False
    while not sortable:
        rank_bins = checkpointed(rank_bins)
        n_bins, max_bin_rows = rank_bins.selectExpr(
            "count(*)", "max(IF(low < high, n, 0))"
        ).first()
        sortable = (max_bin_rows or 0) <= max_sorted_rows
        if n_bins <= SMALL_TABLE_ROWS:
            rank_bins = rank_bins.hint("broadcast")
        candidates = null_safe_join(binned_df, rank_bins, [*group_cols, "bin"]).where(
            "low <= value AND value <= high"
        )
        rank_bins = _refine_rank_bins(
            candidates, group_cols, "value" if sortable else _LINEAR_BIN_EXPR
        )
    pivot_exprs = (
        f"max(CASE WHEN target = '{name}' THEN low END) AS {name}"
        for name in rank_exprs
    )
    return rank_bins.groupBy(*group_cols).agg(*parse_exprs(*pivot_exprs))


def _filter_to_rank_bins(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep the bin containing each rank and make the rank relative to the start of that bin."""
    return bins.where(
        "before < least(rank, total) AND least(rank, total) <= through"
    ).selectExpr(
        *group_cols, "target", "bin", "rank - before AS rank", "n", "low", "high"
    )


def _find_initial_rank_bins(
    df: DataFrame, group_cols: Sequence[str], rank_exprs: Mapping[str, str]
) -> DataFrame:
    histogram = df.groupBy(*group_cols, "bin").agg(*parse_exprs(*_BIN_AGG_EXPRS))
    stack_args = ", ".join(f"'{name}', {rank}" for name, rank in rank_exprs.items())
    candidate_bins = with_cumulative_weights(histogram, group_cols, "bin").selectExpr(
        "*", f"stack({len(rank_exprs)}, {stack_args}) AS (target, rank)"
    )
    return _filter_to_rank_bins(candidate_bins, group_cols)


def _refine_rank_bins(
    df: DataFrame, group_cols: Sequence[str], sub_bin_expr: str
) -> DataFrame:
    sub_bins = (
        df.selectExpr(
            *group_cols,
            "target",
            "bin",
            "rank",
            "value",
            "weight",
            f"{sub_bin_expr} AS part",
        )
        .groupBy(*group_cols, "target", "bin", "rank", "part")
        .agg(*parse_exprs(*_BIN_AGG_EXPRS))
    )
    return _filter_to_rank_bins(
        with_cumulative_weights(sub_bins, [*group_cols, "target"], "part"), group_cols
    )
