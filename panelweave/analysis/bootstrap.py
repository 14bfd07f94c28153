"""Confidence intervals for poverty and inequality, using a household-level Poisson bootstrap.

Within each replicate, a household's weight is multiplied by a count that depends only on its id. All
of its members and years are therefore resampled together, and task retries are deterministic.

Resampled tables are never shuffled or materialised. Households are sorted by income once and split
into fixed-size slices, and each slice is aggregated for all replicates in one pass. These aggregates
identify the slices containing each replicate's median and poverty line, and only those are reprocessed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelweave.analysis.income import POVERTY_LINE_RATIO, WAVE_YEAR
from panelweave.analysis.inequality import (
    compute_gini_from_slices,
    repartition_by_income,
)
from panelweave.functions.sql import parse_exprs
from panelweave.operators.columns import union_by_name
from panelweave.operators.quantiles import SUM_TOLERANCE, with_cumulative_weights
from panelweave.operators.records import get_latest_per_key
from panelweave.runtime import broadcast_if_small, checkpointed

REPLICATES = 200
SLICE_ROWS = 8192

_REPLICATE = ["replicate", *WAVE_YEAR]
_SLICE = [*WAVE_YEAR, "slice"]
_SLICE_REPLICATE_SCHEMA = "wave string, survey_year smallint, slice long, replicate int"

# Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])

# Computes one estimate per replicate from a slice's incomes, replicate weights and query rows.
_SliceEstimator = Callable[[np.ndarray, np.ndarray, pd.DataFrame], np.ndarray]


def bootstrap_poverty_intervals(
    distribution: DataFrame,
    replicates: int = REPLICATES,
    confidence_level: float = 0.95,
    seed: int = 42,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute percentile intervals and standard errors for the poverty line, poverty rate and Gini.

    The poverty line is re-estimated in every replicate. Returns one row per wave, year and
    ``statistic``, where ``estimate`` is the point estimate from the original sample.
    """
    households = checkpointed(
        repartition_by_income(distribution)
        .sortWithinPartitions(*WAVE_YEAR, "income")
        .selectExpr(
            *WAVE_YEAR,
            f"monotonically_increasing_id() DIV {slice_rows:d} AS slice",
            f"xxhash64(household_id, {seed:d}) AS draw_key",
            "n_people",
            "income",
            "weight",
        )
    )
    slice_sums = checkpointed(_slice_sums(households, replicates))
    poverty_lines = checkpointed(_poverty_lines(households, slice_sums))
    statistics = {
        "poverty_line": poverty_lines,
        "pct_poor": _poverty_rates(households, slice_sums, poverty_lines),
        "gini": compute_gini_from_slices(slice_sums, _REPLICATE).withColumnRenamed(
            "gini", "value"
        ),
    }
    estimates = union_by_name(
        df.selectExpr(*_REPLICATE, f"'{name}' AS statistic", "value")
        for name, df in statistics.items()
    )
    replicate_filter = "FILTER (WHERE replicate > 0)"
    tail_prob = (1 - confidence_level) / 2
    return estimates.groupBy(*WAVE_YEAR, "statistic").agg(
        *parse_exprs(
            "max(value) FILTER (WHERE replicate = 0) AS estimate",
            f"stddev(value) {replicate_filter} AS standard_error",
            f"percentile(value, {tail_prob!r}D) {replicate_filter} AS lower_bound",
            f"percentile(value, {1 - tail_prob!r}D) {replicate_filter} AS upper_bound",
            f"int(count(value) {replicate_filter}) AS n_replicates",
        )
    )


def _slice_sums(households: DataFrame, replicates: int) -> DataFrame:
    """Aggregate by slice and replicate, drop zero-weight groups and add cumulative weights across slices."""

    def aggregate_slice(key: tuple, slice_pdf: pd.DataFrame) -> pd.DataFrame:
        slice_pdf = slice_pdf.sort_values("income")
        replicate_ids = np.arange(replicates + 1)
        counts = _draw_poisson_counts(slice_pdf, replicate_ids)
        weights = counts * slice_pdf.weight.to_numpy()
        amounts = weights * slice_pdf.income.to_numpy()
        gaps = amounts * weights.cumsum(axis=1) - weights * amounts.cumsum(axis=1)
        return pd.DataFrame(
            {
                **dict(zip(_SLICE, key, strict=True)),
                "replicate": replicate_ids,
                "lowest": slice_pdf.income.iloc[0],
                "n_people": counts @ slice_pdf.n_people.to_numpy(),
                "weight": weights.sum(axis=1),
                "amount": amounts.sum(axis=1),
                "gaps": gaps.sum(axis=1),
            }
        )

    agg_schema = (
        "lowest double, n_people long, weight double, amount double, gaps double"
    )
    slice_sums = households.groupBy(*_SLICE).applyInPandas(
        aggregate_slice, f"{_SLICE_REPLICATE_SCHEMA}, {agg_schema}"
    )
    return with_cumulative_weights(slice_sums.where("weight > 0"), _REPLICATE, "slice")


def _poverty_lines(households: DataFrame, slice_sums: DataFrame) -> DataFrame:
    def estimate_line(
        incomes: np.ndarray, weights: np.ndarray, query_pdf: pd.DataFrame
    ) -> np.ndarray:
        cumulative_weights = weights.cumsum(axis=1)
        target_weight = np.minimum(
            query_pdf.half - query_pdf.before, cumulative_weights[:, -1]
        ).to_numpy()
        return (
            POVERTY_LINE_RATIO
            * incomes[(cumulative_weights >= target_weight[:, None]).argmax(axis=1)]
        )

    with_midpoint = slice_sums.selectExpr(
        "*", f"total * {(1 - SUM_TOLERANCE) / 2!r}D AS half"
    )
    return _evaluate_slices(
        households,
        with_midpoint.where("before < half AND half <= through"),
        estimate_line,
    )


def _poverty_rates(
    households: DataFrame, slice_sums: DataFrame, poverty_lines: DataFrame
) -> DataFrame:
    def estimate_rate(
        incomes: np.ndarray, weights: np.ndarray, query_pdf: pd.DataFrame
    ) -> np.ndarray:
        weight_below_line = (
            weights * (incomes < query_pdf.line.to_numpy()[:, None])
        ).sum(axis=1)
        return (
            100 * (query_pdf.before + weight_below_line) / query_pdf.total
        ).to_numpy()

    # Use the last slice that starts below the poverty line. If there is none, the first slice yields a rate of 0.
    with_line = slice_sums.join(
        poverty_lines.selectExpr(*_REPLICATE, "value AS line"), _REPLICATE
    )
    boundary_slices = get_latest_per_key(
        with_line.where("lowest < line OR before = 0"), _REPLICATE, "slice"
    )
    return _evaluate_slices(households, boundary_slices, estimate_rate)


def _evaluate_slices(
    households: DataFrame, queries: DataFrame, estimator: _SliceEstimator
) -> DataFrame:
    """Compute a ``value`` for each (slice, replicate) in ``queries`` by applying ``estimator`` to that slice."""

    def evaluate_slice(
        slice_pdf: pd.DataFrame, query_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        slice_pdf = slice_pdf.sort_values("income")
        weights = (
            _draw_poisson_counts(slice_pdf, query_pdf.replicate.to_numpy())
            * slice_pdf.weight.to_numpy()
        )
        return query_pdf[[*_SLICE, "replicate"]].assign(
            value=estimator(slice_pdf.income.to_numpy(), weights, query_pdf)
        )

    matched = households.join(
        broadcast_if_small(queries.select(*_SLICE).distinct()), _SLICE, "left_semi"
    )
    cogrouped = matched.groupBy(*_SLICE).cogroup(queries.groupBy(*_SLICE))
    return cogrouped.applyInPandas(
        evaluate_slice, f"{_SLICE_REPLICATE_SCHEMA}, value double"
    )


def _draw_poisson_counts(slice_pdf: pd.DataFrame, replicates: np.ndarray) -> np.ndarray:
    """Return the resampling count for each replicate and row. Replicate 0 is the original sample.

    Each count comes from a SplitMix64 generator seeded by the household and indexed by the replicate.
    """
    offsets = replicates.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    bits = slice_pdf.draw_key.to_numpy().view(np.uint64) + offsets
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    counts = _POISSON_CDF.searchsorted(bits / 2.0**64)
    counts[replicates == 0] = 1
    return counts
