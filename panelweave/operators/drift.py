"""Profile each wave's composition and detect drift between consecutive waves.

Waves are consecutive in label order, regardless of the gap in years between them. All window
functions in this module run over a few aggregated rows per wave.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs, literal
from panelweave.operators.columns import mask_incomparable
from panelweave.operators.quantiles import exact_median
from panelweave.runtime import broadcast_if_small, checkpointed
from panelweave.spec import PANEL_LENGTHS, PanelSpec

# Maximum allowed change between consecutive waves, in percentage points or years.
SHARE_THRESHOLD = 10.0
METRIC_THRESHOLDS = {"pct_female": 2.0, "mean_age": 1.0, "pct_urban": 3.0}

PROFILE_MEASURES = ("age", "sex", "urban_rural", "hh_income")

_PROFILE_AGG_EXPRS = (
    "avg(int(sex = 2)) * 100 AS pct_female",
    "avg(age) AS mean_age",
    "avg(int(urban_rural = 1)) * 100 AS pct_urban",
)


def with_wave_position(summary: DataFrame) -> DataFrame:
    """Add ``wave_pos``, each wave's rank in label order, to a per-wave summary."""
    return summary.selectExpr("*", "dense_rank() OVER (ORDER BY wave) AS wave_pos")


def panel_length_shares(key_counts: DataFrame) -> DataFrame:
    """Compute the percentage of each wave's rows per panel length, rounded half-even to one decimal."""
    count_exprs = (
        f"sum(IF(max_panel_length = {n}, n_rows, 0)) AS rows_{n}" for n in PANEL_LENGTHS
    )
    stack_args = ", ".join(f"{n}, rows_{n}" for n in PANEL_LENGTHS)
    return (
        key_counts.where("max_panel_length IS NOT NULL")
        .groupBy("wave")
        .agg(*parse_exprs("sum(n_rows) AS total", *count_exprs))
        .selectExpr(
            "*", f"stack({len(PANEL_LENGTHS)}, {stack_args}) AS (panel_length, n_rows)"
        )
        .selectExpr(
            "wave",
            "panel_length",
            "n_rows",
            "rint(n_rows / total * 100 * 10) / 10 AS pct",
        )
    )


def share_drift(shares: DataFrame, threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Return the panel-length shares that change by more than ``threshold`` percentage points."""
    return share_changes(shares).where(f"abs(delta) > {threshold}D")


def share_changes(shares: DataFrame) -> DataFrame:
    """Compare each panel-length share with the previous wave's, if there is one."""
    window = "OVER (PARTITION BY panel_length ORDER BY wave)"
    return shares.selectExpr(
        "wave",
        "panel_length",
        f"lag(wave) {window} AS previous_wave",
        f"lag(pct) {window} AS previous_pct",
        "pct",
    ).selectExpr("*", "pct - previous_pct AS delta")


def get_latest_years(df: DataFrame) -> DataFrame:
    """Return each wave's latest observed year, which may fall outside its label's year range."""
    latest_years = df.groupBy("wave").agg(
        *parse_exprs("max(survey_year) AS survey_year")
    )
    return broadcast_if_small(latest_years)


def get_latest_snapshot(
    df: DataFrame, latest_years: DataFrame | None = None
) -> DataFrame:
    """Filter to each wave's latest year, optionally using a precomputed :func:`get_latest_years` result."""
    latest_years = get_latest_years(df) if latest_years is None else latest_years
    return df.join(latest_years, ["wave", "survey_year"], "left_semi")


def snapshot_profile(snapshot: DataFrame, spec: PanelSpec) -> DataFrame:
    """Summarize a snapshot's sex, age, settlement type and median household income by wave and panel length."""
    group_cols = ["wave", "max_panel_length"]
    weighted = snapshot.where("max_panel_length IS NOT NULL").select(
        *group_cols, *PROFILE_MEASURES
    )
    masked = checkpointed(mask_incomparable(weighted, "age", spec.banded_age_waves))
    medians = exact_median(masked, group_cols, "hh_income", "median_hh_income")
    return (
        masked.groupBy(*group_cols)
        .agg(*parse_exprs("count(*) AS n", *_PROFILE_AGG_EXPRS))
        .join(medians, group_cols, "left")
    )


def wave_profile(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Summarize sex, age and settlement type for each wave's latest year, including rows with no panel length.

    All years are aggregated before filtering to the latest, so ``df`` is scanned only once.
    """
    measure_exprs = (
        f"IF(survey_year IS NULL, NULL, {name}) AS {name}" for name in PROFILE_MEASURES
    )
    latest = (
        mask_incomparable(df, "age", spec.banded_age_waves)
        .selectExpr("wave", "survey_year AS snapshot_year", *measure_exprs)
        .groupBy("wave", "snapshot_year")
        .agg(*parse_exprs("count(snapshot_year) AS n", *_PROFILE_AGG_EXPRS))
        .selectExpr("*", "max(snapshot_year) OVER (PARTITION BY wave) AS latest_year")
        .where("snapshot_year <=> latest_year")
    )
    return with_wave_position(latest).select(
        "wave", "wave_pos", "snapshot_year", "n", *METRIC_THRESHOLDS
    )


def metric_drift(
    profile: DataFrame, thresholds: Mapping[str, float] = METRIC_THRESHOLDS
) -> DataFrame:
    """Return the wave profile metrics that change by more than their thresholds.

    A pair of waves with a null on either side is skipped, with no fallback to an earlier wave.
    """
    return metric_changes(profile, thresholds).where("abs(delta) > threshold")


def metric_changes(profile: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Compare each wave profile metric with the previous wave's and attach its threshold."""
    stack_args = ", ".join(
        f"{literal(name)}, {name}, {threshold}D"
        for name, threshold in thresholds.items()
    )
    window = "OVER (PARTITION BY metric ORDER BY wave)"
    return profile.selectExpr(
        "wave",
        f"stack({len(thresholds)}, {stack_args}) AS (metric, metric_value, threshold)",
    ).selectExpr(
        "wave",
        "metric",
        f"lag(wave) {window} AS previous_wave",
        f"lag(metric_value) {window} AS previous_value",
        "metric_value",
        f"metric_value - lag(metric_value) {window} AS delta",
        "threshold",
    )
