"""Run all release checks on a stored panel. Violations are reported but never fail the job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from panelweave.operators import drift, evidence, keys, sizes
from panelweave.operators.columns import select_measures
from panelweave.operators.findings import CHECKS, describe_findings
from panelweave.operators.people import key_counts
from panelweave.runtime import run_concurrently, temporary_folder
from panelweave.sources.storage import store_table
from panelweave.spec import PANEL_KEY, PanelSpec


@dataclass(frozen=True)
class QualitySpec:
    """Drift thresholds and settings for sampling duplicate examples."""

    share_threshold: float = drift.SHARE_THRESHOLD
    metric_thresholds: Mapping[str, float] = field(
        default_factory=drift.METRIC_THRESHOLDS.copy
    )
    example_count: int = keys.EXAMPLE_COUNT
    example_seed: int = keys.EXAMPLE_SEED


DEFAULT_QUALITY = QualitySpec()


@dataclass(frozen=True)
class ValidationResult:
    """The stored report (one row per check) and its supporting tables, keyed by name."""

    report: DataFrame
    tables: Mapping[str, DataFrame]


def run_quality_checks(
    panel: DataFrame,
    raw_roster_keys: DataFrame,
    published_sizes: DataFrame,
    spec: PanelSpec,
    folder: str,
    quality: QualitySpec = DEFAULT_QUALITY,
    waves: DataFrame | None = None,
) -> ValidationResult:
    """Validate a panel and write the report, evidence, findings and summaries to a new folder.

    The panel is first aggregated to key counts. Summaries are computed concurrently from those
    counts and from column-pruned scans, and the comparisons read only the summaries.

    Args:
        panel: a stored panel with standard key names and source codes as column names.
        raw_roster_keys: the roster's wave, person and year, read independently of the panel.
        published_sizes: the agency's cumulative sample sizes.
        waves: additional waves to list in the evidence, even if they had no data to compare.
    """
    spark = panel.sparkSession

    def store_tables(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        def make_task(name: str) -> Callable[[], DataFrame]:
            return lambda: store_table(builders[name](), f"{folder}/{name}.parquet")

        return run_concurrently(spark, {name: make_task(name) for name in builders})

    profile_df = select_measures(panel, [*PANEL_KEY, *drift.PROFILE_MEASURES], spec)
    with temporary_folder(spark) as temp_dir:
        counts = store_table(key_counts(panel), f"{temp_dir}/key_counts")
        summaries = store_tables(
            key_strata=lambda: evidence.key_strata(counts),
            raw_counts=lambda: sizes.reconcile_raw_counts(counts, raw_roster_keys),
            duplicates=lambda: keys.duplicate_summary(counts),
            duplicate_keys=lambda: keys.duplicate_keys(counts),
            duplicate_examples=lambda: keys.duplicate_examples(
                counts, quality.example_count, quality.example_seed
            ),
            panel_lengths=lambda: sizes.panel_length_pivot(counts),
            wave_profile=lambda: drift.wave_profile(profile_df, spec),
            snapshot_profile=lambda: drift.snapshot_profile(
                drift.get_latest_snapshot(profile_df), spec
            ),
        )
    sample_sizes = sizes.cumulative_sample_sizes(summaries["panel_lengths"])
    reconciled = {
        "published_sizes": sizes.reconcile_published(sample_sizes, published_sizes)
    }
    strata = summaries["key_strata"]
    shares = drift.panel_length_shares(strata)
    thresholds = quality.share_threshold, quality.metric_thresholds
    evidence_waves = strata if waves is None else waves
    tables = summaries | store_tables(
        evidence=lambda: evidence.validation_evidence(
            evidence_waves, summaries | reconciled, *thresholds
        ),
        wave_range=lambda: keys.out_of_range_counts(strata),
        null_keys=lambda: keys.null_profile(strata),
        length_shares=lambda: shares,
        sample_sizes=lambda: sample_sizes,
        published_sizes=lambda: reconciled["published_sizes"],
        share_drift=lambda: drift.share_drift(shares, quality.share_threshold),
        metric_drift=lambda: drift.metric_drift(
            summaries["wave_profile"], quality.metric_thresholds
        ),
    )
    report = describe_findings({name: tables[name] for name in CHECKS})
    return ValidationResult(store_table(report, f"{folder}/report.parquet"), tables)
