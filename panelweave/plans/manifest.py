"""Build and read the release manifest: dataset metadata, provenance and validation results."""

from __future__ import annotations

import platform
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, Row, SparkSession

import panelweave
from panelweave.functions.waves import DISPLAY_LABEL
from panelweave.operators.findings import CHECKS
from panelweave.plans.validate import ValidationResult
from panelweave.runtime import collect_small, local_table
from panelweave.sources.checksums import NOT_FOUND, output_checksum
from panelweave.sources.storage import literal_path
from panelweave.spec import PANEL_LENGTHS, PanelSpec

MANIFEST_FILE = "manifest.json"
CODEBOOK_FOLDER = "codebook"

_KEY_NOTES = {
    "wave": "The four-year release that the row comes from, as four two-digit years.",
    "max_panel_length": "The most years, 2 to 4, over which the wave follows the person.",
    "survey_year": "The year of the visit.",
    "individual_id": "The person's id, as text. Null on a row that describes only a household.",
}
_DERIVED_NOTES = {
    "max_panel_length": "The longest panel for which the person has a weight in the wave.",
    "is_duplicate": "True on all rows of a person who has two rows in any one wave and year.",
}

_MANIFEST_SCHEMA = """
    dataset struct<name: string, version: string, previous_version: string, release_date: date,
        created_by: string>,
    provenance struct<
        raw_sources: array<struct<wave: string, folder: string, separator: string,
            files_sha256: map<string, string>>>,
        repository: string, branch: string, commit: string, output_sha256: string,
        runtime: map<string, string>>,
    schema struct<codebook_ref: string, n_rows: long, n_cols: int, unit_of_observation: string,
        panel_waves: array<string>, key_variables: map<string, string>,
        weight_variables: map<string, string>, derived_variables: map<string, string>>,
    changelog array<struct<version: string, previous_version: string, type: string, description: string,
        rationale: string, variables_affected: string, n_added: long, n_removed: long, n_changed: long>>,
    quality struct<null_keys: map<string, long>, duplicates: map<string, long>,
        known_issues: map<string, string>,
        validation: map<string, struct<status: string, n_violations: long, n_findings: long,
            detail: string, note: string, n_compared: long, thresholds: map<string, double>,
            waves_compared: map<string, array<string>>, waves_skipped: map<string, array<string>>>>>
"""


@dataclass(frozen=True)
class ChangeDescription:
    """Publisher-supplied fields for a release's changelog entry.

    If omitted, ``type`` defaults to ``initial`` or ``revision``, and ``variables_affected`` is
    derived by comparing the panel with the previous release.
    """

    type: str | None = None
    description: str = ""
    rationale: str = ""
    variables_affected: str | None = None


@dataclass(frozen=True)
class ReleaseInfo:
    """Release metadata supplied by the publisher."""

    version: str
    previous_version: str = ""
    dataset: str = "household-income-panel"
    source_org: str = "unknown"
    created_by: str = "unknown"
    repository: str = "unknown"
    git_branch: str = "unknown"
    git_commit: str = "unknown"
    created_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    change: ChangeDescription = ChangeDescription()


def dataset_metadata(info: ReleaseInfo, waves: Sequence[str]) -> dict[str, str]:
    """Return the key-value metadata embedded in every data file so a standalone file can be traced."""
    return {
        "dataset": info.dataset,
        "source_org": info.source_org,
        "waves": " | ".join(waves),
        "created_at": info.created_at.isoformat(),
        "git_commit": info.git_commit,
        "codebook_ref": f"/{CODEBOOK_FOLDER}",
        "manifest_sidecar": f"/{MANIFEST_FILE}",
    }


def build_release_manifest(
    info: ReleaseInfo,
    spec: PanelSpec,
    waves: Sequence[str],
    column_names: Mapping[str, str],
    n_rows: int,
    validation: ValidationResult,
    data_checksums: DataFrame,
    source_checksums: DataFrame | None,
    changelog: Sequence[Mapping[str, Any]],
) -> dict[str, Any]:
    """Build the manifest's five sections from small summary tables.

    ``column_names`` maps each panel column to its published name.
    """
    spark = data_checksums.sparkSession
    labels = local_table(spark, ([wave] for wave in waves), "wave string").selectExpr(
        DISPLAY_LABEL
    )
    weight_notes = {
        spec.measures[
            f"panel_weight_{n}y"
        ]: f"People that the person stands for over {n} years."
        for n in PANEL_LENGTHS
    }

    def key_by_published_name(notes: Mapping[str, str]) -> dict[str, str]:
        return {
            column_names[name]: note
            for name, note in notes.items()
            if name in column_names
        }

    return {
        "dataset": {
            "name": info.dataset,
            "version": info.version,
            "previous_version": info.previous_version,
            "release_date": info.created_at.date().isoformat(),
            "created_by": info.created_by,
        },
        "provenance": {
            "raw_sources": (
                []
                if source_checksums is None
                else _group_sources_by_wave(source_checksums)
            ),
            "repository": info.repository,
            "branch": info.git_branch,
            "commit": info.git_commit,
            "output_sha256": output_checksum(data_checksums).first().output_sha256,
            "runtime": {
                "python": platform.python_version(),
                "spark": spark.version,
                "pyarrow": pyarrow.__version__,
                "panelweave": panelweave.__version__,
            },
        },
        "schema": {
            "codebook_ref": f"/{CODEBOOK_FOLDER}",
            "n_rows": n_rows,
            "n_cols": len(column_names),
            "unit_of_observation": "A person in a year, once for each wave that covers the year.",
            "panel_waves": [label for (label,) in collect_small(labels, "the catalog")],
            "key_variables": key_by_published_name(_KEY_NOTES),
            "weight_variables": key_by_published_name(weight_notes),
            "derived_variables": key_by_published_name(_DERIVED_NOTES),
        },
        "changelog": list(changelog),
        "quality": _build_quality_section(validation, spec),
    }


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest as a single-row DataFrame with one column per section."""
    return spark.read.json(
        literal_path(path), _MANIFEST_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def manifest_summary(manifest: DataFrame) -> DataFrame:
    """Return one flat row of the manifest metrics that determine whether a release is fit for use."""
    digests_expr = "flatten(transform(provenance.raw_sources, wave -> map_values(wave.files_sha256)))"
    return manifest.selectExpr(
        "dataset.version",
        "dataset.release_date",
        "schema.n_rows",
        "array_join(schema.panel_waves, ' | ') AS panel_waves",
        f"size(filter({digests_expr}, digest -> digest != '{NOT_FOUND}')) AS n_files_hashed",
        f"size(filter({digests_expr}, digest -> digest = '{NOT_FOUND}')) AS n_files_not_found",
        "quality.null_keys['max_panel_length'] AS null_length",
        "quality.null_keys['survey_year'] AS null_year",
        "quality.null_keys['individual_id'] AS null_person",
        "quality.duplicates['n_rows'] AS n_duplicate_rows",
        "quality.duplicates['n_people'] AS n_duplicate_ids",
        "quality.validation['wave_range'].status AS range_status",
        "quality.validation['published_sizes'].status AS published_status",
        "quality.validation['metric_drift'].status AS drift_status",
        "provenance.output_sha256",
    )


def _group_sources_by_wave(checksums: DataFrame) -> list[dict[str, Any]]:
    sources_by_wave: dict[str, dict[str, Any]] = {}
    for file in sorted(collect_small(checksums, "the file list")):
        source_info = {
            "wave": file.wave,
            "folder": file.folder,
            "separator": file.field_sep,
        }
        entry = sources_by_wave.setdefault(
            file.wave, {**source_info, "files_sha256": {}}
        )
        entry["files_sha256"][file.file_name] = file.sha256
    return list(sources_by_wave.values())


def _summarize_check_coverage(evidence: Sequence[Row]) -> dict[str, Any]:
    """Summarize a check's comparison count and each subcheck's threshold and compared and skipped waves."""
    subchecks = sorted({row.check_name for row in evidence})

    def group_waves_by_subcheck(compared: bool) -> dict[str, list[str]]:
        matching_rows = [row for row in evidence if (row.n_compared > 0) == compared]
        return {
            name: sorted(row.wave for row in matching_rows if row.check_name == name)
            for name in subchecks
        }

    n_compared = sum(row.n_compared for row in evidence)
    return {
        "note": None if n_compared else "Nothing was compared.",
        "n_compared": n_compared,
        "thresholds": {
            row.check_name: row.threshold
            for row in evidence
            if row.threshold is not None
        },
        "waves_compared": group_waves_by_subcheck(True),
        "waves_skipped": group_waves_by_subcheck(False),
    }


def _build_quality_section(
    validation: ValidationResult, spec: PanelSpec
) -> dict[str, Any]:
    null_counts = validation.tables["null_keys"].select("column_name", "n_null")
    null_keys = dict(collect_small(null_counts, "the null profile"))
    checks = {
        row.check_name: row.asDict()
        for row in collect_small(validation.report, "the report")
    }
    evidence: dict[str, list[Row]] = {name: [] for name in CHECKS}
    for row in collect_small(validation.tables["evidence"], "the evidence"):
        evidence.get(row.check_name, evidence["metric_drift"]).append(row)
    issues = {
        "household_only_rows": (
            f"{null_keys['individual_id']:,} rows have no person: a registered household stays in"
            " the panel even with nobody on its roster. Leave them out when analysing people."
        )
    }
    if spec.banded_age_waves:
        issues["age_bands"] = (
            f"Age is a band number, not years, in wave {', '.join(spec.banded_age_waves)}."
            " It cannot be averaged or compared with other waves."
        )
    return {
        "null_keys": null_keys,
        "duplicates": validation.tables["duplicates"].first().asDict(),
        "known_issues": issues,
        "validation": {
            name: {
                key: value for key, value in checks[name].items() if key != "check_name"
            }
            | _summarize_check_coverage(evidence[name])
            for name in CHECKS
        },
    }
