"""Publish and read panel releases.

A release is staged in a folder that is not visible to readers. Once its data, validation results,
codebook and manifest are written, a single commit replaces the previous release. ``current.json``
in the output folder is then updated to point to it, for consumers that do not use this library.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelweave.operators.assemble import build_panel
from panelweave.operators.codebook import annotate_columns, variable_dictionary
from panelweave.operators.columns import rename
from panelweave.operators.joins import selective_semi_join
from panelweave.operators.versions import changed_columns, find_changed_keys
from panelweave.plans import changelog, manifest
from panelweave.plans.build import with_readable_names
from panelweave.plans.ingest import (
    QUARANTINE,
    ingest,
    load_report,
    require_join_columns,
)
from panelweave.plans.manifest import CODEBOOK_FOLDER, MANIFEST_FILE, ReleaseInfo
from panelweave.plans.validate import (
    DEFAULT_QUALITY,
    QualitySpec,
    ValidationResult,
    run_quality_checks,
)
from panelweave.presets import CORE
from panelweave.runtime import (
    checkpointed,
    collect_small,
    run_concurrently,
    local_table,
    meanwhile,
    temporary_folder,
)
from panelweave.settings import reuse_shuffles
from panelweave.sources.annotated import read_dataset_metadata, write_annotated
from panelweave.sources.checksums import (
    compare_checksums,
    file_checksums,
    folder_checksums,
)
from panelweave.sources.commits import CommitLog
from panelweave.sources.delivery import (
    FileDelivery,
    list_expected_files,
    scan_roster_keys,
)
from panelweave.sources.sheets import Codebook, write_codebook
from panelweave.sources.storage import Storage, literal_path, store_table, write_table
from panelweave.spec import MEMBER_YEAR, PanelSpec, Roles

POINTER_FILE = "current.json"
PANEL = "panel"
VALIDATION = "validation"
DATA_CHECKSUMS = "data_checksums"
SOURCE_CHECKSUMS = "source_checksums"


@dataclass(frozen=True)
class Release:
    """A published release: its folder and the panel's internal column names, in order."""

    spark: SparkSession
    folder: str
    working_names: Sequence[str]

    def path(self, table: str) -> str:
        """Where one of the release's tables lies, such as ``panel`` or ``validation/report``."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str = PANEL) -> DataFrame:
        """Read a release table using the schema and metadata stored in its files."""
        return self.spark.read.parquet(literal_path(self.path(name)))

    def working_panel(self) -> DataFrame:
        """Read the panel with standard key names and source codes instead of the codebook names."""
        return self.table().toDF(*self.working_names)

    def dataset_metadata(self) -> dict[str, str]:
        """Return the key-value metadata stored in the data files."""
        return read_dataset_metadata(self.spark, self.path(PANEL))

    def manifest(self) -> DataFrame:
        """Read the manifest as a single-row DataFrame."""
        return manifest.read_manifest(self.spark, f"{self.folder}/{MANIFEST_FILE}")

    def changelog(self) -> list[dict[str, Any]]:
        """Return the changelog entries, oldest first, or an empty list if there is no manifest."""
        path = f"{self.folder}/{MANIFEST_FILE}"
        storage = Storage(self.spark, path)
        return (
            json.loads(storage.read_bytes(path))["changelog"]
            if storage.exists(path)
            else []
        )

    def verify(self) -> DataFrame:
        """Recompute each data file's checksum and compare it with the recorded one."""
        actual_checksums = folder_checksums(self.spark, self.path(PANEL))
        return compare_checksums(self.table(DATA_CHECKSUMS), actual_checksums)


@dataclass(frozen=True)
class ReleaseInput:
    """The inputs needed to build a release.

    Attributes:
        roles: the typed role tables with standardized key names.
        raw_roster_keys: the roster keys, read independently of ``roles`` for reconciliation.
        published_sizes: the agency's cumulative sample sizes.
        waves: the catalog's wave labels, in ascending order.
        source_checksums: returns the source file checksums. Called last, just before the manifest is built.
    """

    spec: PanelSpec
    roles: Roles
    raw_roster_keys: DataFrame
    codebook: Codebook
    published_sizes: DataFrame
    waves: Sequence[str]
    source_checksums: Callable[[], DataFrame] | None = None


def get_current_release(spark: SparkSession, output_folder: str) -> Release:
    """Return the latest release published to ``output_folder``."""
    log = CommitLog(spark, output_folder)
    state = log.latest().state
    if not state:
        raise FileNotFoundError(f"no release has been published to {output_folder}")
    return Release(spark, log.path(state["folder"]), state["working_names"])


def resolve_release_paths(spark: SparkSession, output_folder: str) -> dict[str, str]:
    """Resolve the current release's ``folder`` and ``panel`` paths from the pointer file."""
    root = output_folder.rstrip("/")
    relative_paths = json.loads(
        Storage(spark, root).read_bytes(f"{root}/{POINTER_FILE}")
    )
    return {name: f"{root}/{path}" for name, path in relative_paths.items()}


def write_release(panel: DataFrame, output_folder: str) -> Release:
    """Publish a table as is, with checksums but no validation, codebook or manifest."""
    staged = _StagedRelease(panel, output_folder)
    write_table(panel, staged.release.path(PANEL))
    staged.record_checksums()
    return staged.commit()


def publish_release(
    source: ReleaseInput,
    info: ReleaseInfo,
    output_folder: str,
    quality: QualitySpec = DEFAULT_QUALITY,
    **attachments: DataFrame,
) -> Release:
    """Build, annotate, validate and publish the panel. Failed checks are recorded but non-blocking.

    The panel is written once, and the checks run on the staged files before readers can see them.
    The changelog entry comes from a diff against the previous release. ``attachments`` are stored
    alongside the panel.
    """
    spark = source.raw_roster_keys.sparkSession
    with reuse_shuffles(spark):
        panel = build_panel(source.roles, source.spec)
    renamed_panel = with_readable_names(panel, source.codebook.values, source.spec)
    staged = _StagedRelease(panel, output_folder)
    release = staged.release

    def write_panel() -> int:
        annotated = annotate_columns(
            renamed_panel, variable_dictionary(source.codebook.variables)
        )
        with reuse_shuffles(spark):
            return write_annotated(
                annotated,
                release.path(PANEL),
                manifest.dataset_metadata(info, source.waves),
            )

    def validate() -> ValidationResult:
        reference_tables = source.raw_roster_keys, source.published_sizes
        folder = f"{release.folder}/{VALIDATION}"
        waves = local_table(spark, zip(source.waves), "wave string")
        return run_quality_checks(
            release.working_panel(),
            *reference_tables,
            source.spec,
            folder,
            quality,
            waves,
        )

    write_tasks = {
        name: partial(store_table, table, release.path(name))
        for name, table in attachments.items()
    }
    copy_codebook = partial(
        write_codebook, source.codebook, f"{release.folder}/{CODEBOOK_FOLDER}"
    )
    write_results = run_concurrently(
        spark, {PANEL: write_panel, CODEBOOK_FOLDER: copy_codebook, **write_tasks}
    )
    compare = partial(_changelog, staged.previous, release, info, source.spec)
    audit_results = run_concurrently(
        spark,
        {VALIDATION: validate, DATA_CHECKSUMS: staged.record_checksums, "log": compare},
    )
    checksums = source.source_checksums and store_table(
        source.source_checksums(), release.path(SOURCE_CHECKSUMS)
    )
    staged.record_manifest(
        manifest.build_release_manifest(
            info,
            source.spec,
            source.waves,
            column_names=dict(zip(panel.columns, renamed_panel.columns, strict=True)),
            n_rows=write_results[PANEL],
            validation=audit_results[VALIDATION],
            data_checksums=audit_results[DATA_CHECKSUMS],
            source_checksums=checksums,
            changelog=audit_results["log"],
        )
    )
    return staged.commit()


def release_from_files(
    input_folder: str,
    output_folder: str,
    info: ReleaseInfo,
    codebook: Codebook,
    catalog: DataFrame,
    published_sizes: DataFrame | None = None,
    spec: PanelSpec = CORE,
    quality: QualitySpec = DEFAULT_QUALITY,
    strict: bool = False,
    check_columns: bool = True,
) -> Release:
    """Run the full release pipeline on the source files: ingest, join, clean, validate and publish.

    Args:
        input_folder: base path for the folders listed in the catalog.
        output_folder: where to publish the release, replacing any previous one.
        info: the version, previous version and other release metadata.
        codebook: the sheets that define column names and descriptions.
        catalog: each wave's ``folder``, ``file_prefix`` and ``field_sep``.
        published_sizes: the agency's sample sizes to reconcile against, if available.
        strict: fail on a missing file or rejected line instead of skipping it.
        check_columns: match headers case-insensitively, and fail before any join if a file is missing
            a key or panel weight. If false, names must match exactly and missing columns are null.
    """
    spark = catalog.sparkSession
    if published_sizes is None:
        published_sizes = local_table(
            spark, [], "wave string, panel_length int, published long"
        )
    delivery = FileDelivery(spark, input_folder, list_expected_files(catalog))
    if check_columns:
        delivery = delivery.spelled_as(spec)
        require_join_columns(delivery, spec)
    # Hashing a file cannot be split across tasks, so start it first in the background and await it last.
    checksum_job = meanwhile(spark, partial(checkpointed, file_checksums(delivery)))
    with checksum_job as source_checksums, temporary_folder(spark) as temp_dir:
        loaded = ingest(delivery, spec, temp_dir, strict)
        source = ReleaseInput(
            spec=spec,
            roles=loaded.roles(spec),
            raw_roster_keys=scan_roster_keys(delivery, spec),
            codebook=codebook,
            published_sizes=published_sizes,
            waves=delivery.waves,
            source_checksums=source_checksums,
        )
        attachments = {
            QUARANTINE: loaded.quarantine,
            "load_report": load_report(loaded, delivery),
        }
        return publish_release(source, info, output_folder, quality, **attachments)


def _changelog(
    previous: Release | None, new: Release, info: ReleaseInfo, spec: PanelSpec
) -> list[dict[str, Any]]:
    """Return the previous changelog plus a new entry. Values set in ``info.change`` override computed ones."""
    entry = {"version": info.version, "previous_version": info.previous_version}
    entry |= {
        "type": "revision" if previous or info.previous_version else "initial",
        "variables_affected": "all",
    }
    if previous:
        entry |= _compare_releases(previous, new, spec)
    entry |= {
        name: value for name, value in asdict(info.change).items() if value is not None
    }
    return [*(previous.changelog() if previous else ()), entry]


def _compare_releases(
    previous: Release, new: Release, spec: PanelSpec
) -> dict[str, Any]:
    """Compute the affected variables and change counts, using only keys whose rows differ in any column."""
    spark = new.spark
    old_names = previous.table().columns
    new_names = new.table().columns
    # Consumers see a renamed column as a different variable.
    renamed = set(zip(previous.working_names, old_names)) - set(
        zip(new.working_names, new_names)
    )
    aliases = {code: f"former {code}" for code, _ in renamed if code not in MEMBER_YEAR}
    panels = {"previous": previous.working_panel(), "new": new.working_panel()}
    keys = checkpointed(
        find_changed_keys(
            rename(panels["previous"], aliases), panels["new"], MEMBER_YEAR
        )
    )
    with temporary_folder(spark) as temp_dir:
        extract_tasks = {
            name: partial(
                store_table, selective_semi_join(df, keys), f"{temp_dir}/{name}"
            )
            for name, df in panels.items()
        }
        before, after = run_concurrently(spark, extract_tasks).values()
        columns = changed_columns(
            before.toDF(*old_names), after.toDF(*new_names), len(MEMBER_YEAR)
        )
        affected = sorted(name for (name,) in collect_small(columns, "the columns"))
        counts = changelog.count_changes(
            changelog.diff_headline_columns(before, after, spec)
        )
    return {"variables_affected": ", ".join(affected), **counts}


class _StagedRelease:
    """An in-progress release that is not visible to readers until it is committed."""

    def __init__(self, panel: DataFrame, output_folder: str):
        self._log = CommitLog(panel.sparkSession, output_folder)
        self._base, self._folder = self._log.latest(), self._log.new_folder()
        self.release = Release(
            panel.sparkSession, self._log.path(self._folder), panel.columns
        )
        self.previous = (
            get_current_release(panel.sparkSession, output_folder)
            if self._base.state
            else None
        )
        self._storage, self._pointer = (
            Storage(panel.sparkSession, output_folder),
            f"{self._log.root}/{POINTER_FILE}",
        )
        if not self.previous and self._storage.exists(self._pointer):
            raise FileExistsError(f"{self._pointer} belongs to no release")

    def record_checksums(self) -> DataFrame:
        checksums = folder_checksums(self.release.spark, self.release.path(PANEL))
        return store_table(checksums, self.release.path(DATA_CHECKSUMS))

    def record_manifest(self, content: dict[str, Any]) -> None:
        path = f"{self.release.folder}/{MANIFEST_FILE}"
        text = json.dumps(content, ensure_ascii=False, indent=2)
        self._storage.create_text(path, text)

    def commit(self) -> Release:
        self._log.commit(
            self._base, folder=self._folder, working_names=self.release.working_names
        )
        pointer = {"folder": self._folder, PANEL: f"{self._folder}/{PANEL}.parquet"}
        self._storage.update_text(self._pointer, json.dumps(pointer, indent=2))
        return self.release
