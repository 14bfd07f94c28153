"""A panel store that supports resumable batch builds and incremental wave upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelweave.functions.sql import parse_exprs, is_one_of
from panelweave.operators.assemble import build_flagged_panel
from panelweave.operators.columns import union_by_name
from panelweave.operators.keys import reflag_duplicate_ids
from panelweave.operators.versions import bag_digest
from panelweave.runtime import checkpointed, collect_small
from panelweave.settings import defaulting, reuse_shuffles
from panelweave.sources.commits import Commit, CommitLog
from panelweave.sources.storage import Storage, read_tables, write_table
from panelweave.spec import PanelSpec, Role, Roles

WAVES_PER_STEP = 6

# One open writer per wave avoids sorting wide rows by wave. Above this limit, Spark sorts the remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


class IncompletePanelError(RuntimeError):
    """Raised when the panel's initial build has not finished."""


def registered_waves(roles: Roles) -> list[str]:
    """Return the sorted waves in the household register, i.e. those that produce panel rows."""
    waves = roles[Role.HOUSEHOLD_REGISTER].select("wave").distinct()
    return sorted(row.wave for row in collect_small(waves, "the list of waves"))


def wave_summary(panel: DataFrame) -> DataFrame:
    """Count rows, distinct people, four-year panel rows and duplicate-flagged rows per wave."""
    return panel.groupBy("wave").agg(
        *parse_exprs(
            "count(*) AS n_rows",
            "count(DISTINCT individual_id) AS n_people",
            "count_if(max_panel_length = 4) AS n_four_year_rows",
            "count_if(is_duplicate) AS n_flagged",
        )
    )


class PanelStore:
    """A stored panel, partitioned by wave.

    Each commit holds two wave-to-folder mappings. ``joined`` is updated after every batch and is
    used to resume an interrupted build. ``visible`` is the snapshot exposed to readers. It advances
    only once the duplicate flags, which depend on all waves, are reconciled. To avoid re-aggregating
    existing waves, each row also stores whether its person is duplicated within that wave.
    """

    def __init__(self, spark: SparkSession, root: str, spec: PanelSpec):
        self._spark = spark
        self._spec = spec
        self._log = CommitLog(spark, root)

    def read(self) -> DataFrame:
        """Read the latest complete snapshot. Later updates do not affect the returned DataFrame."""
        commit = self._log.latest()
        if "visible" not in commit.state:
            raise IncompletePanelError(
                f"the build of {self._log.root} has not finished"
            )
        return self._rows(commit, commit.state["visible"]).drop("duplicate_in_wave")

    def joined_in_run(self) -> dict[str, int]:
        """Map each completed wave to the 1-based ID of the run that joined it."""
        return self._log.latest().state.get("runs", {})

    def build(
        self,
        roles: Roles,
        waves_per_step: int = WAVES_PER_STEP,
        max_waves: int | None = None,
    ) -> None:
        """Join pending waves in label order and publish the panel once none remain.

        Args:
            waves_per_step: number of waves joined and committed per batch. Larger batches need
                fewer scans of the role tables but lose more work if a run fails.
            max_waves: maximum number of waves to process; the rest are left for a later run.
        """
        commit = self._log.latest()
        pending = [
            wave
            for wave in registered_waves(roles)
            if wave not in _get_joined_folders(commit)
        ]
        selected = pending[:max_waves]
        run_id = _get_next_run_id(commit)
        is_single_batch = (
            not _get_joined_folders(commit)
            and 0 < len(selected) == len(pending) <= waves_per_step
        )
        for start in range(0, len(selected), waves_per_step):
            commit = self._join(
                commit, roles, selected[start : start + waves_per_step], run_id
            )
        if not commit.state:
            # Record the schema even when there are no waves to join.
            commit = self._join(commit, roles, [], run_id)
        if is_single_batch:
            # Duplicate flags are already consistent across waves joined in the same batch.
            self._log.commit(commit, visible=_get_joined_folders(commit))
        elif selected == pending:
            self._settle(commit)

    def merge_wave(self, roles: Roles, wave: str) -> None:
        """Upsert one wave, joining only its rows, and update the other waves' duplicate flags.

        Input digests are recorded with the wave, so merging the same input again is a no-op.
        """
        commit = self._log.latest()
        if "visible" not in commit.state:
            raise IncompletePanelError(
                f"finish the build of {self._log.root} before merging"
            )
        digests = union_by_name(
            map(bag_digest, _filter_by_waves(roles, [wave]).values())
        )
        input_digests = {wave: sorted(row.digest for row in digests.collect())}
        if not input_digests.items() <= commit.state.get("inputs", {}).items():
            commit = self._join(
                commit, roles, [wave], _get_next_run_id(commit), input_digests
            )
        self._settle(commit)

    def _join(
        self,
        commit: Commit,
        roles: Roles,
        waves: Sequence[str],
        run_id: int,
        input_digests: dict | None = None,
    ) -> Commit:
        """Join, write and commit a batch of waves, propagating duplicate flags from the stored waves."""
        other_folders = {
            wave: folder
            for wave, folder in _get_joined_folders(commit).items()
            if wave not in waves
        }
        known_duplicates = (
            self._rows(commit, other_folders).where("duplicate_in_wave")
            if other_folders
            else None
        )
        with reuse_shuffles(self._spark):
            batch_df = build_flagged_panel(
                _filter_by_waves(roles, waves), self._spec, known_duplicates
            )
            new_folders = self._write_waves(batch_df)
        fields = {
            field.name: field
            for field in [*_get_commit_schema(commit), *batch_df.schema]
        }
        return self._log.commit(
            commit,
            joined=other_folders | new_folders,
            runs=commit.state.get("runs", {}) | dict.fromkeys(waves, run_id),
            inputs=commit.state.get("inputs", {}) | (input_digests or {}),
            last_run=run_id,
            schema=StructType(list(fields.values())).jsonValue(),
        )

    def _settle(self, commit: Commit) -> None:
        """Rewrite only the waves with stale duplicate flags, then publish the snapshot."""
        folders = _get_joined_folders(commit)
        if folders == commit.state.get("visible"):
            return
        panel = self._rows(commit, folders)
        duplicate_ids = checkpointed(
            panel.where("duplicate_in_wave").select("individual_id").distinct()
        )
        stored_flags = panel.selectExpr(
            "wave", "individual_id", "is_duplicate AS stored_flag"
        )
        mismatches = reflag_duplicate_ids(stored_flags, duplicate_ids).where(
            "is_duplicate != stored_flag"
        )
        stale_waves = collect_small(
            mismatches.select("wave").distinct(), "the list of waves"
        )
        if stale_waves:
            stale_df = self._rows(
                commit, {row.wave: folders[row.wave] for row in stale_waves}
            )
            folders = folders | self._write_waves(
                reflag_duplicate_ids(stale_df, duplicate_ids)
            )
        self._log.commit(commit, joined=folders, visible=folders)

    def _write_waves(self, df: DataFrame) -> dict[str, str]:
        # Partition by a copy of `wave` so the original stays in the data files as a string.
        folder = self._log.new_folder()
        path = self._log.path(folder)
        with defaulting(self._spark, _CONCURRENT_WRITERS_CONF):
            write_table(
                df.selectExpr("*", "wave AS wave_label"),
                path,
                partition_by="wave_label",
            )
        partition_dirs = Storage(self._spark, path).names(path)
        return {
            name.removeprefix("wave_label="): f"{folder}/{name}"
            for name in partition_dirs
        }

    def _rows(self, commit: Commit, folders: dict[str, str]) -> DataFrame:
        return read_tables(
            self._spark, self._log.paths(folders.values()), _get_commit_schema(commit)
        )


def _filter_by_waves(roles: Roles, waves: Sequence[str]) -> Roles:
    return {
        role: table.where(is_one_of("wave", waves)) for role, table in roles.items()
    }


def _get_joined_folders(commit: Commit) -> dict[str, str]:
    return commit.state.get("joined", {})


def _get_next_run_id(commit: Commit) -> int:
    return commit.state.get("last_run", 0) + 1


def _get_commit_schema(commit: Commit) -> StructType:
    return StructType.fromJson(commit.state["schema"]) if commit.state else StructType()
