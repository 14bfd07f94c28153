"""Load a delivery into one typed table per role and quarantine rejected lines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from panelweave.functions.sql import parse_exprs
from panelweave.operators.columns import standardize_key_names, union_by_name
from panelweave.operators.lines import flag_missing_keys, rejected_lines
from panelweave.runtime import run_concurrently, local_table
from panelweave.sources.delivery import Delivery, filter_lines_by_file_ids
from panelweave.sources.storage import Storage, read_tables, store_table, write_table
from panelweave.spec import PanelSpec, Role

QUARANTINE = "quarantine"


class RejectedLineError(ValueError):
    """Raised when a line is rejected in strict mode."""


class MissingJoinColumnsError(ValueError):
    """Raised when a non-empty file is missing a column required for the join."""


@dataclass(frozen=True)
class LoadResult:
    """The tables written by a load. Every non-empty line is in a role table or the quarantine."""

    tables: Mapping[Role, DataFrame]
    quarantine: DataFrame

    def roles(self, spec: PanelSpec) -> dict[Role, DataFrame]:
        """Return the role tables with standardized join key names."""
        return {
            role: standardize_key_names(table, role, spec)
            for role, table in self.tables.items()
        }


def ingest(
    delivery: Delivery, spec: PanelSpec, output_dir: str, strict: bool = False
) -> LoadResult:
    """Write the four typed role tables and the quarantine to a new directory.

    Each line is parsed once and written to its role's accepted or rejected partition.

    Raises:
        FileNotFoundError: in strict mode, if a file listed in the catalog is missing.
        MissingJoinColumnsError: in strict mode, if :func:`require_join_columns` fails.
        RejectedLineError: in strict mode, if any line is rejected. Only the quarantine is written.
    """
    if strict and (missing_files := delivery.absent_files()):
        raise FileNotFoundError(
            f"not delivered: {', '.join(file.name for file in missing_files)}"
        )
    if strict:
        require_join_columns(delivery, spec)
    spark = delivery.spark
    storage = Storage(delivery.spark, output_dir)
    parsed = {role: delivery.parse(role, spec) for role in Role}
    with storage.staging_folder(output_dir) as staging_dir:

        def stage_and_get_rejected(role: Role) -> DataFrame:
            path = f"{staging_dir}/{role.table}"
            lines = parsed[role]
            write_table(
                lines.selectExpr("*", "rejection IS NULL AS accepted"),
                path,
                partition_by="accepted",
            )
            rejected_paths = list(filter(storage.exists, [f"{path}/accepted=false"]))
            return rejected_lines(
                read_tables(spark, rejected_paths, lines.schema), role
            )

        def commit_accepted(role: Role) -> DataFrame:
            staged_path = f"{staging_dir}/{role.table}/accepted=true"
            path = f"{output_dir}/{role.table}.parquet"
            schema = parsed[role].drop("rejection").schema
            if not storage.exists(staged_path):
                return store_table(read_tables(spark, [], schema), path)
            storage.move(staged_path, path)
            return read_tables(spark, [path], schema)

        rejected = run_concurrently(
            spark, {role: partial(stage_and_get_rejected, role) for role in Role}
        )
        quarantine = store_table(
            union_by_name(rejected.values()), f"{output_dir}/{QUARANTINE}.parquet"
        )
        if strict and (line := quarantine.first()):
            column_detail = f" in {line.variable_code}" if line.variable_code else ""
            raise RejectedLineError(
                f"{line.reason}{column_detail} in file {line.file_role} of wave {line.wave}"
            )
        return LoadResult({role: commit_accepted(role) for role in Role}, quarantine)


def require_join_columns(delivery: Delivery, spec: PanelSpec) -> None:
    """Raise if any non-empty file is missing a key or panel weight column, listing the files and columns.

    Null keys match each other, so joining files without keys would produce a Cartesian product.
    """
    file_names = {(file.wave, file.role): file.name for file in delivery.expected}
    errors = [
        f"{file_names[layout.wave, role]} lacks {', '.join(missing_cols)}"
        for role, layouts in delivery.layouts.items()
        for layout in layouts
        if (missing_cols := layout.lacking(spec))
        and not filter_lines_by_file_ids(delivery.lines(role), [layout.file_id])
        .where("line_text != ''")
        .isEmpty()
    ]
    if errors:
        raise MissingJoinColumnsError("; ".join(errors))


def delivery_report(delivery: Delivery, spec: PanelSpec) -> DataFrame:
    """Report each expected file's ``status``, missing required columns and count of lines missing a key.

    The status is ``absent``, ``empty``, ``blocked`` (a required column is missing) or ``ready``.
    """
    layouts_by_file = {
        (f.wave, f.role): f for layouts in delivery.layouts.values() for f in layouts
    }
    expected_files = local_table(
        delivery.spark,
        (
            (
                file.wave,
                file.role.value,
                layout and ", ".join(layout.lacking(spec)).lower(),
            )
            for file in delivery.expected
            for layout in [layouts_by_file.get((file.wave, file.role))]
        ),
        "wave string, file_role string, lacking string",
    )
    flagged_df = union_by_name(
        flag_missing_keys(delivery.lines(role), layouts, role, spec).selectExpr(
            "*", f"'{role.value}' AS file_role"
        )
        for role, layouts in delivery.layouts.items()
    )
    counts = flagged_df.groupBy("wave", "file_role").agg(
        *parse_exprs("count(*) AS n_lines", "count_if(keyless) AS n_keyless")
    )
    return expected_files.join(counts, ["wave", "file_role"], "left").selectExpr(
        "wave",
        "file_role",
        """CASE WHEN lacking IS NULL THEN 'absent' WHEN n_lines IS NULL THEN 'empty'
                WHEN lacking != '' THEN 'blocked' ELSE 'ready' END AS status""",
        "nullif(lacking, '') AS missing_columns",
        *(
            f"IF(lacking IS NULL, NULL, coalesce({name}, 0)) AS {name}"
            for name in ("n_lines", "n_keyless")
        ),
    )


def load_report(load_result: LoadResult, delivery: Delivery) -> DataFrame:
    """Count accepted and rejected lines per delivered file, based on the written tables."""
    accepted_dfs = (
        table.selectExpr("wave", f"'{role.value}' AS file_role", "true AS accepted")
        for role, table in load_result.tables.items()
    )
    rejected_df = load_result.quarantine.selectExpr(
        "wave", "file_role", "false AS accepted"
    )
    return (
        union_by_name(
            [*accepted_dfs, rejected_df, delivery.headers().select("wave", "file_role")]
        )
        .groupBy("wave", "file_role")
        .agg(
            *parse_exprs(
                "count_if(accepted) AS n_accepted",
                "count_if(NOT accepted) AS n_rejected",
            )
        )
    )
