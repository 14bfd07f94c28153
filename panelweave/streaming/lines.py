"""Streaming ingestion of raw lines, using the same rules as the batch load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelweave.functions.sql import parse_exprs
from panelweave.operators.columns import (
    standardize_key_names,
    union_by_name,
    with_non_null_count,
)
from panelweave.operators.lines import get_accepted_rows, parse_lines, rejected_lines
from panelweave.runtime import cached, run_concurrently
from panelweave.sources.delivery import Delivery, filter_lines_by_file_ids
from panelweave.spec import PanelSpec, Role
from panelweave.streaming.job import StreamJob
from panelweave.streaming.tables import BatchTable


class LineIngest(StreamJob):
    """Append each line exactly once to its role's typed table or to the quarantine table.

    ``delivery`` supplies the file headers and delimiters, which are fixed while the job runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: PanelSpec, delivery: Delivery
    ):
        super().__init__(spark, folder, spec)
        self._delivery = delivery
        self._layouts = delivery.layouts
        self.tables = {
            role: BatchTable(spark, f"{folder}/{role.table}") for role in Role
        }
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def changes(self, lines_df: DataFrame) -> DataFrame:
        """Pass lines through unchanged. Each is parsed independently, so the job is stateless."""
        return lines_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def parse_role_lines(role: Role) -> DataFrame:
            layouts = self._layouts[role]
            lines_df = filter_lines_by_file_ids(
                batch_df, [layout.file_id for layout in layouts]
            )
            return parse_lines(lines_df, layouts, role, self.spec)

        parsed_dfs = run_concurrently(
            self.spark, {role: partial(parse_role_lines, role) for role in Role}
        )
        with cached(*parsed_dfs.values()):
            merge_tasks = {
                role: partial(
                    table.merge, get_accepted_rows(parsed_dfs[role]), batch_id
                )
                for role, table in self.tables.items()
            }
            run_concurrently(self.spark, merge_tasks)
            self.quarantine.merge(
                union_by_name(rejected_lines(parsed_dfs[role], role) for role in Role),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Count accepted lines, rejected lines, non-null cells and distinct households per file."""
        file_key = ["wave", "file_role"]
        accepted_dfs = (
            standardize_key_names(
                with_non_null_count(table.read()), role, self.spec
            ).selectExpr(
                "wave", f"'{role.value}' AS file_role", "household_id", "n_filled"
            )
            for role, table in self.tables.items()
        )
        rejected_df = self.quarantine.read().select(*file_key, "reason")
        return (
            union_by_name(
                [*accepted_dfs, rejected_df, self._delivery.headers().select(*file_key)]
            )
            .groupBy(*file_key)
            .agg(
                *parse_exprs(
                    "count(n_filled) AS n_accepted",
                    "count(reason) AS n_rejected",
                    "coalesce(sum(n_filled), 0) AS n_filled",
                    "count(DISTINCT household_id) AS n_households",
                )
            )
        )
