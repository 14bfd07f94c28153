"""Apply files reissued by the agency to a stored role table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelweave.operators.columns import standardize_key_names, union_by_name
from panelweave.operators.lines import get_accepted_rows, rejected_lines
from panelweave.operators.records import get_current_records
from panelweave.operators.versions import count_cell_changes, upsert
from panelweave.runtime import cached
from panelweave.sources.commits import VersionedTable
from panelweave.sources.delivery import TableDelivery, load_waves
from panelweave.sources.storage import write_table
from panelweave.spec import PanelSpec, Role, Roles


def preview_reissue(
    stored: Roles, delivery: TableDelivery, spec: PanelSpec
) -> DataFrame:
    """Count the cells in current records that a reissue would change, per role, wave and variable."""
    reissued = load_waves(delivery, spec)

    def count_changes(role: Role) -> DataFrame:
        versions = stored[role], standardize_key_names(reissued[role], role, spec)
        before, after = (get_current_records(df, role.record_key) for df in versions)
        counts = count_cell_changes(before, after, role.record_key)
        return counts.replace("household_id", spec.household, "variable_code")

    return union_by_name(
        count_changes(role).selectExpr(f"'{role.value}' AS file_role", "*")
        for role in stored
    )


def apply_reissue(
    table: VersionedTable,
    delivery: TableDelivery,
    role: Role,
    spec: PanelSpec,
    compare_columns: Sequence[str],
    quarantine_path: str,
) -> None:
    """Atomically upsert a role's reissued lines into its current records.

    Lines are deduplicated by record key, keeping the last, which replaces the entire stored row.
    The ``action`` column records this reissue's effect on each row, based on ``compare_columns``.
    Lines that are rejected or missing a key are written to a new table at ``quarantine_path``.
    """
    key_codes = [
        code for code, name in spec.key_names(role).items() if name in role.record_key
    ]
    parsed = delivery.parse(role, spec, required=key_codes)
    with cached(parsed):
        write_table(rejected_lines(parsed, role), quarantine_path)
        incoming = get_current_records(
            standardize_key_names(get_accepted_rows(parsed), role, spec),
            role.record_key,
        )
        table.replace(
            upsert(
                table.read().drop("action"), incoming, role.record_key, compare_columns
            )
        )
