"""Write the panel with all columns, renamed according to the codebook.

Internally, the library uses standardized key names and source codes, regardless of the codebook.
Readable names are applied only on write and can be reverted on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.operators.codebook import codebook_rename_map, rename_from_codebook
from panelweave.operators.columns import rename
from panelweave.operators.row_counts import rollup_by_wave
from panelweave.sources.storage import store_table, write_table
from panelweave.spec import PanelSpec, Role


def with_key_codes(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rename key columns back to their source codes, using the person survey's code for the year."""
    rename_map = {
        name: code for code, name in spec.key_names(Role.PERSON_SURVEY).items()
    }
    return rename(panel, rename_map)


def with_readable_names(
    panel: DataFrame, value_sheet: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Rename all panel columns, including keys, using the codebook. Column order is preserved."""
    return rename_from_codebook(
        with_key_codes(panel, spec), codebook_rename_map(value_sheet)
    )


def write_panel(
    panel: DataFrame, value_sheet: DataFrame, spec: PanelSpec, output_dir: str
) -> DataFrame:
    """Write the renamed panel and its per-wave row counts to a new directory.

    Returns the written data with the original column names of ``panel``.
    """
    renamed_df = with_readable_names(panel, value_sheet, spec)
    stored_df = store_table(renamed_df, f"{output_dir}/panel.parquet").toDF(
        *panel.columns
    )
    counts = rollup_by_wave(stored_df.selectExpr("wave", "1L AS n_rows"))
    write_table(counts, f"{output_dir}/row_counts.parquet")
    return stored_df
