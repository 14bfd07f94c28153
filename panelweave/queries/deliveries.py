"""Jobs that ingest and validate the agency's delivered files at file, line and cell level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.operators import cell_quality, headers, lines, sizes
from panelweave.operators.columns import (
    standardize_key_names,
    union_by_name,
    select_measures,
    with_non_null_count,
)
from panelweave.operators.records import get_current_records
from panelweave.plans.ingest import delivery_report, ingest, load_report
from panelweave.plans.reissue import apply_reissue, preview_reissue
from panelweave.runtime import checkpointed, new_work_path
from panelweave.sources import checksums
from panelweave.sources.commits import VersionedTable
from panelweave.sources.delivery import scan_roster_keys
from panelweave.sources.storage import store_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import PERSON_YEAR, Role

_LOADED_LINE_COLUMNS = (
    "wave",
    "file_role",
    "individual_id",
    "household_id",
    "survey_year",
    "age",
    "panel_weight_2y",
    "wage",
    "urban_rural",
    "hh_income",
    "remark",
    "n_filled",
)


def ingest_wave_files(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load each wave's four files into typed tables, using each file's own header and delimiter.

    Writes a full-width table per role, a quarantine table and a report of line counts per file.
    Returns the keys, selected variables and the non-null cell count of every loaded line.
    """
    warehouse = Warehouse(spark, tables)
    output = output or new_work_path(spark, "ingest")
    with warehouse.delivery().as_files() as files:
        ingest_result = ingest(files, warehouse.spec, output)
        store_table(load_report(ingest_result, files), f"{output}/load_report.parquet")
    loaded_df = union_by_name(
        standardize_key_names(with_non_null_count(df), role, warehouse.spec).selectExpr(
            "*", f"'{role.value}' AS file_role"
        )
        for role, df in ingest_result.tables.items()
    )
    return select_measures(loaded_df, _LOADED_LINE_COLUMNS, warehouse.spec)


def rejected_lines(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine lines with malformed quoting, extra fields or an invalid cell, and record the reason."""
    warehouse = Warehouse(spark, tables)
    delivery = warehouse.delivery()
    rejected_df = union_by_name(
        lines.rejected_lines(delivery.parse(role, warehouse.spec), role)
        for role in Role
    )
    return store_table(
        rejected_df, f"{output or new_work_path(spark, 'rejects')}/quarantine.parquet"
    )


def raw_file_roster_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines and people per wave and year in the raw roster files, for load reconciliation."""
    warehouse = Warehouse(spark, tables)
    with warehouse.delivery().as_files([Role.PERSON_ROSTER]) as files:
        counts_df = checkpointed(
            sizes.count_people_by_wave_year(scan_roster_keys(files, warehouse.spec))
        )
    return counts_df.selectExpr(
        "wave", "survey_year", "n_rows AS n_lines", "n_people AS n_raw"
    )


def file_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a provenance checksum for every file listed in the catalog and flag missing files."""
    with Warehouse(spark, tables).delivery().as_files() as files:
        return checkpointed(checksums.file_checksums(files))


def check_delivery(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Check that each delivered file has the columns the join requires, and count lines with a missing key."""
    warehouse = Warehouse(spark, tables)
    with warehouse.delivery().as_files() as files:
        report_df = delivery_report(files.spelled_as(warehouse.spec), warehouse.spec)
        return store_table(
            report_df,
            f"{output or new_work_path(spark, 'delivery-check')}/delivery_report.parquet",
        )


def header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """List the variables added to or dropped from each wave's files since the previous wave."""
    warehouse = Warehouse(spark, tables)
    return headers.header_drift(
        warehouse.table("source_files").join(warehouse.table("wave_catalog"), "wave")
    )


def missing_token_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing-value tokens per variable and wave to detect export format changes."""
    warehouse = Warehouse(spark, tables)
    return cell_quality.missing_token_profile(warehouse.raw_roles(), warehouse.spec)


def bad_cell_report(spark: SparkSession, tables: str) -> DataFrame:
    """List every cell in the role tables that is malformed or out of range for its type."""
    warehouse = Warehouse(spark, tables)
    return cell_quality.bad_cell_report(warehouse.raw_roles(), warehouse.spec)


def reissue_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Count the stored cells per variable that the delivered files would change, fill or set to null.

    A reissued line replaces the whole row, so a file that lacks a column would silently erase it.
    """
    warehouse = Warehouse(spark, tables)
    return checkpointed(
        preview_reissue(warehouse.typed_roles(), warehouse.delivery(), warehouse.spec)
    )


def upsert_reissued_roster(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write the current roster, then atomically upsert the reissued roster files into it.

    Returns every person-year in the merged table with its upsert action.
    """
    warehouse = Warehouse(spark, tables)
    role = Role.PERSON_ROSTER
    output = output or new_work_path(spark, "reissue")
    roster_table = VersionedTable(spark, f"{output}/roster")
    roster_table.replace(get_current_records(warehouse.typed(role), PERSON_YEAR))
    tracked_measures = ("age", "sex", "weight")
    compare_cols = [
        "household_id",
        *(warehouse.spec.measures[name] for name in tracked_measures),
    ]
    apply_reissue(
        roster_table,
        warehouse.delivery(),
        role,
        warehouse.spec,
        compare_cols,
        f"{output}/quarantine.parquet",
    )
    columns = [*PERSON_YEAR, "household_id", *tracked_measures, "action"]
    return select_measures(roster_table.read(), columns, warehouse.spec)
