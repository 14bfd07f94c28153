"""Household-level jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelweave.analysis import households
from panelweave.operators.joins import null_safe_join
from panelweave.operators.row_counts import count_rows_per_household
from panelweave.runtime import run_concurrently, new_work_path
from panelweave.sources.storage import store_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import Role


def household_composition(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the roster by household-year: size, children, elderly, arrivals and departures."""
    warehouse = Warehouse(spark, tables)
    return households.household_composition(
        warehouse.rows(Role.PERSON_ROSTER), warehouse.spec
    )


def deprivation_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate material deprivation by wave, settlement type and tenure, with all subtotals."""
    return households.deprivation_cube(
        Warehouse(spark, tables).current(Role.HOUSEHOLD_SURVEY)
    )


def household_lineages(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of households linked by people moving, across all waves and years."""
    return households.household_lineages(
        Warehouse(spark, tables).rows(Role.PERSON_ROSTER)
    )


def household_sample(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of households, with all their rows, as a working copy.

    The four role tables keep their names and raw string values, so other jobs can run on the copy.
    Returns the sampled households with their expansion factors and row counts.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "sample")
    sample_df = households.sample_households(warehouse.rows(Role.HOUSEHOLD_REGISTER))
    stored_sample_df = store_table(sample_df, f"{output_dir}/sample.parquet")
    ids_df = stored_sample_df.select("household_id").toDF(warehouse.spec.household)

    def write_role_sample(role: Role) -> DataFrame:
        matched_df = null_safe_join(
            warehouse.table(role.table), ids_df, ids_df.columns, "left_semi"
        )
        stored_df = store_table(matched_df, f"{output_dir}/{role.table}.parquet")
        return stored_df.select(warehouse.spec.household).toDF("household_id")

    ids_by_role = run_concurrently(
        spark, {role: partial(write_role_sample, role) for role in Role}
    )
    return stored_sample_df.join(count_rows_per_household(ids_by_role), "household_id")
