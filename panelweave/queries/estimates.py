"""Approximate statistics for quickly profiling a release, each computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.analysis import sketches
from panelweave.runtime import new_work_path
from panelweave.sources.storage import store_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import SURVEYS, Role


def approx_distinct_people(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct people per year, per wave and overall."""
    sketches_df = sketches.people_sketches(
        Warehouse(spark, tables).typed(Role.PERSON_ROSTER)
    )
    path = f"{output or new_work_path(spark, 'sketches')}/people_sketches.parquet"
    return sketches.approx_distinct_people(store_table(sketches_df, path))


def approx_wave_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many people each pair of waves shares, to assess double counting when pooling."""
    return sketches.approx_wave_overlap(
        Warehouse(spark, tables).typed(Role.PERSON_ROSTER)
    )


def approx_income_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of each monetary variable by wave and year."""
    warehouse = Warehouse(spark, tables)
    amounts_df = sketches.unpivot_amounts(
        warehouse.typed_roles(SURVEYS), sketches.MONEY_MEASURES, warehouse.spec
    )
    return sketches.approx_quantiles(amounts_df)


def approx_heaped_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Find unusually frequent wage, pension and rent amounts (heaping), which suggest guessed values."""
    warehouse = Warehouse(spark, tables)
    amounts_df = sketches.unpivot_amounts(
        warehouse.typed_roles(SURVEYS), sketches.REPORTED_MONEY_MEASURES, warehouse.spec
    )
    return sketches.approx_heaped_amounts(amounts_df)
