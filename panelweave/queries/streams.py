"""Streaming jobs, each backfilled from a full stored table over several micro-batches and a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.operators.columns import select_measures
from panelweave.runtime import new_work_path
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import HOUSEHOLD_YEAR
from panelweave.streaming.backfill import backfill
from panelweave.streaming.households import HouseholdUpsert, RegisterMatch
from panelweave.streaming.lines import LineIngest
from panelweave.streaming.roster import (
    DailyQuality,
    DuplicateAlerts,
    PanelLengths,
    RosterCounts,
)


def stream_file_ingest(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Ingest delivered lines exactly once as they arrive, and return a load summary per file."""
    warehouse = Warehouse(spark, tables)
    job = LineIngest(
        spark,
        output or new_work_path(spark, "line-ingest"),
        warehouse.spec,
        warehouse.delivery(),
    )
    backfill(job, [warehouse.table("source_lines")], "line_id")
    return job.result()


def stream_roster_counts(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Maintain running counts of records and people per wave and year, flagging years outside the wave."""
    warehouse = Warehouse(spark, tables)
    job = RosterCounts(
        spark, output or new_work_path(spark, "roster-counts"), warehouse.spec
    )
    backfill(job, [warehouse.table("person_roster")], "record_id")
    return job.result()


def stream_duplicate_alerts(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a person appears in a second household in the same wave and year."""
    warehouse = Warehouse(spark, tables)
    job = DuplicateAlerts(
        spark, output or new_work_path(spark, "duplicate-alerts"), warehouse.spec
    )
    backfill(job, [warehouse.table("person_roster")], "record_id")
    return job.result()


def stream_panel_length(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update each person's panel length and year range."""
    warehouse = Warehouse(spark, tables)
    job = PanelLengths(
        spark, output or new_work_path(spark, "panel-lengths"), warehouse.spec
    )
    backfill(job, [warehouse.table("person_roster")], "record_id")
    return job.result()


def stream_daily_quality(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Count roster records per day that lack a key, have an out-of-range year or arrived after the release."""
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "daily-quality")
    job = DailyQuality(
        spark, output_dir, warehouse.spec, warehouse.table("wave_catalog")
    )
    backfill(job, [warehouse.table("person_roster")], "record_id")
    return job.result()


def stream_register_match(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Join the roster and register streams, reporting roster rows with no household match within a week."""
    warehouse = Warehouse(spark, tables)
    job = RegisterMatch(
        spark, output or new_work_path(spark, "register-match"), warehouse.spec
    )
    backfill(
        job,
        [warehouse.table("person_roster"), warehouse.table("household_register")],
        "record_id",
    )
    job.finish()
    return job.result()


def stream_household_upsert(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Upsert household survey responses, keeping the latest even when corrections arrive out of order."""
    warehouse = Warehouse(spark, tables)
    job = HouseholdUpsert(
        spark, output or new_work_path(spark, "household-upsert"), warehouse.spec
    )
    backfill(job, [warehouse.table("household_survey")], "record_id")
    columns = [*HOUSEHOLD_YEAR, "record_id", "urban_rural", "tenure", "hh_income"]
    return select_measures(job.result(), columns, warehouse.spec)
