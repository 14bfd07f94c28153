"""Jobs that build, update and query the person-year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.analysis import prices
from panelweave.functions.sql import parse_exprs, is_one_of
from panelweave.operators import (
    assemble,
    cell_quality,
    drift,
    people,
    row_counts,
    versions,
)
from panelweave.operators.columns import select_measures, variables
from panelweave.plans import changelog
from panelweave.plans.build import write_panel, with_key_codes
from panelweave.plans.panel_store import PanelStore, registered_waves, wave_summary
from panelweave.runtime import checkpointed, local_table, new_work_path
from panelweave.settings import reuse_shuffles
from panelweave.sources.storage import store_table, write_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import MEMBER_YEAR, Role


def build_panel(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Join the four role tables of all waves into one panel with panel lengths and duplicate flags.

    Writes the full-width panel with the codebook's column names, plus row counts per wave. Returns
    the headline columns of the written rows.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "panel")
    with reuse_shuffles(spark):
        panel_df = assemble.build_panel(warehouse.typed_roles(), warehouse.spec)
        stored_df = write_panel(
            panel_df, warehouse.table("codebook_values"), warehouse.spec, output_dir
        )
    return select_measures(stored_df, assemble.HEADLINE_COLUMNS, warehouse.spec)


def deflate_panel(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    base_year: int | None = None,
) -> DataFrame:
    """Convert monetary columns to base-year prices (default: latest year) for comparison across years.

    Writes the full-width panel with both real and nominal amounts, the price levels used, and
    the number of rows without a deflator per wave.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "real-panel")
    price_index = prices.PriceIndex.from_index(
        warehouse.table("price_index"), base_year
    )
    with reuse_shuffles(spark):
        deflated_df = prices.deflate(
            assemble.build_panel(warehouse.typed_roles(), warehouse.spec),
            price_index,
            warehouse.spec,
        )
        stored_df = store_table(deflated_df, f"{output_dir}/panel.parquet")
    cpi_rows = (
        (year, level, price_index.base_year)
        for year, level in price_index.levels.items()
    )
    write_table(
        local_table(spark, cpi_rows, "price_year int, cpi double, base_year int"),
        f"{output_dir}/price_levels.parquet",
    )
    report_df = stored_df.groupBy("wave").agg(
        *parse_exprs(
            "count(*) AS n_rows", "count_if(deflator IS NULL) AS n_not_deflated"
        )
    )
    write_table(report_df, f"{output_dir}/deflation_report.parquet")
    return stored_df.select(
        *MEMBER_YEAR,
        "base_year",
        "deflator",
        *(f"real_{name}" for name in prices.MONEY_MEASURES),
    )


def panel_keeping_roster(spark: SparkSession, tables: str) -> DataFrame:
    """Build a panel variant that keeps people in unregistered households and omits empty households."""
    warehouse = Warehouse(spark, tables)
    roles = warehouse.typed_roles()
    lengths_df = people.max_panel_length(
        people.with_row_panel_length(roles[Role.PERSON_ROSTER], warehouse.spec)
    )
    joined_df = assemble.assemble_keeping_roster(roles, warehouse.spec)
    columns = [
        "registered",
        "max_panel_length",
        "wage",
        "hh_income",
        "altorn_x",
        "altorn_y",
    ]
    panel_df = people.with_person_attributes(joined_df, lengths_df)
    return select_measures(panel_df, [*MEMBER_YEAR, *columns], warehouse.spec)


def person_analysis_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Extract rows for person-level analysis: drop rows without a person and separate age bands from ages."""
    warehouse = Warehouse(spark, tables)
    people_df = assemble.split_age_bands(
        assemble.filter_person_rows(warehouse.headline_panel()), warehouse.spec
    )
    derived_cols = ["max_panel_length", "is_duplicate"]
    return people_df.select(
        *MEMBER_YEAR, *derived_cols, "age", "age_band", "sex", "wage", "hh_income"
    )


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each wave's latest observed year to avoid double counting overlapping years."""
    warehouse = Warehouse(spark, tables)
    roles = warehouse.headline_roles()
    # The panel has exactly the register's years, so filter to its latest years before the join.
    latest_years = drift.get_latest_years(roles[Role.HOUSEHOLD_REGISTER])
    latest_roles = {
        role: drift.get_latest_snapshot(df, latest_years) for role, df in roles.items()
    }
    lengths_df = people.max_panel_length(
        assemble.registered_roster(roles, warehouse.spec)
    )
    snapshot_df = people.with_person_attributes(
        assemble.assemble_panel(latest_roles, warehouse.spec), lengths_df
    )
    columns = [*MEMBER_YEAR, "max_panel_length", *drift.PROFILE_MEASURES]
    return select_measures(snapshot_df, columns, warehouse.spec)


def table_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows of each role table and of the panel, per wave and in total."""
    return row_counts.table_sizes(Warehouse(spark, tables).headline_roles())


def join_loss_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows per wave that the join drops or leaves without a survey response or a person."""
    return row_counts.join_loss_audit(Warehouse(spark, tables).headline_roles())


def variable_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report each panel variable's completeness per wave, including waves that did not collect it."""
    warehouse = Warehouse(spark, tables)
    panel_df = assemble.assemble_panel(warehouse.typed_roles(), warehouse.spec).drop(
        "row_length"
    )
    coded_df = with_key_codes(panel_df, warehouse.spec)
    return checkpointed(cell_quality.variable_coverage(coded_df, variables(coded_df)))


def panel_fingerprint(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a fingerprint per wave to verify that a rebuilt panel contains the same rows."""
    return versions.panel_fingerprint(Warehouse(spark, tables).headline_panel())


def add_newest_wave(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write the panel for the earlier waves, merge in the newest, and report flag counts before and after.

    The merge is idempotent and runs twice to simulate a scheduler retry.
    """
    warehouse = Warehouse(spark, tables)
    roles = warehouse.typed_roles()
    waves = registered_waves(roles)
    prior_wave_roles = {
        role: df.where(is_one_of("wave", waves[:-1])) for role, df in roles.items()
    }
    store = PanelStore(
        spark, output or new_work_path(spark, "panel-store"), warehouse.spec
    )
    store.build(prior_wave_roles, waves_per_step=max(len(waves), 1))
    pre_merge_df = wave_summary(store.read()).selectExpr(
        "wave", "n_flagged AS n_flagged_before"
    )
    if waves:
        store.merge_wave(roles, waves[-1])
        store.merge_wave(roles, waves[-1])
    return (
        wave_summary(store.read())
        .join(pre_merge_df, "wave", "left")
        .selectExpr(
            "wave",
            "n_rows",
            "n_people",
            "n_flagged_before",
            "n_flagged AS n_flagged_after",
        )
    )


def release_diff(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """List the panel changes caused by rows that arrived after their wave's release, for the changelog."""
    warehouse = Warehouse(spark, tables)
    roles = warehouse.typed_roles()
    initial_roles = changelog.filter_to_initial_release(
        roles, warehouse.table("wave_catalog")
    )
    with reuse_shuffles(spark):
        previous_df, current_df = (
            assemble.build_panel(version, warehouse.spec)
            for version in (initial_roles, roles)
        )
        return changelog.write_changes(
            previous_df,
            current_df,
            warehouse.spec,
            output or new_work_path(spark, "diff"),
        )
