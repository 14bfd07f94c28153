"""Jobs that run the release checks, individually or as a full suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.operators import (
    assemble,
    drift,
    findings,
    keys,
    people,
    row_counts,
    sizes,
)
from panelweave.operators.columns import union_by_name, select_measures
from panelweave.operators.joins import null_safe_join
from panelweave.plans.validate import ValidationResult, run_quality_checks
from panelweave.queries import panel
from panelweave.runtime import (
    broadcast_if_small,
    checkpointed,
    temporary_folder,
    new_work_path,
)
from panelweave.settings import reuse_shuffles
from panelweave.sources.storage import store_table
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import HOUSEHOLD_YEAR, MEMBER_YEAR, Role


def validate_panel(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Run all seven release checks and return each one's status, violation count and details.

    Writes the report along with each check's findings, sample sizes, duplicate examples and profiles.
    """
    return _validate(Warehouse(spark, tables), output).report.selectExpr(
        "check_name",
        "status",
        "n_violations",
        "coalesce(detail, 'no findings') AS detail",
    )


def validation_evidence(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Record what each release check compared per wave, to distinguish passing from unchecked waves."""
    warehouse = Warehouse(spark, tables)
    waves = union_by_name(
        table.select("wave") for table in warehouse.raw_roles().values()
    ).distinct()
    return _validate(warehouse, output, waves).tables["evidence"]


def describe_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Format the findings on year ranges, published sizes, null keys and drift for the manifest."""
    warehouse = Warehouse(spark, tables)
    counts = checkpointed(_build_key_counts(warehouse).drop("n_households"))
    observed = sizes.cumulative_sample_sizes(sizes.count_people_by_panel_length(counts))
    report = findings.describe_findings(
        {
            "wave_range": keys.out_of_range_counts(counts),
            "published_sizes": sizes.reconcile_published(
                observed, warehouse.table("published_sizes")
            ),
            "null_keys": keys.null_profile(counts),
            "metric_drift": drift.metric_drift(
                drift.wave_profile(_build_profile_rows(warehouse), warehouse.spec)
            ),
        }
    )
    return report.select("check_name", "n_findings", "detail")


def out_of_range_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Find waves with rows outside the year range given by the wave label."""
    return keys.out_of_range_counts(_build_person_year_counts(Warehouse(spark, tables)))


def reconcile_raw_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile panel and roster person counts per wave and year to detect people dropped by the join."""
    warehouse = Warehouse(spark, tables)
    return sizes.reconcile_raw_counts(
        _build_person_year_counts(warehouse), warehouse.raw_roster_keys()
    )


def people_lost_in_join(spark: SparkSession, tables: str) -> DataFrame:
    """List the roster person-years missing from the panel, with the reason for each."""
    warehouse = Warehouse(spark, tables)
    register = warehouse.typed(Role.HOUSEHOLD_REGISTER)
    return sizes.people_lost_in_join(
        warehouse.table("person_roster"), register, warehouse.spec
    )


def panel_length_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot person counts by wave and panel length, including the count across all waves."""
    return sizes.panel_length_pivot(
        checkpointed(_build_panel_lengths(Warehouse(spark, tables)))
    )


def cumulative_sample_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the people in each wave with a panel length of at least two, three and four years."""
    counts_by_length = sizes.count_people_by_panel_length(
        _build_panel_lengths(Warehouse(spark, tables))
    )
    return sizes.cumulative_sample_sizes(counts_by_length)


def reconcile_published(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the cumulative sample sizes with those published by the agency."""
    published_sizes = Warehouse(spark, tables).table("published_sizes")
    return sizes.reconcile_published(
        cumulative_sample_sizes(spark, tables), published_sizes
    )


def null_key_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the nulls in each of the panel's four key columns."""
    return keys.null_profile(_build_key_counts(Warehouse(spark, tables)))


def duplicate_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows, keys and people that violate the uniqueness of the panel's logical key."""
    return keys.duplicate_summary(_build_key_counts(Warehouse(spark, tables)))


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """List duplicate keys, distinguishing people in multiple households from repeated records."""
    return keys.duplicate_keys(_build_key_counts(Warehouse(spark, tables)))


def duplicate_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic sample of 30 duplicated people, with one duplicate key each."""
    return keys.duplicate_examples(_build_key_counts(Warehouse(spark, tables)))


def duplicate_case_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return all panel rows for the sampled duplicated people, flagging rows that share a key.

    Comparing a person's households and values helps distinguish a household move from a repeated record.
    """
    warehouse = Warehouse(spark, tables)
    sampled_ids = broadcast_if_small(
        keys.sample_duplicate_ids(
            assemble.filter_person_rows(_build_key_counts(warehouse))
        )
    )
    roles = warehouse.headline_roles()
    for role in (Role.PERSON_ROSTER, Role.PERSON_SURVEY):
        roles[role] = checkpointed(keys.filter_by_person_ids(roles[role], sampled_ids))
    household_keys = broadcast_if_small(
        roles[Role.PERSON_ROSTER].select(*HOUSEHOLD_YEAR).distinct()
    )
    for role in (Role.HOUSEHOLD_SURVEY, Role.HOUSEHOLD_REGISTER):
        roles[role] = checkpointed(
            null_safe_join(roles[role], household_keys, HOUSEHOLD_YEAR, "left_semi")
        )
    sample_df = select_measures(
        assemble.build_panel(roles, warehouse.spec),
        assemble.HEADLINE_COLUMNS,
        warehouse.spec,
    )
    return keys.flag_duplicate_rows(checkpointed(sample_df)).drop("is_duplicate")


def panel_length_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage of each wave's rows in the 2-, 3- and 4-year panels."""
    return drift.panel_length_shares(_build_key_counts(Warehouse(spark, tables)))


def share_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Flag panel-length shares that change by more than ten percentage points between consecutive waves."""
    return drift.share_drift(panel_length_shares(spark, tables))


def snapshot_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each wave's latest year by panel length to reveal attrition bias."""
    snapshot = panel.latest_snapshot(spark, tables)
    return drift.snapshot_profile(snapshot, Warehouse(spark, tables).spec)


def wave_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of women, mean age and urban share for each wave's latest year."""
    warehouse = Warehouse(spark, tables)
    return drift.wave_profile(_build_profile_rows(warehouse), warehouse.spec)


def metric_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Flag drift in sex ratio, mean age or urban share, which may indicate a changed sampling frame."""
    return drift.metric_drift(wave_profile(spark, tables))


def _validate(
    warehouse: Warehouse, output: str | None, waves: DataFrame | None = None
) -> ValidationResult:
    folder = output or new_work_path(warehouse.spark, "validation")
    reference_tables = warehouse.raw_roster_keys(), warehouse.table("published_sizes")
    with temporary_folder(warehouse.spark) as temp_dir:
        with reuse_shuffles(warehouse.spark):
            panel_df = store_table(
                assemble.build_panel(warehouse.headline_roles(), warehouse.spec),
                f"{temp_dir}/panel",
            )
        return run_quality_checks(
            panel_df, *reference_tables, warehouse.spec, folder, waves=waves
        )


def _build_profile_rows(warehouse: Warehouse) -> DataFrame:
    panel_df = assemble.assemble_panel(warehouse.headline_roles(), warehouse.spec)
    return select_measures(
        panel_df, [*MEMBER_YEAR, *drift.PROFILE_MEASURES], warehouse.spec
    )


def _build_person_year_counts(warehouse: Warehouse) -> DataFrame:
    return row_counts.person_year_counts(warehouse.headline_roles(), warehouse.spec)


def _build_key_counts(warehouse: Warehouse) -> DataFrame:
    return people.as_key_counts(_build_person_year_counts(warehouse))


def _build_panel_lengths(warehouse: Warehouse) -> DataFrame:
    return people.max_panel_length(
        assemble.registered_roster(warehouse.headline_roles(), warehouse.spec)
    )
