"""Jobs that publish the panel and read the release back. ``info`` sets the release version and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelweave.functions.sql import identifier
from panelweave.operators.assemble import build_panel
from panelweave.operators.columns import (
    melt,
    union_by_name,
    replace_columns,
    select_measures,
    cast_role_table,
)
from panelweave.operators.sizes import extract_roster_keys
from panelweave.plans import release
from panelweave.plans.changelog import filter_to_initial_release
from panelweave.plans.manifest import (
    CODEBOOK_FOLDER,
    ChangeDescription,
    ReleaseInfo,
    manifest_summary,
)
from panelweave.runtime import local_table, new_work_path
from panelweave.settings import reuse_shuffles
from panelweave.sources import checksums
from panelweave.sources.annotated import describe_release
from panelweave.sources.sheets import Codebook, scan_codebook, scan_sheet
from panelweave.sources.warehouse import Warehouse
from panelweave.spec import MEMBER_YEAR, Role, Roles

DEFAULT_VERSION = "unversioned"
FIRST_RELEASE = ChangeDescription(
    "initial", "Every wave as the agency first released it.", "First publication."
)
LATE_ROWS = ChangeDescription(
    "revision",
    "Adds the rows and corrections that were sent after their wave's release.",
    "Users should work with the agency's latest records.",
)


def publish_release(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    info: ReleaseInfo | None = None,
) -> DataFrame:
    """Publish the panel built from the role tables as self-describing Parquet, with checks and a manifest.

    Returns the data dictionary read from the written files.
    """
    warehouse = Warehouse(spark, tables)
    release_input = _build_release_input(warehouse, warehouse.raw_roles())
    output_dir = output or new_work_path(spark, "release")
    published_release = release.publish_release(
        release_input, info or ReleaseInfo(DEFAULT_VERSION), output_dir
    )
    return describe_release(spark, published_release.path(release.PANEL))


def publish_next_release(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    first: ChangeDescription = FIRST_RELEASE,
    revision: ChangeDescription = LATE_ROWS,
) -> DataFrame:
    """Publish the waves as first released, then a revision including late-arriving rows, with a changelog.

    Returns the final manifest's changelog. Each version includes its panel row count and codebook
    cell count, read through the current-release pointer right after that version was published.
    """
    warehouse = Warehouse(spark, tables)
    output_dir = output or new_work_path(spark, "release")
    raw_roles = warehouse.raw_roles()
    versions = (
        (
            ReleaseInfo("v1", change=first),
            filter_to_initial_release(raw_roles, warehouse.table("wave_catalog")),
        ),
        (ReleaseInfo("v2", "v1", change=revision), raw_roles),
    )
    version_counts = []
    for info, roles in versions:
        release.publish_release(
            _build_release_input(warehouse, roles), info, output_dir
        )
        paths = release.resolve_release_paths(spark, output_dir)
        codebook = scan_codebook(spark, f"{paths['folder']}/{CODEBOOK_FOLDER}")
        version_counts.append(
            (
                info.version,
                scan_sheet(spark, paths["panel"]).count(),
                _count_non_empty_cells(codebook),
            )
        )
    changelog_df = (
        release.get_current_release(spark, output_dir)
        .manifest()
        .selectExpr("inline(changelog)")
    )
    counts_df = local_table(
        spark, version_counts, "version string, n_rows long, n_codebook_cells long"
    )
    return changelog_df.withColumnRenamed("type", "change_type").join(
        counts_df, "version"
    )


def release_from_files(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    info: ReleaseInfo | None = None,
) -> DataFrame:
    """Build and publish a release from the delivered files, and return the rows read back from it."""
    warehouse = Warehouse(spark, tables)
    panel_df = _publish_delivery(warehouse, output, info).working_panel()
    measures = ["age", "sex", "wage", "urban_rural", "hh_income", "remark"]
    columns = [*MEMBER_YEAR, "max_panel_length", "is_duplicate", *measures]
    return select_measures(panel_df, columns, warehouse.spec)


def release_manifest(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    info: ReleaseInfo | None = None,
) -> DataFrame:
    """Publish the delivered files and return a summary of the written manifest."""
    return manifest_summary(
        _publish_delivery(Warehouse(spark, tables), output, info).manifest()
    )


def output_checksum(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write the panel, compute a combined SHA-256 of its data files, and verify the stored files.

    Returns one row: the recorded digest, the files and bytes it covers, and whether rehashing
    confirms that no files were modified, removed or added.
    """
    warehouse = Warehouse(spark, tables)
    with reuse_shuffles(spark):
        panel_df = build_panel(warehouse.typed_roles(), warehouse.spec)
        written_release = release.write_release(
            panel_df, output or new_work_path(spark, "release")
        )
    verification_df = written_release.verify().selectExpr(
        "count_if(state != 'intact') = 0"
    )
    checksum_df = checksums.output_checksum(
        written_release.table(release.DATA_CHECKSUMS)
    )
    return checksum_df.withColumn("verified", verification_df.scalar())


def _publish_delivery(
    warehouse: Warehouse, output: str | None, info: ReleaseInfo | None
) -> release.Release:
    with warehouse.delivery().as_files() as files:
        return release.release_from_files(
            input_folder=files.root,
            output_folder=output or new_work_path(warehouse.spark, "release"),
            info=info or ReleaseInfo(DEFAULT_VERSION),
            codebook=warehouse.codebook(),
            catalog=warehouse.table("wave_catalog"),
            published_sizes=warehouse.table("published_sizes"),
            spec=warehouse.spec,
            check_columns=False,
        )


def _build_release_input(
    warehouse: Warehouse, raw_roles: Roles
) -> release.ReleaseInput:
    return release.ReleaseInput(
        spec=warehouse.spec,
        roles={
            role: cast_role_table(df, role, warehouse.spec)
            for role, df in raw_roles.items()
        },
        raw_roster_keys=extract_roster_keys(
            raw_roles[Role.PERSON_ROSTER], warehouse.spec
        ),
        codebook=warehouse.codebook(),
        published_sizes=warehouse.table("published_sizes"),
        waves=warehouse.catalog_waves(),
    )


def _count_non_empty_cells(codebook: Codebook) -> int:
    sheets = (sheet.drop("row_no") for sheet in (codebook.values, codebook.variables))
    string_sheets = (
        replace_columns(
            sheet, {name: f"string({identifier(name)})" for name in sheet.columns}
        )
        for sheet in sheets
    )
    return (
        union_by_name(melt(sheet, [], sheet.columns, "cell") for sheet in string_sheets)
        .where("cell != ''")
        .count()
    )
