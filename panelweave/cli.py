"""The command line: publish a release, verify one, or run any of the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelweave.plans.ingest import MissingJoinColumnsError
from panelweave.plans.manifest import ChangeDescription, ReleaseInfo
from panelweave.plans.release import get_current_release, release_from_files
from panelweave.presets import CORE, FULL, PRESETS
from panelweave.queries import all_queries
from panelweave.sources.delivery import FileDelivery, list_expected_files
from panelweave.sources.sheets import scan_codebook, scan_published_sizes, scan_sheet
from panelweave.sources.storage import store_table
from panelweave.spec import PanelSpec

_PROVENANCE_FIELDS = (
    "dataset",
    "source_org",
    "created_by",
    "repository",
    "git_branch",
    "git_commit",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except MissingJoinColumnsError as error:
        print(f"nothing was published: {error}", file=sys.stderr)
        return 1


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("panelweave").getOrCreate()


def _detect_panel_spec(delivery: FileDelivery) -> PanelSpec:
    """Return ``FULL`` if any header has its upper-case household code, as agency files do, else ``CORE``."""
    headers = (
        layout.header for layouts in delivery.layouts.values() for layout in layouts
    )
    return FULL if any(FULL.household in header for header in headers) else CORE


def _cmd_release(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    provenance = {
        name: getattr(options, name)
        for name in _PROVENANCE_FIELDS
        if getattr(options, name)
    }
    change = ChangeDescription(
        options.change_type,
        options.description,
        options.rationale,
        options.variables_affected,
    )
    catalog = scan_sheet(spark, options.catalog)
    delivery = FileDelivery(spark, options.input, list_expected_files(catalog))
    release = release_from_files(
        input_folder=options.input,
        output_folder=options.output,
        info=ReleaseInfo(
            options.version, options.previous_version, change=change, **provenance
        ),
        codebook=scan_codebook(spark, options.codebook),
        catalog=catalog,
        published_sizes=options.published
        and scan_published_sizes(spark, options.published),
        spec=PRESETS.get(options.questionnaire) or _detect_panel_spec(delivery),
        strict=options.strict,
    )
    release.table("validation/report").orderBy("check_name").show(truncate=100)
    print(f"published {options.version} at {release.folder}")
    return 0


def _cmd_verify(options: argparse.Namespace) -> int:
    release = get_current_release(_get_spark_session(), options.output)
    failed_files = (
        release.verify().where("state != 'intact'").select("file_name", "state")
    )
    n_failures = 0
    for file_name, state in failed_files.toLocalIterator(prefetchPartitions=True):
        print(f"{state}: {file_name}")
        n_failures += 1
    print(f"{release.path('panel')} is {'damaged' if n_failures else 'intact'}")
    return 1 if n_failures else 0


def _cmd_run(options: argparse.Namespace) -> int:
    query = all_queries()[options.job]
    pass_output = options.output and "output" in inspect.signature(query).parameters
    result = query(
        _get_spark_session(),
        options.tables,
        **({"output": options.output} if pass_output else {}),
    )
    if options.output:
        result = store_table(result, f"{options.output}/{options.job}.parquet")
    result.show(truncate=40)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelweave", description=__doc__)
    commands = parser.add_subparsers(required=True)

    release = commands.add_parser(
        "release", help="go from delivered files to a published release"
    )
    release.set_defaults(command=_cmd_release)
    release.add_argument(
        "--input", required=True, help="folder that holds the waves' folders"
    )
    release.add_argument("--output", required=True, help="folder to publish to")
    release.add_argument("--version", required=True)
    release.add_argument("--previous-version", default="")
    release.add_argument(
        "--codebook", required=True, help="workbook, or folder with its two sheets"
    )
    release.add_argument("--catalog", required=True, help="sheet that lists the waves")
    release.add_argument("--published", help="sheet of the agency's sample sizes")
    release.add_argument(
        "--questionnaire", choices=PRESETS, help="by default chosen from the headers"
    )
    release.add_argument(
        "--change-type", help="for the changelog; by default initial or revision"
    )
    release.add_argument(
        "--description", default="", help="for the changelog: what changed"
    )
    release.add_argument(
        "--rationale", default="", help="for the changelog: why it changed"
    )
    release.add_argument(
        "--variables-affected", help="for the changelog, in place of the computed list"
    )
    release.add_argument(
        "--strict", action="store_true", help="stop at an absent file or bad line"
    )
    for name in _PROVENANCE_FIELDS:
        release.add_argument(
            f"--{name.replace('_', '-')}", help="recorded with the release"
        )

    verify = commands.add_parser(
        "verify", help="check a release's files against their digests"
    )
    verify.set_defaults(command=_cmd_verify)
    verify.add_argument("output", help="folder that was published to")

    run = commands.add_parser("run", help="run a job on a folder of stored tables")
    run.set_defaults(command=_cmd_run)
    run.add_argument("job", choices=sorted(all_queries()), metavar="job")
    run.add_argument("--tables", required=True)
    run.add_argument(
        "--output", help="new folder for the result and whatever the job stores"
    )

    commands.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser
