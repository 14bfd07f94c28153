"""Track changes between two panel versions caused by late-arriving rows and corrections."""

from __future__ import annotations

import json
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from panelweave.operators.assemble import HEADLINE_COLUMNS
from panelweave.operators.columns import select_measures
from panelweave.operators.versions import diff_versions
from panelweave.runtime import broadcast_if_small, run_concurrently
from panelweave.sources.storage import Storage, store_table
from panelweave.spec import MEMBER_YEAR, PanelSpec, Roles

_CHANGE_TYPES = ("added", "removed", "changed")


def filter_to_initial_release(roles: Roles, catalog: DataFrame) -> Roles:
    """Keep role rows sent at or before their wave's release. Waves not in the catalog are dropped."""
    releases = broadcast_if_small(catalog.select("wave", "released_at"))
    return {
        role: table.join(releases, "wave")
        .where("sent_at <= released_at")
        .drop("released_at")
        for role, table in roles.items()
    }


def write_changes(
    previous: DataFrame, new: DataFrame, spec: PanelSpec, output_dir: str
) -> DataFrame:
    """Write both panels, their diff and a changelog entry to a new directory.

    Returns the diff: one row per wave, person, household and year whose row count or headline
    column values differ.
    """
    spark = new.sparkSession
    panels = {"previous": previous, "new": new}
    stored_panels = run_concurrently(
        spark,
        {
            name: partial(store_table, df, f"{output_dir}/{name}.parquet")
            for name, df in panels.items()
        },
    )
    changes = store_table(
        diff_headline_columns(*stored_panels.values(), spec),
        f"{output_dir}/changes.parquet",
    )
    entry_json = json.dumps(build_changelog_entry(changes), indent=2)
    Storage(spark, output_dir).create_text(f"{output_dir}/changelog.json", entry_json)
    return changes


def diff_headline_columns(
    previous: DataFrame, new: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Return keys whose row count or headline column values differ between two panels."""
    return diff_versions(
        *(select_measures(df, HEADLINE_COLUMNS, spec) for df in (previous, new)),
        MEMBER_YEAR,
    )


def count_changes(changes: DataFrame) -> dict[str, int]:
    """Return the ``n_added``, ``n_removed`` and ``n_changed`` counts for a diff."""
    return (
        changes.selectExpr(
            *(f"count_if(change = '{k}') AS n_{k}" for k in _CHANGE_TYPES)
        )
        .first()
        .asDict()
    )


def build_changelog_entry(changes: DataFrame) -> dict[str, Any]:
    """Build a release changelog entry with counts for each change type."""
    description = "Rows and corrections that came after their wave's first release."
    return {"type": "correction", "description": description, **count_changes(changes)}
