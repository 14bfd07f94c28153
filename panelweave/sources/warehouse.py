"""Read access to the warehouse directory of Parquet tables used by the queries."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelweave.functions.sql import identifier
from panelweave.operators.assemble import HEADLINE_COLUMNS, build_panel
from panelweave.operators.columns import (
    rename_measures,
    replace_columns,
    select_measures,
    cast_role_table,
)
from panelweave.operators.records import get_current_records
from panelweave.operators.sizes import extract_roster_keys
from panelweave.presets import CORE
from panelweave.runtime import collect_small, run_concurrently
from panelweave.sources.delivery import TableDelivery
from panelweave.sources.sheets import Codebook, scan_codebook
from panelweave.sources.storage import literal_path
from panelweave.spec import PanelSpec, Role

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class Warehouse:
    """A directory with one ``<name>.parquet`` file or subdirectory per table.

    The four role tables store every variable as a raw string. The methods cast them to their
    declared types, apply readable column names and select the current records.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec = CORE):
        self.spark = spark
        self.spec = spec
        self._folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table, converting timestamps to UTC regardless of the session time zone."""
        if name not in self._tables:
            df = self.spark.read.parquet(literal_path(f"{self._folder}/{name}.parquet"))
            utc_exprs = {
                column: f"timestampadd(MICROSECOND, unix_micros({column}), {_EPOCH})"
                for column, data_type in df.dtypes
                if data_type == "timestamp"
            }
            self._tables[name] = replace_columns(df, utc_exprs) if utc_exprs else df
        return self._tables[name]

    def raw_roles(self, roles: Iterable[Role] = Role) -> dict[Role, DataFrame]:
        """Read the raw role tables (all four by default), listing their files concurrently."""
        return run_concurrently(
            self.spark, {role: partial(self.table, role.table) for role in roles}
        )

    def typed(self, role: Role) -> DataFrame:
        """Return a typed role table with standardized key names. Other variables keep their codes."""
        return cast_role_table(self.table(role.table), role, self.spec)

    def typed_roles(self, roles: Iterable[Role] = Role) -> dict[Role, DataFrame]:
        """Return :meth:`typed` for each of the given roles (all four by default)."""
        return {role: self.typed(role) for role in self.raw_roles(roles)}

    def rows(self, role: Role) -> DataFrame:
        """Return all typed rows of a role, with measures renamed to their readable names."""
        return rename_measures(self.typed(role), self.spec)

    def current(self, role: Role) -> DataFrame:
        """Return :meth:`rows` without duplicates, superseded records or rows with incomplete keys."""
        return get_current_records(self.rows(role), role.record_key)

    def headline_roles(self) -> dict[Role, DataFrame]:
        """Return :meth:`typed_roles` pruned to keys and headline measures, for faster query planning."""
        measure_codes = {self.spec.measures.get(name) for name in HEADLINE_COLUMNS}
        role_dfs = {}
        for role, raw_df in self.raw_roles().items():
            selected_columns = {"wave", *self.spec.key_names(role), *measure_codes}
            pruned_df = raw_df.selectExpr(
                *(
                    identifier(name)
                    for name in raw_df.columns
                    if name in selected_columns
                )
            )
            role_dfs[role] = cast_role_table(pruned_df, role, self.spec)
        return role_dfs

    def headline_panel(self) -> DataFrame:
        """Build the panel and return its headline columns with readable names."""
        panel_df = build_panel(self.headline_roles(), self.spec)
        return select_measures(panel_df, HEADLINE_COLUMNS, self.spec)

    def raw_roster_keys(self) -> DataFrame:
        """Return the roster's person and year keys, parsed leniently to cross-check the panel."""
        return extract_roster_keys(self.table(Role.PERSON_ROSTER.table), self.spec)

    def codebook(self) -> Codebook:
        """Read both sheets of the codebook."""
        return scan_codebook(self.spark, self._folder)

    def catalog_waves(self) -> list[str]:
        """Return the catalog's wave labels in ascending order."""
        return sorted(
            row.wave for row in collect_small(self.table("wave_catalog"), "the catalog")
        )

    def delivery(self) -> TableDelivery:
        """Return the raw delivery of unparsed delimited text."""
        return TableDelivery(
            *map(self.table, ("wave_catalog", "source_files", "source_lines"))
        )
