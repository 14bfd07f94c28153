"""Cell-level data quality reports: missing values, invalid values and completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelweave.functions import cells
from panelweave.functions.sql import parse_exprs, identifier, literal
from panelweave.operators.columns import melt, union_by_name, variables
from panelweave.spec import PanelSpec, Role, Roles


def missing_token_profile(raw_roles: Roles, spec: PanelSpec) -> DataFrame:
    """Count missing cells by table, wave, variable and missing-value token."""
    unpivoted = union_by_name(
        melt(table, [f"'{role.table}' AS table_name", "wave"], variables(table), "cell")
        for role, table in raw_roles.items()
    )
    return (
        unpivoted.where(cells.is_missing("cell", spec.missing_tokens))
        .groupBy("table_name", "wave", "variable_code", "cell")
        .count()
        .selectExpr(
            "table_name",
            "wave",
            "variable_code",
            "CASE WHEN cell IS NULL THEN '(null)' WHEN cell = '' THEN '(empty)' ELSE cell END AS token",
            "count AS n_cells",
        )
    )


def bad_cell_report(raw_roles: Roles, spec: PanelSpec) -> DataFrame:
    """Report non-missing cells that are invalid for their declared numeric type, once per record."""
    return union_by_name(
        _find_invalid_cells(table, role, spec) for role, table in raw_roles.items()
    ).distinct()


def variable_coverage(panel: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the count and percentage of non-null values for each wave and variable."""
    count_exprs = (f"count({identifier(code)}) AS {identifier(code)}" for code in codes)
    wave_counts = panel.groupBy("wave").agg(
        *parse_exprs("count(*) AS n_rows", *count_exprs)
    )
    return melt(wave_counts, ["wave", "n_rows"], codes, "n_filled").selectExpr(
        "wave",
        "variable_code",
        "n_rows",
        "n_filled",
        "100 * n_filled / n_rows AS pct_filled",
        "n_filled = 0 AS absent",
    )


def _find_invalid_cells(raw_df: DataFrame, role: Role, spec: PanelSpec) -> DataFrame:
    numeric_types = {
        code: spec.types[code] for code in variables(raw_df) if code in spec.types
    }
    stack_args = ", ".join(
        f"{literal(code)}, {identifier(code)}, '{data_type}'"
        for code, data_type in numeric_types.items()
    )
    reason_clauses = " ".join(
        f"""WHEN declared_type = '{data_type}' AND {cells.number("cell_text", data_type)} IS NULL
            THEN IF({cells.is_well_formed("cell_text", data_type)}, 'out_of_range', 'malformed')"""
        for data_type in sorted(set(numeric_types.values()))
    )
    return (
        raw_df.selectExpr(
            "record_id",
            "wave",
            f"stack({len(numeric_types)}, {stack_args}) AS (variable_code, cell_text, declared_type)",
        )
        .where(f"NOT {cells.is_missing('cell_text', spec.missing_tokens)}")
        .selectExpr(
            f"'{role.table}' AS table_name",
            "record_id",
            "variable_code",
            "wave",
            "cell_text",
            "declared_type",
            f"CASE {reason_clauses} END AS reason",
        )
        .where("reason IS NOT NULL")
    )
