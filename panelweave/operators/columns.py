"""Helpers for casting, renaming and unioning the columns of role tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.functions import cells
from panelweave.functions.sql import identifier, is_one_of, literal
from panelweave.spec import LOAD_COLUMNS, PanelSpec, Role


def variables(df: DataFrame) -> list[str]:
    """Return the answer and key columns, excluding load metadata."""
    return [name for name in df.columns if name not in LOAD_COLUMNS]


def get_categorical_columns(df: DataFrame, spec: PanelSpec) -> list[str]:
    """Return the columns that hold categorical answer codes."""
    return [code for code in df.columns if spec.type_of(code) == "tinyint"]


def order_id_columns_first(key_cols: Sequence[str]) -> list[str]:
    """Move ID columns to the front. Sorting is fast only with a high-cardinality leading column."""
    return sorted(key_cols, key=lambda name: not name.endswith("_id"))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {identifier(name)}"
                if name in expressions
                else identifier(name)
            )
            for name in df.columns
        )
    )


def rename(df: DataFrame, rename_map: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact match in a single step, so that renames do not cascade."""
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))


def normalize_missing(df: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens with null, leaving all variables as strings."""
    return apply_types(df, {}, missing_tokens)


def apply_types(
    df: DataFrame, types: Mapping[str, str], missing_tokens: Sequence[str]
) -> DataFrame:
    """Cast the variables in ``df`` to their declared types. Missing and invalid values become null."""
    return replace_columns(
        df,
        {
            code: cells.typed(
                identifier(code), types.get(code, "string"), missing_tokens
            )
            for code in variables(df)
        },
    )


def coerce_numeric(
    df: DataFrame, column: str, data_type: str = "smallint"
) -> DataFrame:
    """Parse a string column as an integer, accepting forms like ``2011.0``. Invalid values become null."""
    return replace_columns(
        df, {column: cells.parse_integer_lenient(identifier(column), data_type)}
    )


def standardize_key_names(df: DataFrame, role: Role, spec: PanelSpec) -> DataFrame:
    """Rename a role's person, household and year keys to the names shared by all roles."""
    return rename(df, spec.key_names(role))


def cast_role_table(raw_df: DataFrame, role: Role, spec: PanelSpec) -> DataFrame:
    """Cast a role's raw string columns to their declared types and standardize its key names."""
    return standardize_key_names(
        apply_types(raw_df, spec.types, spec.missing_tokens), role, spec
    )


def has_valid_keys_expr(role: Role, spec: PanelSpec) -> str:
    """Build a SQL predicate that checks whether all keys of a raw row are non-null after casting."""
    key_exprs = (
        cells.typed(identifier(code), spec.type_of(code), spec.missing_tokens)
        for code in spec.key_names(role)
    )
    return "(" + " AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs) + ")"


def rename_measures(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rename the variables used in analyses from source codes to readable names."""
    return rename(df, {code: name for name, code in spec.measures.items()})


def select_measures(df: DataFrame, names: Iterable[str], spec: PanelSpec) -> DataFrame:
    """Select columns, resolving measure names to source codes. Absent measures become typed nulls."""
    available_cols = set(df.columns)

    def source_expr(name: str) -> str:
        code = spec.measures.get(name, name)
        if name in spec.measures and code not in available_cols:
            return f"CAST(NULL AS {spec.type_of(code)})"
        return identifier(code)

    return df.selectExpr(
        *(f"{source_expr(name)} AS {identifier(name)}" for name in names)
    )


def mask_incomparable(df: DataFrame, column: str, waves: Iterable[str]) -> DataFrame:
    """Set a column to null in waves that encode it differently. No-op if the column is absent."""
    is_comparable = f"NOT {is_one_of('wave', waves)}"
    return replace_columns(
        df, {column: f"CASE WHEN {is_comparable} THEN {identifier(column)} END"}
    )


def add_wave_column(df: DataFrame, label: str) -> DataFrame:
    """Add the wave label as a string column to preserve its leading zero."""
    return df.withColumn("wave", F.lit(label))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_waves(dfs_by_wave: Mapping[str, DataFrame]) -> DataFrame:
    """Union one role's typed tables, keyed by wave label, and add a ``wave`` column."""
    return union_by_name(
        add_wave_column(df, label) for label, df in dfs_by_wave.items()
    )


def melt(
    df: DataFrame, id_exprs: Sequence[str], codes: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot ``codes`` to long format, with columns ``id_exprs``, ``variable_code`` and ``value_name``."""
    if not codes:
        return df.limit(0).selectExpr(
            *id_exprs, "'' AS variable_code", f"NULL AS {value_name}"
        )
    stack_args = ", ".join(f"{literal(code)}, {identifier(code)}" for code in codes)
    return df.selectExpr(
        *id_exprs, f"stack({len(codes)}, {stack_args}) AS (variable_code, {value_name})"
    )


def with_non_null_count(df: DataFrame) -> DataFrame:
    """Add ``n_filled``, the number of non-null variables in each row."""
    count_expr = " + ".join(
        f"int({identifier(code)} IS NOT NULL)" for code in variables(df)
    )
    return df.selectExpr("*", f"{count_expr} AS n_filled")
