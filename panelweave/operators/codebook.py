"""Parse column names, descriptions and value labels from the manually maintained codebook.

Both sheets include ``row_no`` because row order is used to resolve conflicts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from panelweave.functions.sql import parse_exprs, is_one_of
from panelweave.functions.text import normalise_integer, strip_whitespace, strip_to_null
from panelweave.operators.columns import replace_columns
from panelweave.operators.records import get_latest_per_key
from panelweave.runtime import collect_small

# Column metadata key that stores the codebook description.
METADATA_KEY = "codebook"


def clean_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to string and trim whitespace. Blank strings become null."""
    return replace_columns(
        df, {name: strip_to_null(f"string({name})") for name in columns}
    )


def codebook_rename_map(value_sheet: DataFrame) -> DataFrame:
    """Map each variable code to its first name in the sheet, flagging non-blank names as ``usable``."""
    return (
        value_sheet.where("variable_code IS NOT NULL")
        .groupBy("variable_code")
        .agg(
            *parse_exprs(
                "min_by(variable_name, row_no) AS variable_name",
                "min(row_no) AS row_no",
            )
        )
        .selectExpr("*", f"{strip_to_null('variable_name')} IS NOT NULL AS usable")
    )


def rename_from_codebook(df: DataFrame, rename_map: DataFrame) -> DataFrame:
    """Rename all columns at once. Columns without a usable name keep their code.

    Raises:
        ValueError: if renaming would produce duplicate column names (case-insensitive).
    """
    usable_entries = rename_map.where(
        f"usable AND {is_one_of('variable_code', df.columns)}"
    )
    name_by_code = dict(
        collect_small(
            usable_entries.select("variable_code", "variable_name"), "the rename map"
        )
    )
    new_names = [name_by_code.get(code, code) for code in df.columns]
    duplicate_names = [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"the codebook gives several columns the same name: {sorted(duplicate_names)}"
        )
    return df.toDF(*new_names)


def parse_value_labels(variable_sheet: DataFrame) -> DataFrame:
    """Split lists like ``1 = Yes | 2 = No`` into one row per sheet row and integer code.

    Malformed pairs are skipped. If a code appears more than once, its last label is kept.
    """
    return (
        variable_sheet.selectExpr(
            "row_no", "posexplode(split(value_labels, '[|]')) AS (position, piece)"
        )
        .where("contains(piece, '=')")
        .selectExpr("row_no", "position", "split(piece, '=', 2) AS halves")
        .selectExpr(
            "row_no",
            "position",
            f"{normalise_integer(strip_whitespace('halves[0]'))} AS value_code",
            f"{strip_whitespace('halves[1]')} AS value_label",
        )
        .where("value_code IS NOT NULL")
        .groupBy("row_no", "value_code")
        .agg(*parse_exprs("max_by(value_label, position) AS value_label"))
    )


def variable_dictionary(variable_sheet: DataFrame) -> DataFrame:
    """Return one cleaned entry per variable name, taken from the last row with that name.

    ``value_labels`` is a map from code to label, or null if the row has no pairs.
    """
    text_cols = ["variable_name", "variable_code", "variable_label", "topic"]
    cleaned = clean_text(variable_sheet, text_cols).where("variable_name IS NOT NULL")
    entries = cleaned.groupBy("variable_name").agg(
        *parse_exprs(
            "max_by(variable_code, row_no) AS source_code",
            "max_by(variable_label, row_no) AS variable_label",
            "max_by(topic, row_no) AS topic",
            "min(row_no) AS first_row_no",
            "max(row_no) AS row_no",
        )
    )
    sortable_pair_expr = "struct(double(value_code), value_code, value_label)"
    labels = (
        parse_value_labels(variable_sheet)
        .groupBy("row_no")
        .agg(*parse_exprs(f"sort_array(collect_list({sortable_pair_expr})) AS pairs"))
        .selectExpr(
            "row_no",
            "map_from_arrays(pairs.value_code, pairs.value_label) AS value_labels",
            "size(pairs) AS n_value_labels",
        )
    )
    labelled = entries.join(labels, "row_no", "left").fillna(0, "n_value_labels")
    return codebook_json(labelled.drop("row_no"))


def codebook_json(entries: DataFrame) -> DataFrame:
    """Add the JSON metadata for each published column, or null if all its fields are null."""
    struct_expr = "struct(variable_label AS label, topic, source_code, value_labels)"
    json_expr = f"to_json({struct_expr}, map('ignoreNullFields', 'true'))"
    return entries.selectExpr("*", f"nullif({json_expr}, '{{}}') AS codebook_json")


def deduplicate_by_source_code(dictionary: DataFrame) -> DataFrame:
    """Deduplicate the dictionary by source code, keeping the entry whose name was added last."""
    coded_entries = dictionary.where("source_code IS NOT NULL")
    return get_latest_per_key(coded_entries, ["source_code"], "first_row_no")


def resolve_column_metadata(columns: Sequence[str], dictionary: DataFrame) -> DataFrame:
    """Look up the entry, if any, for each ``column_name`` by name, falling back to source code."""
    candidates = dictionary.selectExpr(
        "*",
        "stack(2, true, variable_name, false, source_code) AS (by_name, column_name)",
    ).where(is_one_of("column_name", columns))
    return get_latest_per_key(
        candidates, ["column_name"], "struct(by_name, first_row_no)"
    )


def annotate_columns(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach each column's description as metadata. Casts drop metadata, so apply this last."""
    entries = resolve_column_metadata(df.columns, dictionary)
    descriptions = dict(
        collect_small(entries.select("column_name", "codebook_json"), "the dictionary")
    )

    def annotate_field(field: StructField) -> StructField:
        description = descriptions.get(field.name)
        return StructField(
            field.name,
            field.dataType,
            True,
            {METADATA_KEY: description} if description else {},
        )

    return df.to(StructType([annotate_field(field) for field in df.schema]))
