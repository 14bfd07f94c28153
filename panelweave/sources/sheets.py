"""Manually maintained reference tables for a delivery: codebook, catalog and published sample sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelweave.functions.sql import identifier
from panelweave.operators.columns import rename
from panelweave.sources.storage import Storage, literal_path, write_table

VALUE_SHEET = "codebook_values"
VARIABLE_SHEET = "codebook_variables"

_VALUE_COLUMNS = ("variable_code", "variable_name", "wave", "value_code", "value_label")
_VARIABLE_COLUMNS = (
    "variable_name",
    "variable_code",
    "variable_label",
    "topic",
    "value_labels",
)

# Sheet names and column headers of the codebook workbook. CSV exports use the same headers.
_WORKBOOK_SHEET_NAMES = {
    VALUE_SHEET: "Value labels by wave",
    VARIABLE_SHEET: "Variable labels by wave",
}
_WORKBOOK_HEADER_MAP = {
    "Variable name": "variable_name",
    "Variable code": "variable_code",
    "Variable label (EN)": "variable_label",
    "Topic": "topic",
    "Value labels — current scheme (EN, last wave)": "value_labels",
}


@dataclass(frozen=True)
class Codebook:
    """The codebook's two sheets: answer codes by wave, and variable descriptions."""

    values: DataFrame
    variables: DataFrame


def scan_delimited(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a CSV file with a header row as string columns. Quoted fields may span multiple lines."""
    options = {"header": True, "sep": separator, "escape": '"', "multiLine": True}
    return spark.read.options(**options).csv(literal_path(path))


def scan_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet as CSV if its path ends in ``.csv``, otherwise as Parquet."""
    if path.lower().endswith(".csv"):
        return scan_delimited(spark, path)
    return spark.read.parquet(literal_path(path))


def scan_codebook(spark: SparkSession, path: str) -> Codebook:
    """Both sheets, from a folder with ``codebook_values`` and ``codebook_variables`` or a workbook.

    Every column is kept. Those that the library uses get its names for them, and are null if absent.
    A workbook, whose name ends in ``.xlsx``, can be read only where ``openpyxl`` is installed.
    """
    storage = Storage(spark, path)

    def load_sheet(name: str, columns: Sequence[str]) -> DataFrame:
        if path.lower().endswith(".xlsx"):
            df = _read_workbook_sheet(
                spark, storage.read_bytes(path), _WORKBOOK_SHEET_NAMES[name]
            )
        else:
            extension = "parquet" if storage.exists(f"{path}/{name}.parquet") else "csv"
            df = scan_sheet(spark, f"{path}/{name}.{extension}")
        return _order_columns_and_number_rows(
            rename(df, _match_headers_to_columns(df.columns, columns)), columns
        )

    return Codebook(
        load_sheet(VALUE_SHEET, _VALUE_COLUMNS),
        load_sheet(VARIABLE_SHEET, _VARIABLE_COLUMNS),
    )


def write_codebook(codebook: Codebook, folder: str) -> None:
    """Write both sheets as Parquet in the layout that :func:`scan_codebook` expects."""
    write_table(codebook.values, f"{folder}/{VALUE_SHEET}.parquet")
    write_table(codebook.variables, f"{folder}/{VARIABLE_SHEET}.parquet")


def scan_published_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Read the agency's published counts of people followed for at least ``panel_length`` years."""
    return scan_sheet(spark, path).selectExpr(
        "wave", "int(panel_length) AS panel_length", "bigint(published) AS published"
    )


def _read_workbook_sheet(
    spark: SparkSession, workbook: bytes, sheet_name: str
) -> DataFrame:
    pandas_df = pd.read_excel(BytesIO(workbook), sheet_name=sheet_name, dtype=str)
    arrays = {
        str(header): pa.array(pandas_df[header], pa.string(), from_pandas=True)
        for header in pandas_df
    }
    return spark.createDataFrame(
        pa.table({"row_no": range(1, len(pandas_df) + 1), **arrays})
    )


def _match_headers_to_columns(
    headers: Sequence[str], columns: Sequence[str]
) -> dict[str, str]:
    """Build a rename map from the first matching header to each column not already present by name."""
    header_by_column = {
        _WORKBOOK_HEADER_MAP.get(h, h.lower().replace(" ", "_")): h
        for h in reversed(headers)
    }
    return {
        header_by_column[name]: name
        for name in columns
        if name in header_by_column and name not in headers
    }


def _order_columns_and_number_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put the given columns first, and number the rows in file order unless ``row_no`` exists."""
    if not {"variable_code", "variable_name"} <= set(df.columns):
        raise ValueError(
            f"a codebook sheet needs variable codes and names, not {df.columns}"
        )
    row_no_expr = (
        "bigint(row_no)"
        if "row_no" in df.columns
        else "monotonically_increasing_id() + 1"
    )
    return df.selectExpr(
        f"{row_no_expr} AS row_no",
        *(
            f"string({name if name in df.columns else 'NULL'}) AS {name}"
            for name in columns
        ),
        *(identifier(name) for name in df.columns if name not in ("row_no", *columns)),
    )
