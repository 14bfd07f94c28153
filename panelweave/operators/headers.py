"""Detect schema drift in source file headers across waves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelweave.functions.delimited import parse_header_names


def header_drift(headers: DataFrame) -> DataFrame:
    """Return the columns each file added or dropped relative to the previous wave's file for the same role.

    ``headers`` has one row per file. Files whose header has no column names are skipped.
    """
    window = "OVER (PARTITION BY file_role ORDER BY wave)"
    return (
        headers.selectExpr(
            "*", f"{parse_header_names('header_line', 'field_sep')} AS names"
        )
        .where("size(names) > 0")
        .selectExpr(
            "*",
            f"lag(wave) {window} AS previous_wave",
            f"lag(names) {window} AS before",
        )
        .selectExpr(
            "*",
            """stack(2, 'added', array_except(names, before),
                        'dropped', array_except(before, names)) AS (change, codes)""",
        )
        .selectExpr(
            "file_role",
            "wave",
            "explode(codes) AS variable_code",
            "previous_wave",
            "change",
        )
    )
