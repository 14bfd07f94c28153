"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from panelweave.queries.sql import build_statement

# Simulate cluster-scale tables by disabling automatic broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEW_JOIN_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


def run_sql(tables_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def stated(tables_dir: Path | str, name: str) -> pd.DataFrame:
    """Run the reference SQL for a named query or subquery and return a pandas DataFrame."""
    return run_sql(tables_dir, build_statement(name)).to_pandas()


def assert_frame_matches_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that a DataFrame matches an Arrow table's columns, types and rows, ignoring row order."""
    assert_tables_equal(df.toArrow(), expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_equal_unordered(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that a DataFrame has the expected rows in any order, with a float tolerance of 1e-9."""
    assert_equal_unordered(
        [tuple(row) for row in df.collect()], [tuple(row) for row in expected]
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_equal_unordered(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists have the same tuples in any order, with a float tolerance of 1e-9."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{float(v) + 0:.6e}" if isinstance(v, float) else _plain(v) for v in row
        ]

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _plain(value: Any) -> str:
    is_small_int = isinstance(value, int) and abs(value) < 10**6
    return f"{float(value):.6e}" if is_small_int else repr(value)
