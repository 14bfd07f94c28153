"""Deduplicate repeated and corrected records, keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelweave.functions.sql import all_present
from panelweave.operators.columns import order_id_columns_first


def get_latest_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the entire row with the highest ``order_by`` value for each key, including nulls.

    Rows of a key that tie on ``order_by`` must be exact duplicates. Spark keeps only each task's top
    row per key before the shuffle, so a hot key does not overload a single task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(order_id_columns_first(key))} ORDER BY {order_by} DESC)"
    return (
        df.selectExpr("*", f"{rank_expr} AS _place").where("_place = 1").drop("_place")
    )


def get_current_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most recently loaded record per key, dropping rows with a missing key value."""
    return get_latest_per_key(df.where(all_present(key)), key, "record_id")
