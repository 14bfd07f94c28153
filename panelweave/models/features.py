"""Features shared by several models. Each is a SQL expression that is never null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from panelweave.analysis.households import HARDSHIPS


def one_hot_features(column: str, values: Iterable[int]) -> dict[str, str]:
    """Build one 0/1 feature per listed value. Other values and nulls encode as all zeros."""
    return {f"{column}_is_{value}": f"{column} <=> {value}" for value in values}


def bounded_features(name: str, expr: str, low: float, high: float) -> dict[str, str]:
    """Build a numeric feature that is 0 when null or out of range, and an indicator for those cases."""
    in_range = f"coalesce({expr} >= {low} AND {expr} <= {high}, false)"
    return {
        f"{name}_value": f"IF({in_range}, {expr}, 0)",
        f"{name}_unknown": f"NOT {in_range}",
    }


# Self-reported housing and financial conditions, excluding monetary amounts.
LIVING_CONDITIONS = {
    **one_hot_features("urban_rural", (1, 2)),
    **one_hot_features("tenure", (2, 3, 4)),
    **one_hot_features("household_kind", (1, 2, 4)),
    **bounded_features("getting_by", "getting_by", 1, 6),
    **bounded_features("rooms", "rooms", 1, 20),
    **bounded_features("log_floor_space", "ln(floor_space)", 1, 7),
    **HARDSHIPS,
}


def with_features(
    df: DataFrame, passthrough_cols: Iterable[str], features: Mapping[str, str]
) -> DataFrame:
    """Select the passthrough columns and each feature as a named double column."""
    return df.selectExpr(
        *passthrough_cols,
        *(f"double({expr}) AS {name}" for name, expr in features.items()),
    )
