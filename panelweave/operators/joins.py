"""Equi-joins between large tables with potentially skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelweave.functions.sql import parse_exprs, identifier, literal
from panelweave.operators.columns import order_id_columns_first, union_by_name, rename
from panelweave.runtime import SMALL_TABLE_ROWS, get_shuffle_partitions

# Keys that produce fewer rows than this are not worth salting, regardless of their share of the data.
_MIN_HOT_ROWS = 10_000

# Maximum number of keys to salt. Any other key holds at most 0.1% of the rows and is joined normally.
_MAX_HOT_KEYS = 1000

# Salt buckets are hash-partitioned, so the load is balanced only if each partition gets several.
_SLICES_PER_PARTITION = 16

# Sorting or grouping this many narrow rows takes tens of megabytes.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """Number of salt buckets to split a join's left or right rows into, indexed by key hash."""

    left: dict[int, int] = field(default_factory=dict)
    right: dict[int, int] = field(default_factory=dict)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns with the same names, treating null keys as equal.

    Put the potentially skewed side on the left: adaptive query execution (AQE) can split that side of
    an inner, left, semi or anti join across tasks, but only if both sides come directly from a
    shuffle. The null-safe comparison forces that shuffle even if ``right`` was just grouped by the
    same key. If ``right`` can also have duplicate keys, use :func:`salted_join`.
    """
    aliases = {name: f"_right_{name}" for name in order_id_columns_first(key)}
    condition = " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    return left.join(rename(right, aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`null_safe_join` on two large tables as a sort-merge join, so neither is broadcast.

    Spark estimates table size from compressed files and can mistake millions of narrow rows for a
    small table. A sort-merge join holds neither table fully in memory and can spill. Tables
    co-partitioned by :func:`repartition_for_joins` are joined without another shuffle.
    """
    if "_place" not in right.columns:
        return null_safe_join(left, right.hint("merge"), key, how)
    # Put individual_id last so that the sort order of a person join also satisfies a household join.
    aliases = {
        name: f"_right_{name}"
        for name in ("_place", *sorted(key, key=lambda name: name == "individual_id"))
    }
    condition = " AND ".join(
        f"{name} {'=' if name == '_place' else '<=>'} {alias}"
        for name, alias in aliases.items()
    )
    return left.join(rename(right, aliases).hint("merge"), F.expr(condition), how).drop(
        *aliases.values()
    )


def repartition_for_joins(
    rows: DataFrame, key: Sequence[str], salt_counts: Mapping[int, int], salt_by: str
) -> DataFrame:
    """Add ``_place`` and repartition by it once for several joins whose keys all include ``key``.

    Rows with a hot key in ``salt_counts`` are assigned a salt bucket by hashing the ``salt_by`` column.
    If the table lacks that column, they are replicated to every bucket of the key.
    """
    n_salts_expr = _salt_count_expr(key, salt_counts)
    hot_salts_expr = (
        f"array(int(pmod(xxhash64({salt_by}), {n_salts_expr})))"
        if salt_by in rows.columns
        else f"sequence(0, {n_salts_expr} - 1)"
    )
    salt_expr = (
        f"explode(IF({_is_hot_key_expr(key, salt_counts)}, {hot_salts_expr}, array(0)))"
        if salt_counts
        else "0"
    )
    salted = rows.selectExpr("*", f"{salt_expr} AS _salt")
    return (
        salted.selectExpr("*", f"xxhash64({_key_hash_expr(key)}, _salt) AS _place")
        .drop("_salt")
        .repartition("_place")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for ``keys``, without shuffling the rows.

    Each key sets one bit in a Bloom filter of bounded size. More keys only raise the false positive
    rate, so the possible matches still need an exact join.
    """
    hash_expr = f"xxhash64({', '.join(f'string({name})' for name in keys.columns)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {SMALL_TABLE_ROWS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bloom_filter = (
        keys.groupBy(F.expr(f"{word_index} AS _word"))
        .agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
        .hint("broadcast")
    )
    is_bit_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return rows.join(bloom_filter, is_bit_set, "left_semi"), rows.join(
        bloom_filter, is_bit_set, "left_anti"
    )


def selective_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, applying a Bloom filter first to reduce the shuffle when few rows match."""
    candidates, _ = split_by_bloom_filter(rows, keys)
    return shuffle_join(candidates, keys, keys.columns, "left_semi")


def shuffle_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` when most rows match, scaling the task count with the row count.

    AQE coalesces partitions by compressed size, but a few megabytes of short keys can mean millions
    of rows to sort. An explicit partition count prevents coalescing but also disables skew
    splitting, so hot keys are detected and salted here.
    """
    key = keys.columns
    min_partitions = math.ceil(rows.count() / _ROWS_PER_TASK)
    if min_partitions <= 1:
        return shuffle_join(rows, keys.distinct(), key, "left_semi")
    key_counts = rows.groupBy(*key).agg(
        *parse_exprs("count(*) AS n_left", "1 AS n_right")
    )
    partitions = max(min_partitions, get_shuffle_partitions(rows.sparkSession))
    return salted_join(
        rows,
        keys.distinct(),
        key,
        "inner",
        find_hot_keys({"rows": key_counts})["rows"],
        partitions,
    )


def find_hot_keys(counts_by_join: Mapping[str, DataFrame]) -> dict[str, HotKeys]:
    """Find the keys of each named join whose output would overload a shuffle partition.

    Each input holds a join's keys and their row counts on each side, in ``n_left`` and ``n_right``.
    A key's load is estimated from the product of the counts, and its larger side is split. The keys
    found affect only the performance of :func:`salted_join`, never its result.
    """
    key_loads = union_by_name(
        key_counts.selectExpr(
            f"{literal(name)} AS name",
            f"{_key_hash_expr(key_counts.drop('n_left', 'n_right').columns)} AS hash",
            "double(n_left) AS n_left",
            "double(n_right) AS n_right",
        )
        for name, key_counts in counts_by_join.items()
    ).selectExpr("*", "n_left * greatest(n_right, 1) + n_right AS load")
    # Collapse each join's low-load keys into one group, so a single pass yields the heavy keys and the total.
    stat_cols = ("hash", "n_left", "n_right", "load")
    candidates = (
        key_loads.groupBy(
            "name",
            *(
                F.expr(f"IF(load > {_MIN_HOT_ROWS}, {c}, NULL) AS {c}")
                for c in stat_cols
            ),
        )
        .agg(F.sum(key_loads["load"]).alias("part"))
        .selectExpr("name", *stat_cols, "sum(part) OVER (PARTITION BY name) AS total")
        .where("load IS NOT NULL")
        .orderBy(F.desc("load"))
    )
    hot_keys = {name: HotKeys() for name in counts_by_join}
    partitions = get_shuffle_partitions(key_loads.sparkSession)
    for name, key_hash, n_left, n_right, load, total in candidates.take(_MAX_HOT_KEYS):
        if (skew_factor := load / total * partitions) > 1:
            salt_counts = (
                hot_keys[name].left if n_left >= n_right else hot_keys[name].right
            )
            salt_counts[key_hash] = math.ceil(
                min(skew_factor * _SLICES_PER_PARTITION, max(n_left, n_right))
            )
    return hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    partitions: int | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`shuffle_join`, salting the keys from :func:`find_hot_keys`.

    For each hot key, one side is split across salt buckets and the other is replicated to all of them.
    If ``partitions`` is given, the join runs in that many tasks, with or without hot keys.
    """
    if not hot_keys.left and not hot_keys.right and not partitions:
        return shuffle_join(left, right, key, how)
    partitions = partitions or get_shuffle_partitions(left.sparkSession)
    salted_right = (
        _add_salt(right, key, hot_keys.right, hot_keys.left, partitions)
        .drop(*key)
        .withColumn("_matched", F.lit(True))
    )
    joined = _add_salt(left, key, hot_keys.left, hot_keys.right, partitions).join(
        salted_right.hint("merge"), ["_slot", "_slice"], how
    )
    # A key split on the right always matches in some bucket, so drop the left replicas that found no match.
    return joined.where(
        f"_matched OR NOT {_is_hot_key_expr(key, hot_keys.right)}"
    ).drop("_slot", "_slice", "_matched")


def _add_salt(
    rows: DataFrame,
    key: Sequence[str],
    split_keys: Mapping[int, int],
    replicated_keys: Mapping[int, int],
    partitions: int,
) -> DataFrame:
    if split_keys:
        # Salting by row position spreads even identical rows. Sorting keeps it deterministic across task retries.
        row_values_expr = ", ".join(
            f"string({identifier(name)})" for name in rows.columns
        )
        rows = rows.sortWithinPartitions(
            F.expr(
                f"IF({_is_hot_key_expr(key, split_keys)}, xxhash64({_key_hash_expr(key)}, {row_values_expr}), 0)"
            )
        )
    salts_expr = f"""CASE WHEN {_is_hot_key_expr(key, split_keys)} THEN array(int(pmod(xxhash64(_turn), {_salt_count_expr(key, split_keys)})))
        WHEN {_is_hot_key_expr(key, replicated_keys)} THEN sequence(0, {_salt_count_expr(key, replicated_keys)} - 1) ELSE array(0) END"""
    # An explicit partition count stops Spark from coalescing partitions that are small in bytes but yield many rows.
    return (
        rows.withColumn("_turn", F.monotonically_increasing_id())
        .selectExpr("*", f"explode({salts_expr}) AS _salt")
        .selectExpr(
            "*",
            f"xxhash64({_key_hash_expr(key)}, _salt) AS _slot",
            f"struct({', '.join(key)}, _salt) AS _slice",
        )
        .drop("_turn", "_salt")
        .repartition(partitions, "_slot", "_slice")
    )


def _key_hash_expr(key: Sequence[str]) -> str:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in sorted(key))})"


def _is_hot_key_expr(key: Sequence[str], salt_counts: Mapping[int, int]) -> str:
    return (
        f"({_key_hash_expr(key)} IN ({', '.join(map(str, sorted(salt_counts)))}))"
        if salt_counts
        else "false"
    )


def _salt_count_expr(key: Sequence[str], salt_counts: Mapping[int, int]) -> str:
    entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    return f"map({entries})[{_key_hash_expr(key)}]" if salt_counts else "1"
