"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from the hash of the row's key, with a rate
equal to its weight, and the earliest is selected. Shards therefore receive rows in proportion to their
weights, and reweighting moves rows only into or out of the subtrees whose weights changed.

A layout may reserve shards that are not yet in service. They still draw times, but a subtree's arrival
is delayed by the gap between its earliest shard and its earliest in-service shard. Putting a shard in
service therefore changes no other shard's time: at any shard count, rows move only to the new shard.

Everything runs as Spark SQL expressions. Times are computed only along a row's own path and in subtrees
with reserved shards, rather than for every shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelweave.functions.sql import identifier, literal
from panelweave.llm.frames import unique_column_name
from panelweave.runtime import get_shuffle_partitions
from panelweave.sources.storage import write_table

LEVELS = ("region", "rack", "shard")

Node = dict[str, Any]


@dataclass(frozen=True)
class ShardPlacement:
    """A shard's id and location in the tree. A rack's or region's weight is the sum of its shard weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    in_service: bool = True


def build_even_layout(
    n_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[ShardPlacement]:
    """Build a layout of equally weighted shards 0 to ``n_shards`` - 1, reserving the rest of the last region."""
    region_size = racks_per_region * shards_per_rack
    return [
        ShardPlacement(
            shard // region_size,
            shard // shards_per_rack,
            shard,
            in_service=shard < n_shards,
        )
        for shard in range(math.ceil(n_shards / region_size) * region_size)
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[ShardPlacement],
    key: str = "doc_id",
    prefix: str = "",
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, with names prefixed by ``prefix``.

    Assignment depends only on ``key`` and the layout, so rows with equal keys share a shard, as do rows
    with null keys. No other column is read. Empty input returns an empty DataFrame.
    """
    if not any(placement.in_service for placement in layout):
        raise ValueError("no shard is in service")
    if not all(0 < placement.weight < math.inf for placement in layout):
        raise ValueError(
            "weights must be positive; take a shard out of service instead"
        )
    if len({placement.shard for placement in layout}) < len(layout):
        raise ValueError("a shard has more than one place")

    seed_col = unique_column_name(df, "seed")
    df = df.withColumn(seed_col, F.xxhash64(identifier(key)))
    selected_cols = {level: unique_column_name(df, level) for level in LEVELS}
    sibling_groups, parent_index = [_build_tree(layout, LEVELS)], "0"
    for level, levels_below in zip(LEVELS, reversed(range(len(LEVELS))), strict=True):
        siblings = f"from_json({literal(_level_to_json(sibling_groups))}, 'array<{_nodes_type(levels_below)}>')[{parent_index}]"
        candidates = f"transform({siblings}, node -> struct({_arrival_time_expr('node', seed_col, levels_below)}, node.position, node.number))"
        df = df.withColumn(selected_cols[level], F.expr(f"array_min({candidates})"))
        sibling_groups = [
            node["children"] for group in sibling_groups for node in group
        ]
        parent_index = f"{selected_cols[level]}.position"
    # A node is always selected. Making the result non-nullable stops later joins recomputing it for null checks.
    output_cols = {
        prefix + level: F.expr(f"coalesce({column}.number, -1)")
        for level, column in selected_cols.items()
    }
    return df.withColumns(output_cols).drop(seed_col, *selected_cols.values())


def assign_slots(
    sharded_df: DataFrame, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index within each ``shard``.

    Rows are ordered deterministically by the hash of ``order_by``, which should be a unique key. Rows
    with equal keys, including nulls, get adjacent slots. Each shard is split into hash ranges that are
    numbered separately and offset by cumulative row counts, so no single task processes a whole shard.
    """
    hash_col, range_col, offset_col = (
        unique_column_name(sharded_df, base_name)
        for base_name in ("rank", "part", "before")
    )
    order_cols = list(map(identifier, order_by))
    range_bits = get_shuffle_partitions(sharded_df.sparkSession).bit_length()
    hashed_df = sharded_df.withColumn(hash_col, F.xxhash64(F.lit("slot"), *order_cols))
    hashed_df = hashed_df.withColumn(range_col, F.shiftright(hash_col, 64 - range_bits))

    range_counts = hashed_df.groupBy("shard", range_col).count()
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - F.col("count")
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(hash_col, *order_cols)
    )
    joined_df = hashed_df.join(
        range_counts.select("shard", range_col, range_offset.alias(offset_col)),
        ["shard", range_col],
    )
    passthrough_cols = (identifier(name) for name in sharded_df.drop("slot").columns)
    return joined_df.select(
        *passthrough_cols, (F.col(offset_col) + row_number - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new partition directory for each ``shard``, with rows sorted by ``slot`` across its files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_table(sorted_df, output_dir, partition_by="shard")


def _exponential_draw_expr(node: str, seed_col: str) -> str:
    uniform = f"(shiftrightunsigned(xxhash64({seed_col}, {node}.path), 12) + 0.5D) / {1 << 52}D"
    return f"(-ln({uniform}) / {node}.weight)"


def _arrival_time_expr(node: str, seed_col: str, levels_below: int) -> str:
    """Return SQL for the arrival time of a node's earliest in-service shard, or infinity if it has none."""
    if not levels_below:
        return f"if({node}.complete, {_exponential_draw_expr(node, seed_col)}, double('inf'))"
    child = f"{node}_child"
    min_in_service_time, min_overall_time = (
        f"array_min(transform({node}.children, {child} -> {time_expr}))"
        for time_expr in (
            _arrival_time_expr(child, seed_col, levels_below - 1),
            _exponential_draw_expr(child, seed_col),
        )
    )
    return f"{_exponential_draw_expr(node, seed_col)} + if({node}.complete, 0D, {min_in_service_time} - {min_overall_time})"


def _build_tree(
    placements: Sequence[ShardPlacement], levels: Sequence[str], parent_path: str = ""
) -> list[Node]:
    if not levels:
        return []
    get_node_id = attrgetter(levels[0])
    groups = {
        node_id: list(group)
        for node_id, group in groupby(sorted(placements, key=get_node_id), get_node_id)
    }
    return [
        {
            "number": node_id,
            "path": f"{parent_path}/{node_id}",
            "weight": math.fsum(placement.weight for placement in members),
            "complete": all(placement.in_service for placement in members),
            "children": _build_tree(members, levels[1:], f"{parent_path}/{node_id}"),
        }
        for node_id, members in groups.items()
    ]


def _level_to_json(sibling_groups: Sequence[Sequence[Node]]) -> str:
    """Serialize a level's nodes, indexed by parent position, omitting the children of fully in-service nodes."""

    def prune(node: Node) -> Node:
        return node | {
            "children": [] if node["complete"] else list(map(prune, node["children"]))
        }

    positions = count()
    return json.dumps(
        [
            [prune(node) | {"position": next(positions)} for node in group]
            for group in sibling_groups
        ]
    )


def _nodes_type(levels_below: int) -> str:
    children_field = (
        f", children: {_nodes_type(levels_below - 1)}" if levels_below else ""
    )
    return f"array<struct<position: int, number: int, path: string, weight: double, complete: boolean{children_field}>>"
