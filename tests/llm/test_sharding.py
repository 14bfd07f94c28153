"""Test row distribution across the shard hierarchy and rebalancing after layout changes."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelweave.llm import queries
from panelweave.llm.sharding import (
    ShardPlacement,
    build_even_layout,
    assign_slots,
    assign_shards,
    write_shards,
)
from panelweave.settings import overriding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

N_ROWS = 30_000


def get_shard_placements(spark, old_layout, new_layout):
    sharded_df = assign_shards(spark.range(N_ROWS).toDF("doc_id"), old_layout)
    return assign_shards(sharded_df, new_layout, prefix="new_").toArrow().to_pandas()


def assert_shards_proportional(shards, layout):
    weights = np.array(
        [placement.weight * placement.in_service for placement in layout]
    )
    expected = N_ROWS * weights / weights.sum()
    assert (
        abs(np.bincount(shards, minlength=len(layout)) - expected)
        <= 4.5 * np.sqrt(expected)
    ).all()


@pytest.mark.parametrize("n_shards", [1, 6, 16, 24, 25, 35])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, n_shards):
    rows = get_shard_placements(
        spark, build_even_layout(n_shards), build_even_layout(n_shards + 1)
    )
    assert set(rows.new_shard[rows.shard != rows.new_shard]) == {n_shards}
    assert_shards_proportional(rows.shard, build_even_layout(n_shards))
    assert_shards_proportional(rows.new_shard, build_even_layout(n_shards + 1))
    assert (rows.rack == rows.shard // 4).all() and (
        rows.region == rows.shard // 12
    ).all()


def test_rows_move_only_from_downweighted_or_to_upweighted_subtrees(spark):
    weights = {0: 0.25, 4: 1.75}
    new_layout = [
        replace(placement, weight=weights.get(placement.shard, 1.0))
        for placement in build_even_layout(24)
    ]
    rows = get_shard_placements(spark, build_even_layout(24), new_layout)
    moved = rows[rows.shard != rows.new_shard]
    assert set(moved.region) | set(moved.new_region) == {0}
    assert ((moved.rack == 0) | (moved.new_rack == 1)).all()
    moved_within_rack = moved[moved.rack == moved.new_rack]
    assert ((moved_within_rack.shard == 0) | (moved_within_rack.new_shard == 4)).all()
    assert_shards_proportional(rows.new_shard, new_layout)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id % 50) AS source"
    )
    sharded_df = assign_shards(docs_df, build_even_layout(5), key="source")
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = assign_slots(sharded_df.repartition(5)).collect()
    assert_rows_equal(assign_slots(sharded_df), repartitioned_rows)

    write_shards(assign_slots(sharded_df), f"{tmp_path}/out")
    shard_slots = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in shard_slots)
        and sum(map(len, shard_slots)) == 3000
    )


def test_shard_report_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000]),
        (3, "one"),
        (3, "other"),
        (None, "a"),
        (None, "b"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.document_shards(spark, str(tmp_path))
    assert not uses_python_workers(report_df)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert_rows_equal(report_df.select("doc_id", "size", "text_crc32", "law"), expected)
    report_pdf = report_df.toArrow().to_pandas()
    assert (report_pdf.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in report_pdf.groupby("shard").slot
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, "a")]))
    result_df = assign_slots(assign_shards(docs_df, build_even_layout(1)))
    assert_rows_equal(
        result_df.select("shard", "slot", "_seed", "_rank", "`a.b`"),
        [(0, 0, "extra", "extra", "extra")],
    )
    assert assign_slots(
        assign_shards(documents(spark, []), build_even_layout(3))
    ).isEmpty()


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [ShardPlacement(0, 0, 0, weight=0)],
        [ShardPlacement(0, 0, 0), ShardPlacement(0, 1, 0)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), layout)
