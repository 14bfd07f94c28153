"""Store token ids as Parquet list columns that a trainer can read selectively.

A store is a folder with two tables. ``tokens`` has one row per document, in files range-partitioned
by ``doc_id``. ``shards`` has one row per file, with its offset in the global token stream. That offset
is only applied at read time, so no text is encoded or written twice.

Row groups and pages have a configured size, and the files include page indexes. As the rows are sorted,
a filter on ``doc_id`` skips files, row groups and pages, and omitting ``token_ids`` reads no token data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelweave.llm.arrays import start_offsets
from panelweave.llm.frames import WorkerCachedObject, map_batches, text_or_empty
from panelweave.llm.tokenizer import ID_BYTES, Codec, to_id_lists, shared_codec
from panelweave.runtime import broadcast_if_small
from panelweave.sources.storage import literal_path, write_table

# An index of this many shards takes about 50 MB; anything larger is shuffled instead of broadcast.
_MAX_BROADCAST_SHARDS = 2_000_000


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings.

    ``dictionary`` encoding uses only enough bits per id to index a row group's distinct ids, which suits
    natural text. ``delta`` encoding suits ids that are mostly close in value to their neighbours.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, Any]:
        """Return options for Spark's Parquet writer. With the dictionary disabled, v2 uses delta encoding."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    documents: DataFrame,
    folder: str,
    end_id: int | None,
    tokenizer_path: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize every text, append ``end_id`` if given, and write a new store.

    A null text is treated as empty and gets only the end id. Null ids sort last, rows that share an id
    are ordered deterministically, and duplicate rows are kept. Empty input produces an empty store.
    ``shards`` is written last, so a partially written store cannot be read.
    """
    codec = shared_codec(documents.sparkSession, tokenizer_path)
    rows = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    ordered = (
        rows.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    ending = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    tokens = map_batches(
        ordered,
        partial(_encode_shard, codec, ending),
        "doc_id long, shard_offset long, n_tokens long, token_ids array<int>",
    ).withColumn("shard", F.spark_partition_id())
    tokens.write.options(**layout.writer_options()).parquet(
        f"{folder}/tokens", compression="snappy"
    )

    sizes = (
        _table(documents.sparkSession, folder, "tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_starts = sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start", "size"
    )
    write_table(shard_starts, f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` from a store."""
    return _with_global_offsets(
        _table(spark, folder, "tokens"), _table(spark, folder, "shards")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Like :func:`read_tokens`, but sliced to the range ``[start, stop)`` of the global token stream."""
    shards = _table(spark, folder, "shards").where(
        f"shard_start < {stop} AND shard_start + size > {start}"
    )
    first, last = shards.agg(F.min("shard"), F.max("shard")).first()
    documents = _with_global_offsets(
        _table(spark, folder, "tokens").where(F.col("shard").between(first, last)),
        shards,
    )
    overlaps = documents.selectExpr(
        "*",
        f"greatest(start, {start}) AS low",
        f"least(start + n_tokens, {stop}) AS high",
    )
    return overlaps.where("low < high").selectExpr(
        "doc_id",
        "low AS start",
        "high - low AS n_tokens",
        "slice(token_ids, int(low - start) + 1, int(high - low)) AS token_ids",
    )


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}"))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    shard_starts = broadcast_if_small(
        shards.select("shard", "shard_start"), _MAX_BROADCAST_SHARDS
    )
    return tokens.join(shard_starts, "shard").selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "token_ids"
    )


def _encode_shard(
    shared: WorkerCachedObject[Codec], ending: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Any, ...]]:
    codec, shard_offset = shared.get(), 0
    for batch in batches:
        ids = to_id_lists(
            [codec.encode(text) + ending for text in batch["text"].to_pylist()]
        )
        lengths = ids.value_lengths().cast(pa.int64()).to_numpy()
        yield batch["doc_id"], shard_offset + start_offsets(lengths), lengths, ids
        shard_offset += int(lengths.sum())
