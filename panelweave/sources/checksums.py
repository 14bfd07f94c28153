"""SHA-256 checksums of delivered and published files.

Files are hashed in parallel on the executors. SHA-256 itself is sequential, so each file is
streamed through a single task, using constant memory regardless of file size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from panelweave.runtime import local_table
from panelweave.sources.arrow_files import resolve
from panelweave.sources.delivery import FileDelivery
from panelweave.sources.storage import list_data_files, natural_order

NOT_FOUND = "file-not-found"

_BLOCK_BYTES = 4 * 1024 * 1024


def file_checksums(delivery: FileDelivery) -> DataFrame:
    """Return each expected file's checksum and size, or :data:`NOT_FOUND` and null if it is missing."""
    spark = delivery.spark
    expected_df = local_table(
        spark,
        (
            (f.wave, f.role.value, f.folder, f.name, f.separator)
            for f in delivery.expected
        ),
        "wave string, file_role string, folder string, file_name string, field_sep string",
    )
    delivered_df = local_table(
        spark,
        (
            (delivery.expected[file_id].name, path)
            for file_id, path in delivery.paths.items()
        ),
        "file_name string, path string",
    )
    return expected_df.join(_hash_files(delivered_df), "file_name", "left").selectExpr(
        *expected_df.columns, f"coalesce(sha256, '{NOT_FOUND}') AS sha256", "n_bytes"
    )


def folder_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``sha256`` and ``n_bytes`` for each data file in a table directory."""
    files_df = list_data_files(spark, folder)
    return _hash_files(
        files_df.selectExpr("substring_index(path, '/', -1) AS file_name", "path")
    )


def output_checksum(checksums_df: DataFrame) -> DataFrame:
    """Aggregate file checksums into one row with the SHA-256 of the sorted, concatenated digests."""
    return checksums_df.selectExpr(
        "sha2(array_join(sort_array(collect_list(sha256)), ''), 256) AS output_sha256",
        "count(*) AS n_files",
        "coalesce(sum(n_bytes), 0) AS n_bytes",
    )


def compare_checksums(recorded_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Classify each file's ``state`` as ``intact``, ``altered``, ``missing`` or ``unexpected``."""
    return (
        recorded_df.selectExpr("file_name", "sha256 AS recorded_sha256")
        .join(actual_df, "file_name", "full")
        .selectExpr(
            "*",
            """CASE WHEN sha256 IS NULL THEN 'missing'
                    WHEN recorded_sha256 IS NULL THEN 'unexpected'
                    WHEN sha256 != recorded_sha256 THEN 'altered' ELSE 'intact' END AS state""",
        )
    )


def _hash_files(files_df: DataFrame) -> DataFrame:
    return files_df.mapInArrow(
        _hash_batches, "file_name string, sha256 string, n_bytes long"
    )


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            hasher, n_bytes = hashlib.sha256(), 0
            file_system, path = resolve(file["path"])
            for part_path in _list_part_files(file_system, path):
                with file_system.open_input_stream(
                    part_path, compression=None
                ) as stream:
                    while block := stream.read(_BLOCK_BYTES):
                        hasher.update(block)
                        n_bytes += len(block)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file_name": file["file_name"],
                        "sha256": hasher.hexdigest(),
                        "n_bytes": n_bytes,
                    }
                ]
            )


def _list_part_files(file_system: fs.FileSystem, path: str) -> list[str]:
    if file_system.get_file_info(path).is_file:
        return [path]
    names = (
        entry.base_name for entry in file_system.get_file_info(fs.FileSelector(path))
    )
    return [
        f"{path}/{name}"
        for name in sorted(names, key=natural_order)
        if name[0] not in "._"
    ]
