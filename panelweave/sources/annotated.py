"""Parquet files with column and dataset metadata that any reader can access.

Spark's writer stores column metadata under a Spark-specific footer key and cannot add custom
keys. Each task therefore writes its partition with Arrow, in a form both Arrow and Spark can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelweave.functions.sql import parse_exprs
from panelweave.operators.codebook import METADATA_KEY
from panelweave.runtime import local_table
from panelweave.settings import recommended_settings
from panelweave.sources.arrow_files import resolve
from panelweave.sources.storage import Storage, list_data_files, literal_path

_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_COLUMN_METADATA_SCHEMA = (
    "label string, topic string, source_code string, value_labels map<string, string>"
)

# Each core's Python worker buffers one uncompressed row group outside Spark-managed memory.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_annotated(
    df: DataFrame, folder: str, dataset_metadata: Mapping[str, str]
) -> int:
    """Write Snappy Parquet with column and dataset metadata to a new directory; return the row count.

    Each task writes a hidden temporary file and then renames it by partition ID, so retried or
    speculative tasks produce neither partial nor duplicate part files.
    """
    storage = Storage(df.sparkSession, folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    output_path = storage.qualified(folder)
    schema = _to_arrow_schema(df.schema, dataset_metadata)
    # Use positional column names, because mapInArrow treats a dot in a name as nested field access.
    positional_df = df.toDF(*(f"column_{position}" for position in range(len(schema))))
    row_counts_df = positional_df.mapInArrow(
        partial(_write_partition, output_path, schema), "n_rows long"
    )
    with recommended_settings(df.sparkSession):
        n_rows = row_counts_df.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
    if n_rows == 0:
        _write_file(output_path, 0, schema, iter([schema.empty_table()]))
    return n_rows


def read_dataset_metadata(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read a table's dataset metadata from the footer of its first file."""
    storage = Storage(spark, folder)
    file_system, path = resolve(
        f"{storage.qualified(folder)}/{storage.names(folder)[0]}"
    )
    raw_metadata = pq.read_schema(path, filesystem=file_system).metadata or {}
    metadata = {key.decode(): value.decode() for key, value in raw_metadata.items()}
    return {key: value for key, value in metadata.items() if key != _SPARK_SCHEMA_KEY}


def describe_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build a data dictionary for a stored flat table: column types, descriptions, row and null counts.

    These come from the Parquet footers, so no data is scanned unless null statistics are missing.
    """
    columns_df = local_table(
        spark,
        (
            (
                position,
                field.name,
                field.dataType.simpleString(),
                field.metadata.get(METADATA_KEY),
            )
            for position, field in enumerate(
                spark.read.parquet(literal_path(folder)).schema
            )
        ),
        "position long, column_name string, data_type string, description string",
    ).selectExpr("*", f"from_json(description, '{_COLUMN_METADATA_SCHEMA}') AS entry")
    counts_df = (
        list_data_files(spark, folder)
        .mapInArrow(_count_nulls, "position long, n_rows long, n_null long")
        .groupBy("position")
        .agg(*parse_exprs("sum(n_rows) AS n_rows", "sum(n_null) AS n_null"))
    )
    return counts_df.join(columns_df, "position").selectExpr(
        "column_name",
        "data_type",
        "entry.label AS variable_label",
        "entry.topic",
        "entry.source_code",
        "coalesce(array_size(map_keys(entry.value_labels)), 0) AS n_value_labels",
        "n_rows",
        "n_null",
    )


def _count_nulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_system, path in map(resolve, batch["path"].to_pylist()):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                counts = [
                    {
                        "position": index,
                        "n_rows": file.metadata.num_rows,
                        "n_null": _count_column_nulls(file, index),
                    }
                    for index in range(file.metadata.num_columns)
                ]
            yield pa.RecordBatch.from_pylist(counts)


def _count_column_nulls(file: pq.ParquetFile, column_index: int) -> int:
    """Count a column's nulls from row group statistics, reading values only where those are missing."""
    n_null = 0
    for group_index in range(file.num_row_groups):
        statistics = (
            file.metadata.row_group(group_index).column(column_index).statistics
        )
        if statistics is not None and statistics.has_null_count:
            n_null += statistics.null_count
        else:
            n_null += (
                file.read_row_group(
                    group_index, [file.schema_arrow.names[column_index]]
                )
                .column(0)
                .null_count
            )
    return n_null


def _to_arrow_schema(
    schema: StructType, dataset_metadata: Mapping[str, str]
) -> pa.Schema:
    fields = [
        pa.field(
            field.name,
            to_arrow_type(field.dataType),
            metadata={
                key: value
                for key, value in field.metadata.items()
                if key == METADATA_KEY
            },
        )
        for field in schema
    ]
    return pa.schema(fields, {**dataset_metadata, _SPARK_SCHEMA_KEY: schema.json()})


def _write_partition(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_rows = _write_file(
        folder, TaskContext.get().partitionId(), schema, _iter_row_groups(batches)
    )
    yield pa.RecordBatch.from_pylist([{"n_rows": n_rows}])


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(
    folder: str, number: int, schema: pa.Schema, row_groups: Iterator[pa.Table]
) -> int:
    row_group = next(row_groups, None)
    if row_group is None:
        return 0
    file_system, path = resolve(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    n_rows = 0
    with pq.ParquetWriter(
        temp_path, schema, filesystem=file_system, compression="snappy"
    ) as writer:
        while row_group is not None:
            writer.write_table(row_group.rename_columns(schema.names).cast(schema))
            n_rows += row_group.num_rows
            # Release this row group's memory before buffering the next one.
            del row_group
            row_group = next(row_groups, None)
    file_system.move(temp_path, f"{path}/part-{number:06d}.snappy.parquet")
    return n_rows
