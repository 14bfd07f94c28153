"""Shared DataFrame helpers for Arrow batch processing, row keys and staging."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelweave.runtime import checkpointed, temporary_folder
from panelweave.settings import defaulting
from panelweave.sources.storage import store_table

Built = TypeVar("Built")

# Processing a batch of text takes roughly 30 times the batch size in memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Once a result is materialized, its shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a non-null key from ``doc_id`` and the text hash, to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", F.col("doc_id"), F.xxhash64(text_or_empty()))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[..., Iterable[Any]],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow batches of the input columns.

    The existing columns stay in the JVM, so Spark can still prune unused ones.
    """
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(*columns), arrow_schema).to_struct_array()

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    batch_udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    return with_struct_fields(df, batch_udf(*input_cols), spark_schema.names)


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches. It must yield columns matching ``schema``."""
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema) for columns in partition_fn(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and clean up its upstream shuffle files."""
    with defaulting(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpointed(df)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that stages a DataFrame by name in the shared folder. Staged data is removed on exit."""
    with temporary_folder(spark) as folder:

        def stage(df: DataFrame, name: str) -> DataFrame:
            with defaulting(spark, _SHUFFLE_CLEANUP_CONF):
                return store_table(df, f"{folder}/{name}")

        yield stage


class WorkerCachedObject(Generic[Built]):
    """An object built lazily, once per Python worker, from broadcast data of bounded size."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Built], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return this worker's instance, which is cached across tasks."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def _limit_batch_bytes(spark: SparkSession) -> None:
    # Evaluation is lazy, so the limit must stay set. It does not affect results or override an explicit setting.
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Iterable[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(arrays, schema=schema)
