"""Runtime utilities: the shared working directory, checkpoints, size checks and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import panelweave
from panelweave.settings import recommended_settings
from panelweave.sources.storage import Storage

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(panelweave)

Key = TypeVar("Key")
Result = TypeVar("Result")

# Maximum number of rows to broadcast or collect. Catalogs, codebooks and per-year
# summaries stay far below this limit.
SMALL_TABLE_ROWS = 200_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder where none is named.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/panelweave/{prefix}-{uuid.uuid4().hex}"
    )


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a shared temporary directory for intermediate tables and delete it on exit."""
    shared_dir = get_shared_folder(spark)
    return Storage(spark, shared_dir).staging_folder(shared_dir)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    with recommended_settings(frame.sparkSession):
        # Re-alias the columns to avoid ambiguous references when joining back to the source.
        return frame.toDF(*frame.columns).checkpoint()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames that are reused by multiple writes, and unpersist them on exit."""
    try:
        with recommended_settings(frames[0].sparkSession):
            for frame in frames:
                frame.persist()
            yield
    finally:
        for frame in frames:
            frame.unpersist()


def broadcast_if_small(frame: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it has at most ``max_rows`` rows."""
    checkpointed_df = checkpointed(frame)
    return (
        checkpointed_df.hint("broadcast")
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def collect_small(
    frame: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a config or summary table to the driver, raising if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""
    with recommended_settings(spark), ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}


@contextmanager
def meanwhile(
    spark: SparkSession, step: Callable[[], Result]
) -> Iterator[Callable[[], Result]]:
    """Run a Spark job in a background thread and yield a callable that blocks for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(step)).result
