"""Backfill a streaming job's tables from historical data before switching to a live source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from panelweave.runtime import run_concurrently
from panelweave.sources.storage import Storage, literal_path
from panelweave.streaming.job import StreamJob

DEFAULT_NUM_CHUNKS = 3

_ROWS_PER_STATE_PARTITION = 2_000_000


def backfill(
    job: StreamJob,
    source_dfs: Sequence[DataFrame],
    arrival_column: str,
    num_chunks: int = DEFAULT_NUM_CHUNKS,
) -> None:
    """Replay full tables as streams, one per job input, in ``arrival_column`` order.

    Rows are written to a temporary staging directory in chunks of roughly equal size. The query
    stops after the first chunk and resumes from its checkpoint for the rest, so a job that cannot
    be restarted fails fast rather than after processing the full history.
    """
    with Storage(job.spark, job.folder).staging_folder(job.folder) as folder:
        staging_folders = [
            _StagingFolder(df, f"{folder}/{i}", arrival_column, num_chunks)
            for i, df in enumerate(source_dfs)
        ]
        _stream_chunks(job, staging_folders, num_chunks)


def _stream_chunks(
    job: StreamJob, staging_folders: Sequence[_StagingFolder], num_chunks: int
) -> None:
    spark = job.spark
    n_rows = sum(staging.n_rows for staging in staging_folders)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_STATE_PARTITION
    )
    for chunk_ids in filter(None, (range(1), range(1, num_chunks))):
        write_tasks = {
            (staging, chunk_id): partial(staging.deliver, chunk_id)
            for staging in staging_folders
            for chunk_id in chunk_ids
        }
        file_counts = run_concurrently(spark, write_tasks)
        streams = [
            staging.stream(files_per_batch=file_counts[staging, chunk_ids[0]])
            for staging in staging_folders
        ]
        job.start(*streams, state_partitions=num_partitions).awaitTermination()


class _StagingFolder:
    """A staging directory that receives a table in chunks and serves as a streaming file source."""

    def __init__(
        self, df: DataFrame, folder: str, arrival_column: str, num_chunks: int
    ):
        self._table = df
        self._folder = folder
        percentiles = ", ".join(f"{i / num_chunks}D" for i in range(1, num_chunks + 1))
        upper_bounds_expr = (
            f"percentile_approx({arrival_column}, array({percentiles}), 100)"
        )
        self.n_rows, upper_bounds = df.selectExpr("count(*)", upper_bounds_expr).first()
        cutoffs = (upper_bounds or [0] * num_chunks)[:-1]
        cumulative_filters = [
            "false",
            *(f"coalesce({arrival_column} <= {cutoff}, false)" for cutoff in cutoffs),
            "true",
        ]
        self._filters = [
            f"{current} AND NOT {previous}"
            for previous, current in pairwise(cumulative_filters)
        ]

    def deliver(self, chunk_id: int) -> int:
        """Write one chunk and return the number of files written."""
        path = f"{self._folder}/instalment-{chunk_id}"
        self._table.where(self._filters[chunk_id]).write.parquet(path)
        return len(Storage(self._table.sparkSession, path).names(path))

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the staged files as a stream with the source table's schema."""
        reader = self._table.sparkSession.readStream.schema(self._table.schema)
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
        return reader.options(**options).parquet(literal_path(self._folder))
