"""Base class and shared helpers for streaming jobs.

Rows can arrive months late and must not be dropped, so no job uses a watermark. State is retained
indefinitely in RocksDB, which stores it on disk rather than on the heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelweave.functions.sql import parse_exprs
from panelweave.settings import overriding, get_defaults_if_unset
from panelweave.spec import PanelSpec

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query and its output tables, all stored under one directory.

    The checkpoint is stored there too, so a job restarted on the same directory resumes where it
    left off.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: PanelSpec):
        self.spark = spark
        self.folder = folder
        self.spec = spec

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw input streams into a stream of changes to apply."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its output tables, as of the last committed batch."""

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger, process all available data and stop.

        ``state_partitions`` takes effect only on the first start and defaults to the session's number
        of shuffle partitions.
        """
        settings = get_defaults_if_unset(self.spark, _STATE_STORE_DEFAULTS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with overriding(self.spark, settings):
            return writer.start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. The aggregation emits every row that a batch updates. A row is new if it
    has been seen at only one batch timestamp, which stays the same when a batch is replayed.
    """
    return (
        stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*stream_df.columns)
        .agg(*parse_exprs("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
