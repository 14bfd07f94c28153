"""A Parquet streaming sink with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelweave.sources.commits import CommitLog
from panelweave.sources.storage import read_tables, write_table

MAX_SEGMENTS = 4


class BatchTable:
    """A table to which each micro-batch appends one segment, committed with its batch ID.

    Replaying a committed batch after a failure leaves the table unchanged. Without ``reducer``, the
    table is the union of its segments. With it, rows with the same key are merged, for example by
    summing them or keeping the latest; the reducer must be idempotent. Segments are merged on read,
    so the cost of a write depends on the batch size rather than the table size.

    Segments are compacted in tiers. When a tier would exceed ``max_segments``, its segments are merged
    into one segment in the next tier. Both the segment count and write amplification therefore grow
    logarithmically with the number of batches. Files are sorted by ``sort_by`` so that filters on
    those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reducer: Callable[[DataFrame], DataFrame] | None = None,
        max_segments: int = MAX_SEGMENTS,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._log = CommitLog(spark, root)
        self._fold = reducer
        self._max_segments = max_segments
        self._sort_by = sort_by

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows unless the batch has already been committed."""
        commit = self._log.latest()
        if batch_id <= commit.state.get("batch_id", -1):
            # Spark commits streaming state only if the batch is fully evaluated.
            df.write.format("noop").mode("append").save()
            return
        retained_segments = list(commit.state.get("segments", []))
        tiers = list(commit.state.get("tiers", [0] * len(retained_segments)))
        tier = 0
        segments_to_compact = []
        tail = slice(-self._max_segments, None)
        while tiers[tail] == [tier] * self._max_segments:
            segments_to_compact += retained_segments[tail]
            del retained_segments[tail], tiers[tail]
            tier += 1
        if segments_to_compact:
            df = df.unionByName(self._segments(commit.state, segments_to_compact))
        new_segment = self._log.new_folder()
        reduced_df = self._folded(df)
        if self._sort_by:
            reduced_df = reduced_df.sortWithinPartitions(*self._sort_by)
        write_table(reduced_df, self._log.path(new_segment))
        state = {
            "segments": [*retained_segments, new_segment],
            "tiers": [*tiers, tier],
            "schema": reduced_df.schema.jsonValue(),
        }
        self._log.commit(commit, batch_id=batch_id, **state)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._folded(self.unfolded())

    def unfolded(self) -> DataFrame:
        """Read all stored rows without applying the reducer, so callers can filter them first."""
        state = self._log.latest().state
        if not state:
            raise FileNotFoundError(f"no batch has been written to {self._log.root}")
        return self._segments(state, state["segments"])

    def _segments(self, state: dict, segment_names: Sequence[str]) -> DataFrame:
        return read_tables(
            self._spark,
            self._log.paths(segment_names),
            StructType.fromJson(state["schema"]),
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._fold(df) if self._fold else df
