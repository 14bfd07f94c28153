"""Atomic table updates using a commit log on plain directories.

A writer writes data to a new directory, then adds a numbered commit file listing the active
directories. Readers use the latest commit, so they never see partial output, and a failed write
leaves the table unchanged. Nothing is overwritten or deleted. Assumes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelweave.sources.storage import Storage, read_tables, write_table


@dataclass(frozen=True)
class Commit:
    """A table's state at version ``number``. Version 0 means the table has not been written yet."""

    number: int = 0
    state: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """Commit log for the table at ``root``. Data paths are relative, so the table can be relocated."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)

    def new_folder(self) -> str:
        """Generate a unique relative path for a data directory. Paths sort by creation time."""
        return f"data/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"

    def path(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.root}/{folder}"

    def paths(self, folders: Iterable[str]) -> list[str]:
        """Return the full paths of the given data directories."""
        return [self.path(folder) for folder in folders]

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so no directory listing is needed."""

        def is_uncommitted(version: int) -> bool:
            return not self._storage.exists(self._record(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        if not version:
            return Commit()
        return Commit(
            version, json.loads(self._storage.read_bytes(self._record(version)))
        )

    def commit(self, base_commit: Commit, **changes: Any) -> Commit:
        """Commit changes on top of ``base_commit``. Fails if another writer has committed since."""
        new_commit = Commit(base_commit.number + 1, {**base_commit.state, **changes})
        self._storage.create_text(
            self._record(new_commit.number), json.dumps(new_commit.state)
        )
        return new_commit

    def _record(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"


class VersionedTable:
    """A Parquet table in which each version is a full snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = CommitLog(spark, root)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        state = self._log.latest().state
        if not state:
            raise FileNotFoundError(f"no table has been written to {self._log.root}")
        schema = StructType.fromJson(state["schema"])
        return read_tables(self._spark, [self._log.path(state["folder"])], schema)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents. ``df`` may be derived from :meth:`read`."""
        base_commit = self._log.latest()
        folder = self._log.new_folder()
        write_table(df, self._log.path(folder))
        self._log.commit(base_commit, folder=folder, schema=df.schema.jsonValue())
