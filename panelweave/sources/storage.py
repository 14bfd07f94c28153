"""File and table I/O helpers for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelweave.settings import recommended_settings


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_tables(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame with the given schema."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the qualified ``path`` of each data file in a table, in partitions balanced by file size."""
    return spark.read.format("binaryFile").load(literal_path(folder)).select("path")


def write_table(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as Snappy Parquet. Fails if the path already exists."""
    with recommended_settings(frame.sparkSession):
        frame.write.parquet(path, partitionBy=partition_by, compression="snappy")


def store_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back."""
    write_table(frame, path)
    return read_tables(frame.sparkSession, [path], frame.schema)


class Storage:
    """Wrapper for the Hadoop file system of ``path``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so it resolves identically on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the names of a directory's non-hidden entries in natural sort order."""
        hadoop_path = self._path(folder)
        if not self._files.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(hadoop_path)
        )
        return sorted(
            (name for name in entry_names if name[0] not in "._"), key=natural_order
        )

    def first_line(self, path: str) -> str:
        """Return the first line of a UTF-8 file, or an empty string if the file is empty."""
        java_io = self._jvm.java.io
        with closing(self._files.open(self._path(path))) as stream:
            reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or ""

    def read_bytes(self, path: str) -> bytes:
        """Read the entire contents of a small file."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.move(self._draft(path, text), path)

    def update_text(self, path: str, text: str) -> None:
        """Atomically overwrite a small UTF-8 file, so readers never see a partial write."""
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        rename_options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(
            self._path(self._draft(path, text)), self._path(path), rename_options
        )

    def _draft(self, path: str, text: str) -> str:
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        return temp_path

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a unique staging directory under ``parent_dir`` and delete only that directory on exit."""
        staging_dir = f"{parent_dir.rstrip('/')}/staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)


def natural_order(name: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split("([0-9]+)", name))
    ]
