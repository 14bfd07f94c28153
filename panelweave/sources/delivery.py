"""Readers for a delivery of delimited files (four per wave), stored as files or as tables of lines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelweave.functions.delimited import parse_header_names
from panelweave.functions.sql import literal
from panelweave.operators.columns import union_by_name
from panelweave.operators.lines import (
    FileLayout,
    get_accepted_rows,
    parse_lines,
    extract_raw_columns,
)
from panelweave.operators.sizes import extract_roster_keys
from panelweave.runtime import collect_small, local_table, temporary_folder
from panelweave.sources.storage import Storage, literal_path
from panelweave.spec import PanelSpec, Role

# A multipart file is a directory containing a header file with this name, followed by part files.
HEADER_PART = "header"

# Maximum lines per part file, since each part is read into memory whole.
LINES_PER_PART = 100_000

_HEADERS_SCHEMA = (
    "file_id long, wave string, file_role string, field_sep string, header_line string"
)


@dataclass(frozen=True)
class ExpectedFile:
    """A file expected according to the wave catalog, whether or not it was delivered."""

    wave: str
    role: Role
    folder: str
    prefix: str
    separator: str

    @property
    def name(self) -> str:
        """The file name, using the catalog's letter case."""
        return f"{self.prefix}{self.wave}_{self.role.value}.csv"

    def path(self, root: str) -> str:
        """Return the file's path under ``root``, rejecting path traversal in catalog entries."""
        segments = [
            segment for segment in f"{self.folder}/{self.name}".split("/") if segment
        ]
        if ".." in segments:
            raise ValueError(
                f"the folder of wave {self.wave} leaves the delivery: {self.folder}"
            )
        return "/".join([root.rstrip("/"), *segments])


def list_expected_files(catalog: DataFrame) -> list[ExpectedFile]:
    """List the four expected files for each wave in the catalog, sorted by wave label."""
    waves = collect_small(
        catalog.select("wave", "folder", "file_prefix", "field_sep"), "the catalog"
    )
    return [
        ExpectedFile(wave, role, *file_attrs)
        for wave, *file_attrs in sorted(waves)
        for role in Role
    ]


class Delivery(ABC):
    """Base class exposing the expected files, and the layouts and lines of those delivered."""

    def __init__(self, spark: SparkSession, expected_files: list[ExpectedFile]):
        self.spark = spark
        self.expected = expected_files

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return ``file_id``, ``wave``, ``file_role``, ``field_sep`` and ``header_line`` per file."""

    @abstractmethod
    def lines(self, role: Role) -> DataFrame:
        """Return a role's non-header lines as ``file_id``, ``line_text`` and, if available, ``line_id``."""

    @property
    def waves(self) -> list[str]:
        """The catalog's wave labels in ascending order."""
        return sorted({file.wave for file in self.expected})

    @cached_property
    def layouts(self) -> dict[Role, list[FileLayout]]:
        """The layouts of the delivered files, grouped by role and sorted by wave."""
        header_names_expr = parse_header_names("header_line", "field_sep")
        headers_df = self.headers().selectExpr(
            "wave", "file_id", "file_role", "field_sep", header_names_expr
        )
        layouts_by_role: dict[Role, list[FileLayout]] = {role: [] for role in Role}
        for wave, file_id, code, separator, header in sorted(
            collect_small(headers_df, "the file list")
        ):
            layouts_by_role[Role(code)].append(
                FileLayout(file_id, wave, Role(code), separator, tuple(header))
            )
        return layouts_by_role

    def spelled_as(self, spec: PanelSpec) -> Self:
        """Return a copy with header names normalized to the spec's codes, ignoring ASCII case."""
        normalized = copy(self)
        normalized.layouts = {
            role: [f.spelled_as(spec) for f in files]
            for role, files in self.layouts.items()
        }
        return normalized

    def absent_files(self) -> list[ExpectedFile]:
        """Return the expected files that are missing from the delivery."""
        delivered_keys = {
            (file.wave, file.role) for files in self.layouts.values() for file in files
        }
        return [
            file
            for file in self.expected
            if (file.wave, file.role) not in delivered_keys
        ]

    def parse(
        self, role: Role, spec: PanelSpec, required: Sequence[str] = ()
    ) -> DataFrame:
        """Parse all of a role's lines into typed rows, marking invalid lines as rejected."""
        return parse_lines(self.lines(role), self.layouts[role], role, spec, required)


class FileDelivery(Delivery):
    """A delivery stored as files at their catalog paths under ``root``.

    Each path is either a plain file, as sent by the agency, or a directory written by
    :meth:`TableDelivery.lay_out`, whose entries concatenated in name order reproduce the file.
    Both forms are read in parallel.
    """

    def __init__(
        self, spark: SparkSession, root: str, expected_files: list[ExpectedFile]
    ):
        super().__init__(spark, expected_files)
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)

    @cached_property
    def paths(self) -> dict[int, str]:
        """The path of each delivered file, keyed by its index in ``expected``."""
        expected_paths = dict(enumerate(file.path(self.root) for file in self.expected))
        return {
            file_id: path
            for file_id, path in expected_paths.items()
            if self._storage.exists(path)
        }

    @cached_property
    def _plain(self) -> set[int]:
        return {
            file_id
            for file_id, path in self.paths.items()
            if self._storage.is_file(path)
        }

    def headers(self) -> DataFrame:
        def read_header_row(file_id: int) -> tuple:
            file = self.expected[file_id]
            path = self.paths[file_id]
            header = self._storage.first_line(
                path if file_id in self._plain else f"{path}/{HEADER_PART}"
            )
            return file_id, file.wave, file.role.value, file.separator, header

        return local_table(
            self.spark, map(read_header_row, self.paths), _HEADERS_SCHEMA
        )

    def lines(self, role: Role) -> DataFrame:
        file_ids = {
            file_id for file_id in self.paths if self.expected[file_id].role is role
        }
        for file_id in file_ids:
            if self.expected[file_id].name[0] in "._":
                raise OSError(
                    f"Spark skips names that start with . or _, as in {self.paths[file_id]}"
                )
        plain_file_dfs = map(self._lines_of_plain_file, sorted(file_ids & self._plain))
        return union_by_name(
            [self._lines_of_folders(sorted(file_ids - self._plain)), *plain_file_dfs]
        )

    def _lines_of_plain_file(self, file_id: int) -> DataFrame:
        """Read a plain file, skipping the header: the first row of the split at byte offset 0."""
        row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
        return (
            self.spark.read.text(literal_path(self.paths[file_id]))
            .selectExpr(
                "value",
                f"_metadata.file_block_start = 0 AND {row_index_expr} = 0 AS is_header",
            )
            .where("NOT is_header")
            .selectExpr(f"{file_id}L AS file_id", "value AS line_text")
        )

    def _lines_of_folders(self, file_ids: list[int]) -> DataFrame:
        """Read part files with ``wholetext``, as the line reader would strip a leading U+FEFF as a BOM."""
        paths = [literal_path(self.paths[file_id]) for file_id in file_ids]
        id_map_args = ", ".join(
            f"{literal(self.paths[file_id].rpartition('/')[2])}, {file_id}"
            for file_id in file_ids
        )
        dir_name_expr = (
            "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
        )
        return (
            self.spark.read.text(paths, wholetext=True, pathGlobFilter="part-*")
            .selectExpr(
                f"CAST(map({id_map_args}) AS map<string, long>)[{dir_name_expr}] AS file_id",
                "value",
            )
            .selectExpr("file_id", r"explode(split(value, '\n')) AS line_text")
        )


class TableDelivery(Delivery):
    """A delivery stored as a table of file headers and a table of numbered lines."""

    def __init__(self, catalog: DataFrame, files_df: DataFrame, lines_df: DataFrame):
        super().__init__(catalog.sparkSession, list_expected_files(catalog))
        self._files = collect_small(files_df, "the file list")
        self._by_wave_and_role = {
            (file.wave, file.role.value): file for file in self.expected
        }
        self._lines = lines_df.select("file_id", "line_id", "line_text")

    def headers(self) -> DataFrame:
        separators = {file.wave: file.separator for file in self.expected}
        rows = (
            (
                file.file_id,
                file.wave,
                file.file_role,
                separators[file.wave],
                file.header_line,
            )
            for file in self._files
        )
        return local_table(self.spark, rows, _HEADERS_SCHEMA)

    def lines(self, role: Role) -> DataFrame:
        return filter_lines_by_file_ids(
            self._lines, [layout.file_id for layout in self.layouts[role]]
        )

    def lay_out(self, root: str, roles: Iterable[Role] = Role) -> FileDelivery:
        """Reconstruct the files, byte for byte, at their catalog paths in a new directory.

        Every file, regardless of size, is written as a directory of a header and part files. Lines
        are range-partitioned and sorted, which balances the write across tasks.
        """
        role_codes = {role.value for role in roles}
        files_by_id = {
            file.file_id: file for file in self._files if file.file_role in role_codes
        }
        storage = Storage(self.spark, root)
        with storage.staging_folder(root) as staging_dir:
            (
                filter_lines_by_file_ids(self._lines, list(files_by_id))
                .repartitionByRange("file_id", "line_id")
                .sortWithinPartitions("file_id", "line_id")
                .drop("line_id")
                .write.partitionBy("file_id")
                .option("maxRecordsPerFile", LINES_PER_PART)
                .text(f"{staging_dir}/lines", compression="none")
            )
            for file_id, file in files_by_id.items():
                partition_dir = f"{staging_dir}/lines/file_id={file_id}"
                has_content = file.header_line or storage.exists(partition_dir)
                storage.create_text(
                    f"{partition_dir}/{HEADER_PART}",
                    f"{file.header_line}\n" if has_content else "",
                )
                storage.move(
                    partition_dir,
                    self._by_wave_and_role[file.wave, file.file_role].path(root),
                )
        return FileDelivery(
            self.spark, root, [f for f in self.expected if f.role.value in role_codes]
        )

    @contextmanager
    def as_files(self, roles: Iterable[Role] = Role) -> Iterator[FileDelivery]:
        """Write the files to a shared temporary directory that is deleted on exit."""
        with temporary_folder(self.spark) as temp_dir:
            yield self.lay_out(temp_dir, roles)


def filter_lines_by_file_ids(lines_df: DataFrame, file_ids: list[int]) -> DataFrame:
    """Filter lines by file ID, using a predicate that can be pushed down to the scan."""
    return lines_df.where(F.col("file_id").isin(file_ids))


def load_waves(delivery: Delivery, spec: PanelSpec) -> dict[Role, DataFrame]:
    """Return each role's accepted, typed rows across all waves. Nothing is written."""
    return {role: get_accepted_rows(delivery.parse(role, spec)) for role in Role}


def scan_roster_keys(delivery: Delivery, spec: PanelSpec) -> DataFrame:
    """Re-read the person and year keys of every roster line to reconcile against the loaded data."""
    role = Role.PERSON_ROSTER
    raw_df = extract_raw_columns(
        delivery.lines(role), delivery.layouts[role], [spec.person, spec.years[role]]
    )
    return extract_roster_keys(raw_df, spec)
