"""Crash-safe tables that any Parquet reader can load as a regular partitioned directory.

New files are staged in the hidden ``_writes`` directory. A commit file then lists the renames to apply: first moving
the replaced files into ``_writes``, then moving the new files into the table. If a job is interrupted, pending renames
are completed the next time the table is opened. External readers never see duplicate rows, and can miss rows only
until the renames complete::

    history/year=2024/month=1/00000002-b07d44c3-part-....parquet
    history/_writes/write=00000001-5f2c9a1e/year=2024/month=1/00000001-5f2c9a1e-part-....parquet
    history/_commits/00000002.json
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index

from haulbook.sources.storage import (
    WRITES_DIR,
    Partition,
    PartitionedTable,
    list_obsolete_paths,
)

TARGET_FILE_BYTES = 128 * 2**20

_WRITE_ID_PATTERN = re.compile(r"(?:.*/)?(\d{8}-[0-9a-f]{8})-[^/]*")
# Placeholder write ID for files added by an external writer.
_EXTERNAL_WRITE_ID = "00000000-foreign"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class PlainTable(PartitionedTable):
    """A table whose directory exposes only its current rows. Re-read it after a write, since replaced files move."""

    def files(
        self, partitions: Iterable[Partition] | None = None, since: int = 0
    ) -> list[str]:
        """List the data files in the given partitions (default: all).

        If ``since`` is set, list only files written after that version, excluding compaction output.
        """
        dirs = (
            [self._any_partition]
            if partitions is None
            else dict.fromkeys(map(self._name_of, partitions))
        )
        versions = ",".join(
            f"{version:08d}"
            for version in range(since + 1, self.commit.version + 1)
            if since
        )
        pattern = f"{{{versions}}}-????????-part-*.parquet" if since else "*.parquet"
        return [
            path
            for partition_dir in dirs
            for path in self._folder.find(f"{partition_dir}/{pattern}")
        ]

    def hidden_files(self) -> list[str]:
        """List the replaced and uncommitted data files, which are hidden from readers."""
        return self._folder.find(f"{WRITES_DIR}/*/{self._any_partition}/*.parquet")

    def partitions(self, since: int = 0) -> list[Partition]:
        if since:
            return list(dict.fromkeys(map(self.partition_of, self.files(since=since))))
        dirs = self._folder.find(self._any_partition)
        return [
            self._partition_named(path)
            for path in dirs
            if self._folder.find_last(f"{path}/*.parquet")
        ]

    def fingerprints(self) -> dict[Partition, int]:
        """Return a checksum of each partition's file paths, which changes when a file is added or removed."""
        checksums: dict[Partition, int] = defaultdict(int)
        for path in self.files():
            checksums[self.partition_of(path)] += zlib.crc32(path.encode())
        return dict(checksums)

    def partition_of(self, file_path: str) -> Partition:
        """Return the partition that a data file belongs to."""
        return self._partition_named(
            "/".join(file_path.split("/")[-1 - len(self.partition_by) : -1])
        )

    def read(
        self, partitions: Iterable[Partition] | None = None, since: int = 0
    ) -> DataFrame:
        if since:
            return self.read_files(self.files(partitions, since))
        dirs = self._folder.find(self._any_partition)
        return self.read_files(
            dirs
            if partitions is None
            else set(map(self._name_of, partitions)) & set(dirs)
        )

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given data files into a DataFrame."""
        return self._scan(self.path, sorted(files), self.schema)

    def files_with(self, df: DataFrame, keys_df: DataFrame) -> list[str]:
        """List the files containing rows of ``df`` that match ``keys_df``. ``df`` must be a scan of this table."""
        file_col = substring_index(input_file_name(), "/", -1 - len(self.partition_by))
        matched_df = df.select(*keys_df.columns, file_col.alias("file")).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return [row.file for row in matched_df.select("file").distinct().collect()]

    def append(self, df: DataFrame) -> None:
        self.replace_files([], df)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Defaults to the partitions present in ``df``."""
        write_dir, staged_files = self._stage(df, rows_per_file)
        staged_partitions = set(map(self.partition_of, staged_files))
        target_partitions = staged_partitions if partitions is None else set(partitions)
        self._refuse_strays(
            path.rpartition("/")[0]
            for path in self.files(staged_partitions - target_partitions)
        )
        self._exchange(self.files(target_partitions), write_dir, staged_files)

    def replace_files(
        self,
        files: Sequence[str],
        df: DataFrame,
        rows_per_file: int = 0,
        followed: Mapping[str, int] | None = None,
    ) -> None:
        """Replace ``files`` with ``df`` and record the source offsets in ``followed`` in the same commit."""
        self._exchange(files, *self._stage(df, rows_per_file), followed)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact each partition's small files and delete obsolete files written by this application.

        Compaction is crash-safe and leaves the data unchanged. Returns the paths that `list_obsolete_paths` still
        reports. This application does not own them, so they are left for a retention job.
        """
        while compaction_plan := self._merges(target_file_bytes):
            with _unsorted_writes(self.spark):
                write_dir, staged_files = self._stage(self._merged(compaction_plan))
            self._exchange(
                [f for files, _ in compaction_plan for f in files],
                write_dir,
                staged_files,
                mark="merged-",
            )
        if self._folder.find(f"{WRITES_DIR}/write={self.commit.version + 1:08d}-*"):
            # Publish an empty commit at this version so that a seemingly abandoned write can never commit.
            self._publish(self.commit.next())
        for path in list_obsolete_paths(self.spark, self.path):
            self._folder.remove_if_own(path.removeprefix(f"{self.path}/"))
        return list_obsolete_paths(self.spark, self.path)

    def _merges(self, target_file_bytes: int) -> list[tuple[list[str], int]]:
        """Plan compaction: return the small files and output file count for each partition that would benefit."""
        small_files = defaultdict(dict)
        for path, size in self._folder.sizes(
            f"{self._any_partition}/*.parquet"
        ).items():
            if size < target_file_bytes / 2:
                small_files[self.partition_of(path)][path] = size
        plan = (
            (list(sizes), max(ceil(sum(sizes.values()) / target_file_bytes), 1))
            for sizes in small_files.values()
        )
        return [
            (files, num_outputs)
            for files, num_outputs in plan
            if num_outputs < len(files)
        ]

    def _merged(self, compaction_plan: Sequence[tuple[list[str], int]]) -> DataFrame:
        """Read the files selected by `_merges`, repartitioned to one task per output file.

        The shuffle comes after the union because Spark runs a union of single-partition inputs as a single task.
        """
        dfs, offset = [], 0
        for files, count in compaction_plan:
            dfs.append(
                self.read_files(files).selectExpr(
                    "*", f"int({offset} + pmod(xxhash64(*), {count})) AS _task"
                )
            )
            offset += count
        return reduce(DataFrame.union, dfs).repartitionById(offset, "_task")

    def _stage(self, df: DataFrame, rows_per_file: int = 0) -> tuple[str, list[str]]:
        write_dir = self._write(df, rows_per_file)
        return write_dir, self._folder.find(
            f"{WRITES_DIR}/{write_dir}/{self._any_partition}/*.parquet"
        )

    def _exchange(
        self,
        replaced_files: Sequence[str],
        write_dir: str,
        staged_files: Sequence[str],
        followed: Mapping[str, int] | None = None,
        mark: str = "",
    ) -> None:
        moves = [
            (path, f"{WRITES_DIR}/write={_parse_write_id(path)}/{path}")
            for path in replaced_files
        ]
        for path in staged_files:
            partition_dir, _, file_name = path.removeprefix(
                f"{WRITES_DIR}/{write_dir}/"
            ).rpartition("/")
            moves.append(
                (
                    path,
                    f"{partition_dir}/{write_dir.removeprefix('write=')}-{mark}{file_name}",
                )
            )
        if moves or followed:
            self._publish(
                self.commit.next(
                    moves=moves, followed={**self.commit.followed, **(followed or {})}
                )
            )
            self._folder.finish_moves(moves)
        self._folder.remove_if_own(f"{WRITES_DIR}/{write_dir}")


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip Spark's pre-write sort for tasks that each write a single table partition."""
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Spark falls back to sort-based writing once this many files are open.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, "2")
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_value)


def _parse_write_id(file_path: str) -> str:
    match = _WRITE_ID_PATTERN.fullmatch(file_path)
    return match[1] if match else _EXTERNAL_WRITE_ID
