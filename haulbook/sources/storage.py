"""Crash-safe partitioned Parquet tables.

An in-place partition overwrite deletes the old files before the new ones exist, so a failure in between loses a month
of data. Instead, each write is a regular ``partitionBy`` write to its own directory, which Parquet readers ignore, and
becomes visible only once a small commit file references it::

    trips/_writes/write=00000001-5f2c9a1e/day=2023-12-31/part-....parquet
    trips/_writes/write=00000002-b07d44c3/day=2024-01-01/part-....parquet
    trips/_commits/00000002.json

`SnapshotTable` leaves its files in those directories and is intended for internal job state. Use
`haulbook.sources.plain` for tables with external readers. `list_obsolete_paths` lists what a retention job can delete.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulbook.schemas import STRING, require_columns, struct
from haulbook.sources.files import Folder

WRITES_DIR = "_writes"

# Partition column values as strings. The underlying values are numbers or dates and are never null.
Partition = tuple[str, ...]


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after it was opened. Nothing was committed; reopen the table and retry."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: each partition's write directories (``writes``) or file renames (``moves``).

    ``followed`` maps each source of the table to the offset processed as of this version.
    """

    version: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    moves: Sequence[tuple[str, str]] = ()
    followed: dict[str, int] = field(default_factory=dict)

    def next(self, **changes: object) -> Commit:
        """Return the commit for the next version, with ``changes`` applied."""
        return replace(self, **{"version": self.version + 1, "moves": (), **changes})


class PartitionedTable(ABC):
    """A table at ``path`` with optimistic concurrency control: if two jobs write at once, the later commit fails."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._any_partition = "/".join(f"{name}=*" for name in partition_by)
        self._opened: tuple[Folder, Commit] | None = None

    @property
    def commit(self) -> Commit:
        """The latest commit at the time the table was opened, or the last one made through this instance since."""
        return self._open()[1]

    @abstractmethod
    def partitions(self, since: int = 0) -> list[Partition]:
        """List the partitions containing rows written after version ``since``."""

    @abstractmethod
    def read(
        self, partitions: Iterable[Partition] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the rows written after version ``since`` from the given partitions (default: all)."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Appending an empty DataFrame is a no-op."""

    def reflects(self, source: str) -> int:
        """Return the last committed offset for ``source``, or 0 if there is none."""
        return self.commit.followed.get(source, 0)

    def count_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` per table partition."""
        counts_df = df.groupBy(*self.partition_by).count()
        cast_exprs = [f"CAST(`{name}` AS STRING)" for name in self.partition_by]
        return {
            tuple(row[1:]): row[0]
            for row in counts_df.selectExpr("count", *cast_exprs).collect()
        }

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns to avoid small files. Large partitions are split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def reopen(self) -> None:
        """Invalidate the cached commit so that the next access picks up commits from other jobs."""
        self._opened = None

    @property
    def _folder(self) -> Folder:
        return self._open()[0]

    def _open(self) -> tuple[Folder, Commit]:
        """Open the table lazily, so that the constructor does not access storage."""
        if self._opened is None:
            folder = Folder(self.spark, self.path)
            self._opened = folder, _recover_latest_commit(folder)
        return self._opened

    def _name_of(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )

    def _partition_named(self, partition_name: str) -> Partition:
        return tuple(part.split("=", 1)[1] for part in partition_name.split("/"))

    def _scan(
        self, base_path: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).where("false")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{p}" for p in paths))
        )
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _write(self, df: DataFrame, rows_per_file: int = 0) -> str:
        """Write ``df`` to a new write directory and return the directory name."""
        require_columns(df, self.schema)
        write_dir = f"write={self.commit.version + 1:08d}-{uuid4().hex[:8]}"
        writer = df.selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        ).write.partitionBy(*self.partition_by)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            self._folder.claim(f"{WRITES_DIR}/{write_dir}")
        )
        return write_dir

    def _refuse_strays(self, partition_names: Iterable[str]) -> None:
        """Raise on unexpected partitions, so that a read-modify-write job overwrites only those it specified."""
        if unexpected := sorted(set(partition_names)):
            raise ValueError(
                f"Rows fall into partitions of {self.path} that were not to be replaced: {unexpected}"
            )

    def _publish(self, commit: Commit) -> None:
        # Check the latest version too: the next commit file may be absent only because a retention job deleted it.
        is_current = _get_latest_version(self._folder) == self.commit.version
        if not (
            is_current
            and self._folder.publish_text(
                _get_commit_path(commit.version), json.dumps(asdict(commit))
            )
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another job")
        self._opened = self._folder, commit


class SnapshotTable(PartitionedTable):
    """A table snapshot as of when it was opened, plus writes made through this instance. Data files never move."""

    def partitions(self, since: int = 0) -> list[Partition]:
        changed = (
            name
            for name, writes in self.commit.writes.items()
            if _parse_write_version(writes[-1]) > since
        )
        return list(map(self._partition_named, changed))

    def read(
        self, partitions: Iterable[Partition] | None = None, since: int = 0
    ) -> DataFrame:
        partition_names = (
            self.commit.writes
            if partitions is None
            else dict.fromkeys(map(self._name_of, partitions))
        )
        paths = [
            f"{write_dir}/{name}"
            for name in partition_names
            for write_dir in self.commit.writes.get(name, ())
            if _parse_write_version(write_dir) > since
        ]
        return self._scan(
            f"{self.path}/{WRITES_DIR}", paths, struct(self.schema, write=STRING)
        )

    def append(self, df: DataFrame) -> None:
        write_dir, staged_partitions = self._stage(df)
        updated_writes = {
            name: [*self.commit.writes.get(name, ()), write_dir]
            for name in staged_partitions
        }
        if updated_writes:
            self._publish(self.commit.next(writes=self.commit.writes | updated_writes))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        followed: dict[str, int] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Defaults to the partitions present in ``df``.

        Derived tables pass ``followed`` to record the processed source table version in the same commit.
        """
        write_dir, staged_partitions = self._stage(df)
        target_partitions = set(
            staged_partitions if partitions is None else map(self._name_of, partitions)
        )
        retained_writes = {
            name: writes
            for name, writes in self.commit.writes.items()
            if name not in target_partitions
        }
        self._refuse_strays(retained_writes.keys() & staged_partitions)
        writes = retained_writes | {name: [write_dir] for name in staged_partitions}
        self._publish(
            self.commit.next(
                writes=writes, followed=self.commit.followed | (followed or {})
            )
        )

    def _stage(self, df: DataFrame) -> tuple[str, list[str]]:
        """Stage ``df`` in a new write directory. Return the directory name and the names of its partitions."""
        write_dir = self._write(df)
        partition_paths = self._folder.find(
            f"{WRITES_DIR}/{write_dir}/{self._any_partition}"
        )
        if not partition_paths:
            self._folder.remove_if_own(f"{WRITES_DIR}/{write_dir}")
        return write_dir, [path.split("/", 2)[2] for path in partition_paths]


def list_obsolete_paths(spark: SparkSession, path: str) -> list[str]:
    """List the table's old commit files and the unreferenced directories that can no longer be committed."""
    folder = Folder(spark, path)
    commit = _recover_latest_commit(folder)
    live_paths: dict[str, set[str]] = {}
    for name, writes in commit.writes.items():
        for write_dir in writes:
            live_paths.setdefault(f"{WRITES_DIR}/{write_dir}", set()).add(
                f"{WRITES_DIR}/{write_dir}/{name}"
            )
    obsolete = [
        name
        for name in folder.find("_commits/*.json")
        if name < _get_commit_path(commit.version)
    ]
    for write_dir in folder.find(f"{WRITES_DIR}/write=*"):
        if write_dir in live_paths:
            depth = next(iter(live_paths[write_dir])).count("/") - 1
            obsolete += [
                name
                for name in folder.find(write_dir + "/*=*" * depth)
                if name not in live_paths[write_dir]
            ]
        elif _parse_write_version(write_dir) <= commit.version:
            obsolete.append(write_dir)
    return [f"{path.rstrip('/')}/{name}" for name in obsolete]


def _get_latest_version(folder: Folder) -> int:
    file_name = folder.find_last("_commits/*.json")
    return int(file_name.removesuffix(".json")) if file_name else 0


def _recover_latest_commit(folder: Folder) -> Commit:
    """Load the latest commit and complete any renames left pending by an interrupted job."""
    version = _get_latest_version(folder)
    commit = (
        Commit(**json.loads(folder.read_text(_get_commit_path(version))))
        if version
        else Commit()
    )
    folder.finish_moves(commit.moves)
    return commit


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _parse_write_version(write_dir: str) -> int:
    return int(write_dir.rpartition("write=")[2].partition("-")[0])
