"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from haulbook.schemas import INT, STRING, struct
from haulbook.sources.plain import PlainTable
from haulbook.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    get_checkpoint_dir,
)
from haulbook.sources.storage import (
    ConcurrentWriteError,
    SnapshotTable,
    list_obsolete_paths,
)
from tests.support import values

SCHEMA = struct(part=INT, name=STRING)
snapshot_table_only = pytest.mark.parametrize(
    "open_table", [SnapshotTable], indirect=True
)


@pytest.fixture(params=[SnapshotTable, PlainTable])
def open_table(request, spark, tmp_path):
    return lambda: request.param(spark, f"{tmp_path}/a table", SCHEMA, ["part"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(part, name)"
    )


def content(table):
    return values(table.read(), "part", "name")


def test_new_table_is_empty_with_declared_schema(open_table):
    assert content(open_table()) == []
    assert open_table().read().dtypes == [("part", "int"), ("name", "string")]


def test_replace_overwrites_only_specified_partitions(open_table, rows):
    open_table().replace(rows((1, "a"), (2, "b"), (3, "c")))
    original_files = open_table().read([("1",)]).inputFiles()
    open_table().replace(rows((2, "new")), [("2",), ("3",)])
    assert content(open_table()) == [(1, "a"), (2, "new")]
    assert open_table().read([("1",)]).inputFiles() == original_files


def test_replace_rejects_overwriting_unspecified_partition(open_table, rows):
    open_table().replace(rows((1, "a"), (2, "b")))
    with pytest.raises(ValueError, match="part=2"):
        open_table().replace(rows((1, "new"), (2, "stray")), [("1",)])
    assert content(open_table()) == [(1, "a"), (2, "b")]


def test_incremental_read_returns_rows_appended_since_version(open_table, rows):
    open_table().append(rows((1, "a"), (2, "b")))
    open_table().append(rows((2, "c")))
    assert content(open_table()) == [(1, "a"), (2, "b"), (2, "c")]
    assert (
        values(open_table().read(since=1), "name"),
        open_table().partitions(since=1),
    ) == (["c"], [("2",)])


@snapshot_table_only
def test_reader_has_snapshot_isolation(open_table, rows):
    open_table().replace(rows((1, "old")))
    snapshot_df = open_table().read()
    open_table().replace(rows((1, "new")))
    assert values(snapshot_df, "name") == ["old"]


def test_failed_write_leaves_table_unchanged(spark, open_table, rows):
    open_table().replace(rows((1, "kept")))
    failing_df = spark.range(0, 80, 1, 8).selectExpr(
        "1 AS part", "if(id = 79, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(PySparkException, match="lost"):
        open_table().replace(failing_df)
    assert content(open_table()) == [(1, "kept")]


def test_second_concurrent_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    assert first_writer.partitions() == second_writer.partitions() == []
    first_writer.replace(rows((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(rows((1, "second")))
    assert content(open_table()) == [(1, "first")]


def test_stale_writer_is_rejected_after_commit_log_cleanup(open_table, rows):
    stale_writer = open_table()
    assert stale_writer.partitions() == []
    for name in ("first", "second"):
        open_table().replace(rows((1, name)))
    Path(stale_writer.path, "_commits/00000001.json").unlink()
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(rows((1, "stale")))
    stale_writer.reopen()
    stale_writer.append(rows((1, "third")))
    assert content(open_table()) == [(1, "second"), (1, "third")]


def test_append_rejects_schema_mismatch(open_table, rows):
    with pytest.raises(
        ValueError,
        match="part should be int but is string; name should be string but is missing",
    ):
        open_table().append(rows(("1", "a")).drop("name"))


@snapshot_table_only
def test_obsolete_paths_include_only_superseded_commits_and_data(
    spark, open_table, rows
):
    table = open_table()
    for batch in ([(1, "a")], [(1, "b"), (2, "b")], [(2, "c")]):
        table.replace(rows(*batch))
    in_progress_dir = Path(table.path, "_writes/write=00000004-ffffffff")
    in_progress_dir.mkdir()
    obsolete_paths = [
        Path(path).relative_to(table.path).parts
        for path in list_obsolete_paths(spark, table.path)
    ]
    assert [(top_dir, name[:14], *rest) for top_dir, name, *rest in obsolete_paths] == [
        ("_commits", "00000001.json"),
        ("_commits", "00000002.json"),
        ("_writes", "write=00000001"),
        ("_writes", "write=00000002", "part=2"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows((1, "a")), "test")
    assert values(materialized_df, "name") == ["a"]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_materialize_and_clean_up_deletes_only_its_own_intermediates(rows):
    existing_df = materialize(rows((1, "a")), "test")
    intermediates = []
    result_df = materialize_and_clean_up(
        lambda: intermediates.append(materialize(existing_df, "test"))
        or intermediates[0],
        "test",
    )
    assert values(result_df, "name") == values(existing_df, "name") == ["a"]
    assert not any(
        Path(urlsplit(file).path).exists() for file in intermediates[0].inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
