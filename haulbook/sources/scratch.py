"""Materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.files import Folder

# Scratch directories created during the current `materialize_and_clean_up` call.
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("intermediate")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulbook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the checkpoint directory. It is deleted on application exit."""
    dir_name = f"haulbook-{label}-{uuid4().hex}"
    _INTERMEDIATE_PATHS.get([]).append(dir_name)
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary(dir_name)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate the lineage and give Spark size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate scratch directories it created."""
    scratch_dirs: list[str] = []
    token = _INTERMEDIATE_PATHS.set(scratch_dirs)
    try:
        df = build_fn()
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    result_df = materialize(df, label)
    checkpoint_dir = Folder(df.sparkSession, get_checkpoint_dir(df.sparkSession))
    for dir_name in scratch_dirs:
        checkpoint_dir.remove_if_own(dir_name)
    return result_df


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so scratch data does not accumulate across micro-batches."""
    spark = rows.sparkSession
    dir_name = f"haulbook-{label}-{uuid4().hex}"
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    path = checkpoint_dir.claim(dir_name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        checkpoint_dir.remove_if_own(dir_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context. Lost blocks are recomputed from the lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
