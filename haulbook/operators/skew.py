"""Size checks and skew-aware joins for data where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, when, xxhash64

from haulbook.sources.scratch import materialize

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.haulbook.broadcastBytes", 8 * 2**20)
SKEWED_GROUP_ROWS = ("spark.haulbook.heavyGroupRows", 50_000)

_REPARTITION_BYTES_PER_CORE = 32 * 2**20
_KEY_ROW_BYTES = 32


def _get_int_conf(spark: SparkSession, setting: tuple[str, int]) -> int:
    key, default = setting
    return int(spark.conf.get(key, str(default)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is huge for a source of unknown size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_int_conf(df.sparkSession, BROADCAST_BYTES)


def _materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is known to be small, since Spark greatly overestimates the size of aggregates."""
    return df if is_broadcastable(df) else materialize(df, "lookup")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` only if its estimated size is within the broadcast threshold."""
    return broadcast(df) if is_broadcastable(df) else df


def broadcast_keys_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for ``keys_df`` if its ``row_count`` is small enough, and a sort-merge join otherwise.

    Keys take so little space on disk that relying on Spark's size estimate would broadcast millions of them.
    """
    is_small = row_count * _KEY_ROW_BYTES <= _get_int_conf(
        keys_df.sparkSession, BROADCAST_BYTES
    )
    return keys_df.hint("broadcast" if is_small else "merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table by broadcast if it is small, or else by shuffle, where Spark splits skewed partitions."""
    return df.join(broadcast_if_small(_materialize_unless_small(lookup_df)), on, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if it is broadcastable, so a later join does not shuffle unmatched rows."""
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are in ``existing_df``. If ``df`` is small, ``existing_df`` is scanned but not shuffled."""
    return df.join(
        prefilter_by_keys(existing_df, df.select(*keys)), list(keys), "left_anti"
    )


def broadcast_join_by_day(
    df: DataFrame, daily_df: DataFrame, date_column: str, how: str = "inner"
) -> DataFrame:
    """Join a few metrics per calendar day. A century of them is about a megabyte, so they are always broadcast."""
    return df.join(broadcast(daily_df), date_column, how)


def has_too_few_splits(df: DataFrame) -> bool:
    """Return whether ``df`` is read from a few small files, which have too few row groups to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        _estimate_size_bytes(df) < cores * _REPARTITION_BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it `has_too_few_splits`. Use before expensive per-row work."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_too_few_splits(df)
        else df
    )


def build_skew_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of skewed groups, or None if no group is skewed.

    A group is skewed if its row count exceeds both `SKEWED_GROUP_ROWS` and half the average per task. There are
    therefore fewer than two skewed groups per task regardless of input size, and only their hashes are collected.
    Detecting them takes one counting pass over the key columns.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("fingerprint")).count()
    half_task_rows = key_counts.agg(F.sum("count")).scalar() / (
        2 * _get_shuffle_partitions(spark)
    )
    skewed_groups = key_counts.where(
        col("count")
        > greatest(half_task_rows, lit(_get_int_conf(spark, SKEWED_GROUP_ROWS)))
    ).collect()
    return (
        key_hash.isin([row.fingerprint for row in skewed_groups])
        if skewed_groups
        else None
    )


def deduplicate_within_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, keeping each non-skewed group in one partition and salting skewed groups across all of them.

    A plain ``distinct`` spreads every group across partitions, so a subsequent aggregation must shuffle all rows again.
    """
    is_skewed = build_skew_predicate(df, keys)
    if is_skewed is None:
        return df.repartition(*keys).distinct()
    salted_df = df.withColumn("_salt", when(is_skewed, F.hash(*df.columns)))
    return salted_df.repartition(*keys, "_salt").distinct().drop("_salt")


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner-join a skewed ``df`` with a lookup table that has one row per key and may itself be large.

    If the lookup is too large to broadcast, only its rows for skewed keys are broadcast; the rest use a shuffle join.
    ``sized_by`` replaces ``df`` for skew detection. It should have the same keys and be cheaper to count.
    """
    lookup_df = _materialize_unless_small(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys))
    is_skewed = build_skew_predicate(df if sized_by is None else sized_by, keys)
    if is_skewed is None:
        return df.join(lookup_df, list(keys))
    non_skewed_df = df.where(~is_skewed).join(lookup_df, list(keys))
    return non_skewed_df.unionByName(
        df.where(is_skewed).join(broadcast(lookup_df.where(is_skewed)), list(keys))
    )
