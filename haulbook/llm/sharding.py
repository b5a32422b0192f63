"""Partition a corpus into shards balanced by bytes, tokens and row count, using vector bin packing.

Each group of rows is represented as a vector of its fractions of the three totals. Groups are assigned largest first.
Among the shards with enough byte capacity, a group goes to the one that maximises the dot product of the group's vector
and the shard's remaining capacity.

This heuristic is sequential, so groups are bucketed into size tiers that are processed in order. Each tier is
hash-partitioned into lanes that are packed in parallel, each with a share of the remaining shard capacity. Tiers of
smaller groups then correct any imbalance left by the tiers of larger ones.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from haulbook.operators.skew import join_lookup
from haulbook.sources.scratch import materialize

_DIMENSIONS = ("bytes", "tokens", "rows")
# Maximum size ratio between the largest and smallest group in a tier.
_TIER_RATIO = 256.0
_PARTS_PER_SHARD = 16


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column,
    tokens: Column,
    group_key: Column,
    slack: float = 0.1,
    groups_per_lane: int = 50_000,
) -> DataFrame:
    """Add or replace zero-based ``shard`` and ``slot`` columns. Slots are consecutive within each shard.

    Rows with the same ``group_key``, including null, go to the same shard. The exception is an oversized group, whose
    bytes exceed both the average shard size and the largest row by more than the fraction ``slack``; it is split
    across shards by ``doc_id``. Slots follow a deterministic pseudo-random order, and ties go to the lowest shard.

    Null sizes and token counts are treated as 0. Rows larger than a shard are not split. Duplicate rows each get a
    slot, and empty input gives empty output. All columns of ``docs`` are materialized once and shuffled once, so
    select only the required columns first.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = materialize(
        docs.select(
            struct("*").alias("row"),
            xxhash64(group_key).alias("group"),
            xxhash64("doc_id").alias("draw"),
            coalesce(size.cast("long"), lit(0)).alias("bytes"),
            coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
            lit(1).alias("rows"),
        ),
        "sized-rows",
    )
    *totals, max_size = (
        value or 1 for value in df.agg(*_dimension_sums(), F.max("bytes")).first()
    )
    df = df.withColumn(
        "group",
        _split_oversized(
            df, (1 + slack) * max(totals[0] / num_shards, max_size), num_shards
        ),
    )
    assigned = _place_groups(
        df.groupBy("group").agg(*_dimension_sums()),
        np.array(totals),
        num_shards,
        groups_per_lane,
    )
    sharded = _with_slots(
        join_lookup(df, assigned, "group"),
        math.ceil(totals[2] / num_shards / groups_per_lane),
    )
    doc_columns = docs.drop("shard", "slot").columns
    return sharded.select(
        *(col("row")[name].alias(name) for name in doc_columns), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def dot_product_packing(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``demands`` to a bin, in order. If no bin has enough free bytes, use the one with the most."""
    residual = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    free_bytes = residual[:, 0]
    for i, demand in enumerate(demands):
        fits = free_bytes >= demand[0]
        bins[i] = best_bin = (
            np.where(fits, residual @ demand, -np.inf) if fits.any() else free_bytes
        ).argmax()
        residual[best_bin] -= demand
    return bins


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _DIMENSIONS]


def _split_oversized(df: DataFrame, max_bytes: float, num_shards: int) -> Column:
    """Return the group key, salted for groups over ``max_bytes``. Fewer than ``num_shards`` groups are collected."""
    oversized = (
        df.groupBy("group")
        .agg(F.sum("bytes").alias("bytes"))
        .where(col("bytes") > max_bytes)
        .collect()
    )
    salted_key = xxhash64("group", pmod("draw", lit(_PARTS_PER_SHARD * num_shards)))
    return when(
        col("group").isin([row.group for row in oversized]), salted_key
    ).otherwise(col("group"))


def _place_groups(
    groups: DataFrame, totals: np.ndarray, num_shards: int, groups_per_lane: int
) -> DataFrame:
    """Assign a ``shard`` to each ``group``. Only per-tier and per-shard aggregates are collected to the driver."""
    weight = sum(
        col(name) / int(total) for name, total in zip(_DIMENSIONS, totals)
    ) / len(_DIMENSIONS)
    groups = materialize(
        groups.withColumns(
            {"weight": weight, "tier": floor(-log(_TIER_RATIO, weight))}
        ),
        "groups",
    )
    residual = np.tile(totals / num_shards, (num_shards, 1))
    assignments = []
    for tier, count, *demand in sorted(
        groups.groupBy("tier").agg(F.count("*"), *_dimension_sums()).collect()
    ):
        headroom = residual - np.array(demand) / num_shards
        num_lanes = math.ceil(count / groups_per_lane)
        assignments.append(
            _place_tier(
                groups.where(col("tier") == tier),
                totals,
                headroom / num_lanes,
                num_lanes,
            )
        )
        for shard, *load in (
            assignments[-1].groupBy("shard").agg(*_dimension_sums()).collect()
        ):
            residual[shard] -= load
    empty_df = groups.where("false").select("group", lit(0).alias("shard"))
    return reduce(
        DataFrame.union,
        (tier_df.select("group", "shard") for tier_df in assignments),
        empty_df,
    )


def _place_tier(
    groups: DataFrame, totals: np.ndarray, headroom: np.ndarray, num_lanes: int
) -> DataFrame:
    """Assign one tier's groups to shards, packing the lanes in parallel.

    A lane's capacity in each shard is an even share of its own load plus its share of the headroom for later tiers.
    """

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("weight", "descending"), ("group", "ascending")]).select(
            ["group", *_DIMENSIONS]
        )
        demands = np.stack([lane[name].to_numpy() for name in _DIMENSIONS], axis=1)
        capacity = headroom + demands.sum(axis=0) / len(headroom)
        order = _interleaved_order(demands / totals)
        shard_ids = dot_product_packing(demands[order] / totals, capacity / totals)
        return lane.take(order).append_column("shard", pa.array(shard_ids))

    by_lane = groups.withColumn("lane", pmod("group", lit(num_lanes))).groupBy("lane")
    packed = by_lane.applyInArrow(
        pack_lane, "group long, bytes long, tokens long, rows long, shard int"
    )
    return materialize(packed, "placed-groups")


def _interleaved_order(demands: np.ndarray) -> np.ndarray:
    """Return indices that interleave long-row and short-row groups, ending with short-row groups.

    Sorting by size alone would let long rows exhaust a shard's byte capacity before it reached its target row count.
    """
    weights = demands.sum(axis=1)
    has_long_rows = demands[:, 0] > demands[:, 2]
    progress = np.empty(len(demands))
    for mask, end_fraction in ((has_long_rows, 0.9), (~has_long_rows, 1.0)):
        progress[mask] = (
            end_fraction
            * (weights[mask].cumsum() - weights[mask])
            / weights[mask].sum()
        )
    return np.argsort(progress, kind="stable")


def _with_slots(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``slot`` by numbering each shard's rows in at least ``num_buckets`` parallel buckets, then adding offsets."""
    num_buckets = max(
        num_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    df = df.withColumn("run", pmod("draw", lit(num_buckets)))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    offsets = (
        df.groupBy("shard", "run")
        .count()
        .select("shard", "run", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("draw", "group", "bytes", "tokens")
    )
    numbered = join_lookup(
        df.withColumn("in_run", row_number), offsets, ["shard", "run"]
    )
    return numbered.withColumn("slot", col("before") + col("in_run") - 1)
