"""Pack documents into fixed-length training sequences using best-fit bin packing with conflict constraints.

A document is split only if it is longer than a sequence. No sequence contains two pieces from the same source or
duplicate cluster. Pieces are hash-partitioned into bounded-size partitions ("lanes"), which spreads large sources and
clusters across all of them, and each lane is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from haulbook.schemas import LONG, struct
from haulbook.sources.scratch import materialize


def pack_sequences(
    docs: DataFrame,
    capacity: int,
    tokens: Column,
    source: Column,
    cluster: Column,
    pieces_per_lane: int = 4096,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its ``sequence_id`` and ``position``.

    Piece number ``piece`` of ``doc_id`` covers ``n_tokens`` tokens starting at ``first_token``, and carries the
    document's ``source`` and ``cluster``. Sequence ids are unique but not consecutive.

    A null source or cluster never conflicts. A null or zero token count gives one empty piece, and documents are never
    truncated. Ties are broken by lowest ``doc_id`` and earliest sequence. Duplicate rows are each packed, other
    columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    length = greatest(tokens.cast("long"), lit(0))
    doc_lengths = docs.select(
        "doc_id",
        source.alias("source"),
        cluster.alias("cluster"),
        length.alias("length"),
    )
    piece_indices = sequence(
        lit(0), floor(greatest(col("length") - 1, lit(0)) / capacity)
    )
    pieces = (
        materialize(doc_lengths, "lengths")
        .withColumn("piece", explode(piece_indices))
        .withColumn("first_token", col("piece") * capacity)
        .withColumn(
            "n_tokens", least(col("length") - col("first_token"), lit(capacity))
        )
        .select("doc_id", "piece", "first_token", "n_tokens", "source", "cluster")
    )
    num_lanes = max(math.ceil(pieces.count() / pieces_per_lane), 1)
    pieces_with_lane = pieces.withColumn(
        "lane", pmod(xxhash64("doc_id", "piece", "cluster"), lit(num_lanes))
    )
    schema = struct(pieces.schema, sequence_id=LONG, position=LONG)
    return pieces_with_lane.groupBy("lane").applyInArrow(
        lambda table: _pack_lane(table, capacity, num_lanes), schema
    )


def best_fit(
    sizes: list[int], sources: list[int], clusters: list[int], capacity: int
) -> list[tuple[int, int]]:
    """Pack items in input order and return each one's bin id and offset. ``sources`` and ``clusters`` are bitmaps.

    Bins are kept sorted by remaining capacity. The search starts at the first bin that fits the item and scans forward
    until it finds one with no conflicting bits.
    """
    bins: list[tuple[int, int, int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        index = bisect_left(bins, (size,))
        while index < len(bins) and (
            bins[index][2] & source or bins[index][3] & cluster
        ):
            index += 1
        remaining, bin_id, bin_sources, bin_clusters = (
            bins.pop(index) if index < len(bins) else (capacity, len(bins), 0, 0)
        )
        placements.append((bin_id, capacity - remaining))
        insort(
            bins,
            (remaining - size, bin_id, bin_sources | source, bin_clusters | cluster),
        )
    return placements


def _pack_lane(pieces: pa.Table, capacity: int, num_lanes: int) -> pa.Table:
    """Pack one lane, placing the most frequent source first and then the rest by descending size.

    That source goes first because each of its pieces needs a separate sequence anyway.
    """
    pieces = pieces.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece")),
        ]
    )
    source_bitmaps = _build_conflict_bitmaps(pieces["source"].to_pylist())
    pieces = pieces.take(
        sorted(range(len(pieces)), key=lambda row: source_bitmaps[row] != 1)
    )
    source_bitmaps.sort(key=lambda bitmap: bitmap != 1)
    placements = best_fit(
        pieces["n_tokens"].to_pylist(),
        source_bitmaps,
        _build_conflict_bitmaps(pieces["cluster"].to_pylist()),
        capacity,
    )
    lane_id = pieces["lane"][0].as_py()
    return (
        pieces.drop_columns("lane")
        .append_column(
            "sequence_id",
            pa.array(
                [lane_id + bin_id * num_lanes for bin_id, _ in placements], pa.int64()
            ),
        )
        .append_column(
            "position", pa.array([position for _, position in placements], pa.int64())
        )
    )


def _build_conflict_bitmaps(values: list[Hashable]) -> list[int]:
    """Map each repeated value to its own bit, lowest for the most frequent. Unique and null values map to 0."""
    repeated = [
        value
        for value, count in Counter(values).most_common()
        if count > 1 and value is not None
    ]
    bit_by_value = {value: 1 << rank for rank, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]
