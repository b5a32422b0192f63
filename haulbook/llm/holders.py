"""Count the sets that contain each shingle, shuffling packed bundles instead of one row per shingle.

Spark's per-row overhead far exceeds the cost of counting a shingle. Each task therefore pre-aggregates its shingles
and emits one row (a bundle) per hash range (a bucket), and the shuffle groups the bundles by bucket. A shingle appears
once per bundle no matter how many sets contain it, so boilerplate does not cause skew.

``sets`` has one row per ``node``, whose distinct ``shingles`` are 64-bit hashes packed into a binary column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from haulbook.llm.batches import lengths_to_offsets
from haulbook.llm.words import GOLDEN_64

_BUNDLE_SCHEMA = "bucket long, sender long, keys binary, values binary"
# Multiplying by GOLDEN_64 (Fibonacci hashing) spreads keys across all buckets; this modular inverse recovers them.
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_64), -1, 2**64))
_MULTIPLE_NODES = -1


def count_unshared_shingles(sets: DataFrame, num_buckets: int) -> DataFrame:
    """Count the shingles unique to each ``node`` as ``alone``, omitting nodes with none. IDs must be non-negative."""

    def emit_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = _unpack_numbers(batch["shingles"])
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            yield from _bundle_by_bucket(
                *_find_key_owners(shingles * GOLDEN_64, nodes), num_buckets
            ).to_batches()

    def emit_partial_counts(bucket: pa.Table) -> pa.Table:
        _, nodes = _find_key_owners(*_entries(bucket))
        sole_owners = nodes[nodes != _MULTIPLE_NODES].view(np.uint64)
        return _bundle_by_bucket(
            *np.unique(sole_owners * GOLDEN_64, return_counts=True), num_buckets
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        hashed_nodes, _, totals = _sum_by_key(*_entries(bucket))
        return pa.table(
            {"node": (hashed_nodes * _GOLDEN_INVERSE).view(np.int64), "alone": totals}
        )

    owners = sets.select("node", "shingles").mapInArrow(emit_owners, _BUNDLE_SCHEMA)
    counts = owners.groupBy("bucket").applyInArrow(emit_partial_counts, _BUNDLE_SCHEMA)
    return counts.groupBy("bucket").applyInArrow(sum_counts, "node long, alone long")


def list_shared_shingles(sets: DataFrame, num_buckets: int) -> DataFrame:
    """Return each ``node`` with the ``shingles`` it shares with other nodes, in one global order, rarest first.

    The sets are hashed into ``num_buckets`` partitions. Each bucket sums the partial counts and returns to each
    partition the global frequencies of the shared shingles that it sent.
    """

    def emit_partial_counts(part: pa.Table) -> pa.Table:
        shingle_counts = np.unique(
            _unpack_numbers(part["shingles"])[0], return_counts=True
        )
        return _bundle_by_bucket(*shingle_counts, num_buckets, part["part"][0].as_py())

    partitions = sets.select(
        pmod(xxhash64("node"), lit(num_buckets)).alias("part"), "node", "shingles"
    ).groupBy("part")
    counts = partitions.applyInArrow(emit_partial_counts, _BUNDLE_SCHEMA)
    totals = counts.groupBy("bucket").applyInArrow(
        _shared_counts_by_sender, "sender long, keys binary, values binary"
    )
    return partitions.cogroup(totals.groupBy("sender")).applyInArrow(
        _sort_shingles_by_frequency, "node long, shingles array<long>"
    )


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of 64-bit ``numbers`` delimited by ``offsets`` into one binary value."""
    buffers = [None, pa.py_buffer(8 * offsets), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_numbers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `pack_numbers` output into a flat array of numbers and the element count of each value."""
    numbers = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint64)
    return numbers, pc.binary_length(column).to_numpy() // 8


def _bundle_by_bucket(
    keys: np.ndarray, values: np.ndarray, num_buckets: int, sender: int = 0
) -> pa.Table:
    """Pack ``keys`` and their ``values`` into one row per non-empty bucket. Keys must be sorted ascending."""
    lower_bounds = np.arange(num_buckets, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_buckets
    )
    sizes = np.diff(keys.searchsorted(lower_bounds), append=len(keys))
    non_empty = np.flatnonzero(sizes)
    return _build_packed_table(
        keys,
        values,
        lengths_to_offsets(sizes[non_empty]),
        bucket=non_empty,
        sender=np.full(len(non_empty), sender),
    )


def _build_packed_table(
    keys: np.ndarray, values: np.ndarray, offsets: np.ndarray, **id_cols: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            **id_cols,
            "keys": pack_numbers(keys, offsets),
            "values": pack_numbers(values, offsets),
        }
    )


def _entries(bundles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_numbers(bundles["keys"])[0], _unpack_numbers(bundles["values"])[
        0
    ].view(np.int64)


def _find_key_owners(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's node, or `_MULTIPLE_NODES` if the key occurs more than once."""
    order = np.argsort(keys)
    keys, is_boundary = keys[order], np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return (
        keys[is_boundary[:-1]],
        np.where(is_boundary[1:], nodes[order], _MULTIPLE_NODES)[is_boundary[:-1]],
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the inverse indices of ``keys``, and the sum of ``counts`` per key."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, inverse, np.bincount(inverse, counts).astype(np.int64)


def _shared_counts_by_sender(bucket: pa.Table) -> pa.Table:
    keys, counts = _entries(bucket)
    _, inverse, totals = _sum_by_key(keys, counts)
    frequencies = totals[inverse]
    shared = np.flatnonzero(frequencies > 1)
    offsets = lengths_to_offsets(pc.binary_length(bucket["keys"]).to_numpy() // 8)
    return _build_packed_table(
        keys[shared],
        frequencies[shared],
        shared.searchsorted(offsets),
        sender=bucket["sender"].to_numpy(),
    )


def _sort_shingles_by_frequency(part: pa.Table, answers: pa.Table) -> pa.Table:
    (shingles, sizes), (shared, counts) = _unpack_numbers(part["shingles"]), _entries(
        answers
    )
    distinct, inverse = np.unique(shingles, return_inverse=True)
    frequencies = np.ones(len(distinct), np.int64)
    frequencies[distinct.searchsorted(shared)] = counts
    frequency_order = np.argsort(frequencies, kind="stable")
    ranks = np.empty_like(frequencies)
    ranks[frequency_order] = np.arange(len(ranks))
    # Add a per-set offset to the shingle ranks so that a single sort orders every set.
    starts = np.arange(len(part) + 1) * len(ranks)
    sort_keys = np.sort(
        (np.repeat(starts[:-1], sizes) + ranks[inverse])[frequencies[inverse] > 1]
    )
    sorted_shingles = distinct[frequency_order][sort_keys % len(ranks)].view(np.int64)
    return pa.table(
        {
            "node": part["node"],
            "shingles": pa.ListArray.from_arrays(
                sort_keys.searchsorted(starts), sorted_shingles
            ),
        }
    )
