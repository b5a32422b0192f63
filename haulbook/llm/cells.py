"""Similarity search among the shingle sets that share a cell, using tasks of bounded size.

Large cells are hash-partitioned into blocks, and each task searches one pair of blocks, called a tile. A tile emits a
star graph per connected component and a link count per node, never the full list of matching pairs.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haulbook.llm.batches import lengths_to_offsets
from haulbook.llm.components import connected_components
from haulbook.llm.divide_skip import InvertedIndex
from haulbook.operators.skew import join_lookup
from haulbook.sources.scratch import materialize


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on sets and shingles per block. They bound task memory and do not affect results."""

    sets: int = 512
    shingles: int = 500_000

    def blocks_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
        total_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
        return ceil(
            greatest(count_if(condition) / self.sets, total_shingles / self.shingles)
        )


class CellSearch:
    """Finds links between similar shingle sets within each cell.

    ``sets`` has one row per ``node`` with ``n_shingles``, ``copies`` and ``shingles``. ``members`` maps nodes to cells.
    """

    def __init__(
        self, sets: DataFrame, members: DataFrame, threshold: Fraction, block: BlockSize
    ):
        self._sets = sets
        self._threshold = threshold
        self._block = block
        members = materialize(members, "cells")
        block_counts = members.groupBy("cell").agg(
            block.blocks_for(lit(True)).alias("blocks")
        )
        self._members = join_lookup(
            members, materialize(block_counts, "cell-sizes"), "cell"
        ).withColumn("block", pmod(xxhash64("node"), "blocks"))

    def connect(self) -> DataFrame:
        """Return the `connected_components` of the similarity graph.

        The first pass compares each block only with the first block of its cell. This takes linear time and connects
        a cluster of near-duplicates of any size. The second pass compares only the members outside their cell's
        largest component with the remaining blocks.
        """
        partners = when(col("block") == 0, _index_range(col("blocks"))).otherwise(
            array(lit(0))
        )
        roots = connected_components(self._search(self._members, partners))
        pending = self._members.where(col("block") > 0)
        if pending.isEmpty():
            return roots

        pending = join_lookup(pending, roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        component_sizes = pending.groupBy("cell", "root").count()
        largest = component_sizes.groupBy("cell").agg(
            F.max(struct("count", "root")).alias("main")
        )
        pending = join_lookup(pending, largest, "cell").withColumn(
            "stray", col("root") != col("main.root")
        )
        pending = materialize(
            pending.select("cell", "node", "n_shingles", "stray"), "waiting"
        )
        is_outlier = col("stray")
        if pending.where(is_outlier).isEmpty():
            return roots

        block_counts = pending.groupBy("cell").agg(
            self._block.blocks_for(is_outlier).alias("stray_blocks"),
            self._block.blocks_for(~is_outlier).alias("main_blocks"),
        )
        outlier_blocks = col("stray_blocks")
        main_blocks = col("main_blocks")
        row_hash = xxhash64("node", "cell")
        block = when(is_outlier, pmod(row_hash, outlier_blocks)).otherwise(
            outlier_blocks + pmod(row_hash, main_blocks)
        )
        pending = join_lookup(
            pending, block_counts.where(outlier_blocks > 0), "cell"
        ).withColumn("block", block)
        new_links = self._search(
            pending,
            _index_range(
                when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks)
            ),
        )
        return connected_components(
            roots.toDF("node", "other").union(new_links.select("node", "other"))
        )

    def count_links(self) -> tuple[DataFrame, DataFrame]:
        """Return the `connected_components` and, per ``node``, the number of ``links`` to copies of other nodes."""
        node_cells = self._members.groupBy("node").agg(
            collect_list("cell").alias("cells")
        )
        links = self._search(
            join_lookup(self._members, node_cells, "node"),
            _index_range(col("blocks")),
            "cells",
        )
        return connected_components(links), links.groupBy("node").agg(
            F.sum("links").alias("links")
        )

    def _search(
        self, members: DataFrame, partners: Column, *extra_cols: str
    ) -> DataFrame:
        """Pair each member's block with every block in ``partners`` and search the resulting tiles."""
        tiles = members.withColumn("partner", explode(partners)).select(
            "cell",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "block",
            "node",
            *extra_cols,
        )
        # Tiles are compute-heavy for their size in bytes, so fix the partition count to prevent AQE coalescing.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        grouped = (
            tiles.join(self._sets, "node")
            .repartition(num_partitions, "cell", "low", "high")
            .groupBy("cell", "low", "high")
        )
        threshold = self._threshold
        links = grouped.applyInArrow(
            lambda tile: _search_tile(tile, threshold),
            "node long, other long, links long",
        )
        return materialize(links, "links")


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each set in a tile against the larger sets, comparing only across blocks if the tile has two.

    If the tile has a ``cells`` column, count every link except those whose endpoints share a lower-numbered cell,
    which counts them instead. Otherwise, skip pairs that are already in the same component.
    """
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "block")
    )
    shingles = tile["shingles"].combine_chunks()
    index = InvertedIndex(
        shingles.flatten().to_numpy(),
        lengths_to_offsets(shingles.value_lengths().to_numpy()),
    )
    count_all = "cells" in tile.column_names
    is_cross_block = tile["low"][0] != tile["high"][0]
    already_compared = _rows_in_earlier_cells(tile) if count_all else None
    # Jaccard threshold in integers: two sets link if overlap * (num + den) >= num * (the sum of their sizes).
    num, den = threshold.as_integer_ratio()

    roots = nodes.copy()
    links = np.zeros(len(nodes), np.int64)
    mask_buffer = bytearray(len(nodes))
    candidate_mask = np.frombuffer(mask_buffer, bool)
    for query, size in enumerate(sizes[:-1].tolist()):
        candidate_mask[:] = np.minimum(index.shared, index.shared[query]) * (
            num + den
        ) >= num * (size + sizes)
        candidate_mask[: query + 1] = False
        if is_cross_block:
            candidate_mask &= blocks != blocks[query]
        for excluded in (
            already_compared[query] if count_all else [roots == roots[query]]
        ):
            candidate_mask[excluded] = False
        if (first_candidate := mask_buffer.find(1)) < 0:
            continue
        min_overlap = -(-num * (size + int(sizes[first_candidate])) // (num + den))
        for candidates, overlaps in index.search(query, min_overlap, mask_buffer):
            matches = candidates[
                overlaps * (num + den) >= num * (size + sizes[candidates])
            ]
            links[query] += copies[matches].sum()
            links[matches] += copies[query]
            for root in set(roots[matches].tolist()) - {roots[query]}:
                merged = (roots == root) | (roots == roots[query])
                roots[merged] = min(root, roots[query])
                if not count_all:
                    candidate_mask[merged] = False
    return pa.table(
        {"node": nodes[links > 0], "other": roots[links > 0], "links": links[links > 0]}
    )


def _rows_in_earlier_cells(tile: pa.Table) -> list[list[np.ndarray]]:
    """For each row and each lower-numbered cell it belongs to, return the indices of the tile's rows in that cell."""
    current_cell = tile["cell"][0].as_py()
    earlier_cells = [
        [cell for cell in cells if cell < current_cell]
        for cells in tile["cells"].to_pylist()
    ]
    rows_by_cell = defaultdict(list)
    for row, cells in enumerate(earlier_cells):
        for cell in cells:
            rows_by_cell[cell].append(row)
    row_arrays = {cell: np.array(rows) for cell, rows in rows_by_cell.items()}
    return [[row_arrays[cell] for cell in cells] for cells in earlier_cells]
