"""Skew-tolerant, order-dependent calculations over groups of any size.

A window function processes each group in one task. That is fine for a group bounded by the number of days, but not
for a hot key such as a plate that dominates the log. `OrderedGroups` uses a standard window for non-skewed groups
(``ordinary``). Skewed groups (``heavy``) are range-partitioned into slices that are processed in parallel, and only a
few rows per slice are shuffled together to correct the results at slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from haulbook.operators.skew import build_skew_predicate
from haulbook.sources.scratch import materialize

SLICE = "slice"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, plus any ``aggregates`` over the key's rows."""
    return _select_row_per_key(F.min, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key, plus any ``aggregates`` over the key's rows.

    Partial aggregation means each task shuffles only one row per key, however often the key repeats.
    """
    return _select_row_per_key(F.max, df, keys, order, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    fields = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    row_struct = expr(f"struct({', '.join(f'`{name}`' for name in fields)})")
    aggregated = df.groupBy(*keys).agg(
        agg_func(row_struct).alias("_picked"), *aggregates
    )
    return aggregated.select("*", "_picked.*").drop("_picked")


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` into roughly task-sized slices and add an increasing ``slice`` id.

    Range boundaries come from sampling, so the result is materialized: every later read must see the same slices.
    """
    partitioned = df.repartitionByRange(*order)
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()), "slices")


def _partition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id; hash partitioning would give some tasks several slices and others none.

    Each slice was written as one file, so the file count is the number of partitions.
    """
    return sliced.repartitionById(max(len(sliced.inputFiles()), 1), SLICE)


def rank_over_slices(
    sliced: DataFrame, order: Sequence[Column | str], **ranks: Sequence[str]
) -> DataFrame:
    """Add 1-based ranks to rows that were sliced by ``order``.

    ``ranks`` maps each output column to its partition keys, which must be a prefix of ``order``.
    """
    windows = {
        name: Window.partitionBy(SLICE, *keys).orderBy(*order[len(keys) :])
        for name, keys in ranks.items()
    }
    ranked = _partition_by_slice(sliced).withColumns(
        {name: F.rank().over(windows[name]) for name in ranks}
    )
    for name, keys in ranks.items():
        with_offsets = (
            _with_group_offset(ranked, sliced, keys)
            if keys
            else _with_slice_offset(ranked, sliced)
        )
        ranked = with_offsets.withColumn(name, col(name) + zeroifnull("_offset")).drop(
            "_offset"
        )
    return ranked


def _with_slice_offset(df: DataFrame, sliced: DataFrame) -> DataFrame:
    """Add ``_offset``, the number of rows in earlier slices. Collects one count per slice to the driver."""
    sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=0
    )
    return df.withColumn(
        "_offset",
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]"),
    )


def _with_group_offset(
    df: DataFrame, sliced: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_offset``, the number of the group's rows in earlier slices, or null if there are none.

    Only groups that cross a slice boundary have an offset, so at most one row per slice is broadcast.
    """
    join_key = struct(*keys, SLICE)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE)
        .count()
        .select(
            join_key.alias("_group"),
            F.sum("count").over(preceding_window).alias("_offset"),
        )
        .where("_offset IS NOT NULL")
    )
    return df.join(broadcast(offsets), join_key == col("_group"), "left").drop("_group")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    ordinary: DataFrame
    heavy: DataFrame | None = None
    heavy_is_stored: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        distinct: bool = False,
    ) -> OrderedGroups:
        """Detect the skewed groups in ``df`` and slice them. If ``distinct`` is set, deduplicate the rows."""
        is_skewed = build_skew_predicate(df, keys)
        non_skewed, skewed = df, None
        if is_skewed is not None:
            non_skewed = df.where(~is_skewed)
            skewed = df.where(is_skewed)
            skewed = assign_range_slices(
                skewed.distinct() if distinct else skewed, [*keys, *order]
            )
        return cls(
            tuple(keys),
            tuple(order),
            non_skewed.repartition(*keys).distinct() if distinct else non_skewed,
            skewed,
        )

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter by ``condition``; rows on either side of a dropped row become adjacent."""
        skewed = None if self.heavy is None else self.heavy.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), heavy=skewed)

    def with_neighbours(self, **columns: tuple[str, int]) -> OrderedGroups:
        """Add lag/lead columns: ``before=("x", -1)`` is the previous row's x, or null if there is none."""
        non_skewed = self.ordinary.withColumns(self._shifted(columns, self.keys))
        if self.heavy is None:
            return replace(self, ordinary=non_skewed)

        max_offset = max(abs(offset) for _, offset in columns.values())
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

        def is_near_boundary(num_rows: int) -> Column:
            return (
                lag(SLICE, num_rows).over(slice_window).isNull()
                | lead(SLICE, num_rows).over(slice_window).isNull()
            )

        sliced = _partition_by_slice(self._stored_heavy())
        flagged = sliced.withColumns(
            {
                "_at_cut": is_near_boundary(max_offset),
                "_in_reach": is_near_boundary(2 * max_offset),
            }
        )
        interior_rows = flagged.withColumns(
            self._shifted(columns, (*self.keys, SLICE))
        ).where("NOT _at_cut")
        boundary_rows = (
            flagged.where("_in_reach")
            .withColumns(self._shifted(columns, self.keys))
            .where("_at_cut")
        )
        skewed = interior_rows.unionByName(boundary_rows).drop("_at_cut", "_in_reach")
        return replace(self, ordinary=non_skewed, heavy=skewed, heavy_is_stored=False)

    def with_rank(self, name: str, shared_by: str | None = None) -> OrderedGroups:
        """Add each row's 1-based rank within its group.

        If given, ``shared_by`` names the first sort column; rows tied on it share the rank of the first tied row.
        A set of tied rows may itself be large enough to span many slices.
        """
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(
                *(self.order[:1] if shared_by else self.order)
            )
        )
        non_skewed = self.ordinary.withColumn(name, rank.cast("long"))
        if self.heavy is None:
            return replace(self, ordinary=non_skewed)
        ranks = {name: self.keys} | (
            {"_in_tie": (*self.keys, shared_by)} if shared_by else {}
        )
        skewed = rank_over_slices(
            self._stored_heavy(), [*self.keys, *self.order], **ranks
        )
        if shared_by:
            skewed = skewed.withColumn(name, col(name) - col("_in_tie") + 1).drop(
                "_in_tie"
            )
        return replace(self, ordinary=non_skewed, heavy=skewed, heavy_is_stored=False)

    def per_piece(
        self, transform: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(df, partition_keys)``; each partition is a non-skewed group or a skewed group's slice."""
        non_skewed = transform(self.ordinary, self.keys)
        if self.heavy is None:
            return non_skewed
        return non_skewed.unionByName(
            transform(_partition_by_slice(self.heavy), (*self.keys, SLICE)).drop(SLICE)
        )

    def rows(self) -> DataFrame:
        """Union the non-skewed and skewed rows into a single DataFrame."""
        return (
            self.ordinary
            if self.heavy is None
            else self.ordinary.unionByName(self.heavy.drop(SLICE))
        )

    def _shifted(
        self, columns: Mapping[str, tuple[str, int]], keys: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return {
            name: lead(source, offset).over(window)
            for name, (source, offset) in columns.items()
        }

    def _stored_heavy(self) -> DataFrame:
        """Materialize the skewed rows if needed. Each step reads them twice, which would otherwise double the work."""
        return self.heavy if self.heavy_is_stored else materialize(self.heavy, "slices")
