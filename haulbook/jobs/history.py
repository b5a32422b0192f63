"""The history table as month-partitioned Parquet: bulk loads, upserts and incremental summary refreshes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from haulbook.functions.periods import is_in_dates, year_month_columns
from haulbook.functions.values import has_activity
from haulbook.operators.skew import (
    broadcast_keys_if_small,
    has_too_few_splits,
    is_broadcastable,
    broadcast_join_by_day,
)
from haulbook.operators.upsert import flatten, upsert
from haulbook.schemas import (
    HISTORY,
    HISTORY_KEY,
    LOAD_ORDER,
    MONTH_COLUMNS,
    require_columns,
)
from haulbook.sources.plain import PlainTable
from haulbook.sources.storage import Partition, PartitionedTable, SnapshotTable

_FILE_COUNT_THRESHOLD = 100
_SMALL_FILE_ROWS = 250_000
_MIN_ROWS_PER_FILE = 10_000
_log = logging.getLogger(__name__)


class HistoryTarget(Protocol):
    """Sink for daily history rows."""

    def save(self, batch_df: DataFrame, order: Sequence[str]) -> int:
        """Upsert rows with activity as if applied sequentially in ``order``; return their count including duplicates."""


class StoredHistory(PlainTable):
    """History table partitioned by year and month. Both derive from the key, so rows never change partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY, MONTH_COLUMNS)

    def read_months(self, first_day: date, last_day: date) -> DataFrame:
        """Read only the month partitions that overlap the date range."""
        first_month, last_month = (
            (day.year, day.month) for day in (first_day, last_day)
        )
        return self.read(
            month
            for month in self.partitions()
            if first_month <= tuple(map(int, month)) <= last_month
        )

    def load(self, df: DataFrame) -> None:
        """Bulk load an existing history, overwriting only the month partitions present in ``df``.

        Each task writes the months in its own input partition, so a large time-ordered history needs no shuffle.
        Rows are shuffled only if a direct write would produce many small files or leave most cores idle.
        """
        require_columns(df, HISTORY)
        planned_files_df = (
            df.withColumn("task", spark_partition_id())
            .groupBy("task", *MONTH_COLUMNS)
            .count()
        )
        file_count, row_count = planned_files_df.selectExpr(
            "count(*)", "sum(count)"
        ).first()
        if not file_count:
            return
        if (
            file_count > _FILE_COUNT_THRESHOLD
            and row_count / file_count < _SMALL_FILE_ROWS
        ):
            df = self.clustered(df)
        elif row_count / file_count > _MIN_ROWS_PER_FILE and has_too_few_splits(df):
            df = _repartition_by_day(df)
        self.replace(df, rows_per_file=_rows_per_file(row_count))

    def save(
        self,
        batch_df: DataFrame,
        order: Sequence[str] = LOAD_ORDER,
        followed: Mapping[str, int] | None = None,
    ) -> int:
        """Upsert rows with activity as if applied sequentially in ``order``; return their count including duplicates.

        Only the affected month partitions are read and rewritten. An empty batch does not open the table.
        The batch is evaluated up to three times, so materialize it first if it is expensive to compute.
        """
        require_columns(batch_df, HISTORY)
        active_df = batch_df.where(has_activity()).withColumns(
            year_month_columns("record_date")
        )
        partition_counts = self.count_by_partition(active_df)
        if partition_counts:
            self.reopen()
            merged_df = _upsert_by_day(self.read(partition_counts), active_df, order)
            self.replace_files(
                self.files(partition_counts), merged_df, followed=followed
            )
        row_count = sum(partition_counts.values())
        _log.info(
            "Submitted %d rows to %d months of %s",
            row_count,
            len(partition_counts),
            self.path,
        )
        return row_count

    def patch(self, changes_df: DataFrame, followed: Mapping[str, int]) -> None:
        """Upsert each changed key with its ``kept`` and ``updated`` columns, or delete it if ``updated`` is null.

        Only files that contain a changed key are rewritten, so cost scales with the changes, not the partition size.
        """
        daily_counts = count_by_day(changes_df)
        keys_df = broadcast_keys_if_small(
            changes_df.select(*HISTORY_KEY), sum(daily_counts.values())
        )
        files = self.files_with(read_days(self, daily_counts), keys_df)
        existing_df = self.read_files(files)
        unchanged_df = existing_df.join(keys_df, list(HISTORY_KEY), "left_anti")
        merged_df = _repartition_by_day(
            unchanged_df.unionByName(flatten(changes_df.where("updated IS NOT NULL")))
        )
        self.replace_files(
            files,
            merged_df,
            _rows_per_file(existing_df.count() + sum(daily_counts.values())),
            followed,
        )


def _upsert_by_day(
    existing_df: DataFrame, batch_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Run `upsert`, excluding dates absent from ``batch_df`` from the shuffle when the history is large.

    Those dates are also written to separate files, which later changes to the batch's dates need not rewrite.
    """
    if is_broadcastable(existing_df):
        return upsert(existing_df, batch_df, order)
    dates_df = batch_df.select("record_date").distinct()
    matched_df, unmatched_df = (
        broadcast_join_by_day(existing_df, dates_df, "record_date", how)
        for how in ("left_semi", "left_anti")
    )
    return upsert(matched_df, batch_df, order).unionByName(unmatched_df)


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Cluster ``df`` by ``record_date`` so each day spans as few files as possible, limiting later rewrites."""
    return df.hint("rebalance", "record_date").sortWithinPartitions(
        *MONTH_COLUMNS, "record_date"
    )


def _rows_per_file(row_count: int) -> int:
    """Return a per-file row limit targeting one file per day of a month, so later changes avoid a full rewrite."""
    return max(row_count // 31, _MIN_ROWS_PER_FILE)


def count_by_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each ``record_date``."""
    return dict(df.groupBy("record_date").count().collect())


def get_month_partitions(dates: Collection[date]) -> set[Partition]:
    """Return the (year, month) partitions that contain ``dates``."""
    return {(str(day.year), str(day.month)) for day in dates}


def read_days(table: PartitionedTable, dates: Collection[date]) -> DataFrame:
    """Read the rows for ``dates`` from a month-partitioned table, pruning all other partitions."""
    return table.read(get_month_partitions(dates)).where(
        is_in_dates("record_date", dates)
    )


def refresh_summary(
    history: StoredHistory,
    summary: SnapshotTable,
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally refresh a month-partitioned summary, rebuilding only the months whose source files changed.

    The summary stores the source fingerprints it was built from, so the next refresh catches up on any missed one.
    """
    fingerprints = history.fingerprints()
    changed = [
        month
        for month, fingerprint in fingerprints.items()
        if summary.reflects("-".join(month)) != fingerprint
    ]
    deleted = set(summary.partitions()) - fingerprints.keys()
    if changed or deleted:
        updated_fingerprints = {
            "-".join(month): fingerprints.get(month, 0)
            for month in (*changed, *deleted)
        }
        summary.replace(
            summarise(history.read(changed)), [*changed, *deleted], updated_fingerprints
        )


def get_load_dates(pending_df: DataFrame) -> list[date]:
    """Return the distinct pending load dates in ascending order."""
    return sorted(
        row.load_date for row in pending_df.select("load_date").distinct().collect()
    )


def save_loads(
    pending_df: DataFrame,
    history: StoredHistory,
    after_each: Callable[[], None] = lambda: None,
) -> None:
    """Upsert pending rows one ``load_date`` at a time, in date order, calling ``after_each`` after each load."""
    for load_date in get_load_dates(pending_df):
        history.save(pending_df.where(col("load_date") == load_date))
        after_each()
