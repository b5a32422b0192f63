"""Shared utilities for starting streaming queries and processing each row exactly once.

Data can arrive arbitrarily late, so no watermark could safely evict Spark's deduplication state. Processed rows are
instead stored in a *ledger*, a table partitioned by day, and each batch is deduplicated against only the partitions it
touches. Every step is idempotent, so a batch can safely be replayed after a failure.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from haulbook.operators.skew import is_broadcastable, exclude_existing_keys
from haulbook.sources.plain import PlainTable
from haulbook.sources.storage import Partition, SnapshotTable

# Number of micro-batches between compactions of a stream's ledgers.
BATCHES_PER_COMPACTION = 50


def insert_new_rows(ledger: PlainTable, df: DataFrame, key: Sequence[str]) -> None:
    """Deduplicate ``df`` and append rows whose ``key`` is not in the ledger. Rows sharing a key must be identical."""
    new_df = df.select(*ledger.schema.names).distinct()
    if ledger.commit.version:
        new_df = exclude_existing_keys(
            new_df, ledger.read(ledger.count_by_partition(df)), key
        )
    # Rebalance small batches to avoid a tiny file per task and day. Large batches are not worth another shuffle.
    ledger.append(ledger.clustered(new_df) if is_broadcastable(df) else new_df)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Reuse the same folder to resume it."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledgers: list[PlainTable] = []

    def table(self, name: str, schema: StructType, *partition_by: str) -> SnapshotTable:
        """Return a state table stored under the job's folder."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def new_ledger(
        self, name: str, schema: StructType, *partition_by: str
    ) -> PlainTable:
        """Return an append-only table under the job's folder, registered for periodic compaction."""
        self.ledgers.append(
            PlainTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self.ledgers[-1]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        checkpoint: str = "checkpoint",
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "5 minutes", or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/{checkpoint}")
            .trigger(**trigger)
            .foreachBatch(self._take_batch)
            .start()
        )

    def drain(self, stream_df: DataFrame, checkpoint: str = "checkpoint") -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(stream_df, checkpoint=checkpoint).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for ledger in self.ledgers:
                ledger.compact()


class IncrementalAggregationStream(StreamJob):
    """A streaming job that deduplicates rows by ``key`` into ``ledger`` and aggregates them into ``summaries``.

    The mergeable summaries are committed with the last processed ledger version, so each row is counted exactly once.
    """

    key: Sequence[str]
    ledger: PlainTable
    summaries: SnapshotTable

    def affected(self, new_df: DataFrame) -> list[Partition]:
        """List the summary partitions that ``new_df`` may affect."""
        return list(self.summaries.count_by_partition(new_df))

    @abstractmethod
    def merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Merge ``new_df`` into ``existing_df``, the current summaries of the affected partitions."""

    def apply(self, batch_df: DataFrame) -> None:
        insert_new_rows(self.ledger, batch_df, self.key)
        processed_version = self.summaries.reflects("ledger")
        latest_version = self.ledger.commit.version
        if latest_version > processed_version:
            new_df = self.ledger.read(since=processed_version)
            partitions = self.affected(new_df) if processed_version else []
            merged_df = self.merge(self.summaries.read(partitions), new_df)
            self.summaries.replace(
                self.summaries.clustered(merged_df),
                partitions,
                {"ledger": latest_version},
            )
