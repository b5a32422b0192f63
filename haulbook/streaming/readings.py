"""Streaming jobs over the tracker feed: ingestion, daily rollups and trip sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from haulbook.jobs.overlap import together
from haulbook.operators import readings as ops
from haulbook.operators.skew import join_lookup
from haulbook.schemas import DATE, HISTORY_KEY, READINGS_SCHEMA, STRING, struct
from haulbook.sources.scratch import materialize
from haulbook.sources.storage import Partition
from haulbook.streaming.batches import (
    StreamJob,
    IncrementalAggregationStream,
    insert_new_rows,
)

_LEDGER_SCHEMA = struct(
    plate=STRING,
    record_date=DATE,
    **{
        name: READINGS_SCHEMA[name].dataType
        for name in (*ops.READING_ORDER, *ops.MEASUREMENT_COLUMNS)
    },
)


class ReadingIngestion(StreamJob):
    """Deduplicate readings and write each to ``accepted``, or to ``quarantine`` with the reason in ``route``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        received_schema = struct(READINGS_SCHEMA, received_date=DATE)
        self.accepted = self.new_ledger("accepted", received_schema, "received_date")
        self.quarantine = self.new_ledger(
            "quarantine", struct(received_schema, route=STRING), "received_date"
        )

    def apply(self, batch_df: DataFrame) -> None:
        routed_df = batch_df.withColumns(
            {
                "route": ops.classify_reading(),
                "received_date": expr("date(received_at)"),
            }
        )
        together(
            self.spark,
            lambda: insert_new_rows(
                self.accepted, routed_df.where("route = 'accepted'"), ["reading_id"]
            ),
            lambda: insert_new_rows(
                self.quarantine, routed_df.where("route <> 'accepted'"), ["reading_id"]
            ),
        )

    def result(self) -> DataFrame:
        routed_df = (
            self.accepted.read()
            .withColumn("route", lit("accepted"))
            .unionByName(self.quarantine.read())
        )
        return routed_df.select(
            "reading_id", "plate", "reading_ts", "received_at", "route"
        )


class DailyRollup(IncrementalAggregationStream):
    """Maintain daily metrics for the vehicles in ``fleet``. A late-arriving reading updates only its own day.

    Daily summaries are stored for every plate, so the job can be resumed with a different fleet.
    """

    key = ("reading_id",)

    def __init__(self, fleet: DataFrame, folder: str):
        super().__init__(fleet.sparkSession, folder)
        self.groups = materialize(fleet.select("plate", "vehicle_group"), "fleet")
        self.ledger = self.new_ledger("readings", _LEDGER_SCHEMA, "record_date")
        self.summaries = self.table(
            "days",
            struct(ops.SUMMARY_SCHEMA, plate=STRING, record_date=DATE),
            "record_date",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ops.filter_valid_readings(stream_df, *ops.MEASUREMENT_COLUMNS)

    def merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return ops.merge_summaries(
            existing_df.unionByName(ops.summarise(new_df, *HISTORY_KEY)), *HISTORY_KEY
        )

    def result(self) -> DataFrame:
        return ops.compute_daily_metrics(
            join_lookup(self.summaries.read(), self.groups, "plate"),
            *HISTORY_KEY,
            "vehicle_group",
        )


class TripSessionizer(IncrementalAggregationStream):
    """Sessionize each vehicle's readings into trips. A late-arriving reading may extend a trip or merge two.

    Trips are partitioned by first and last day, so trips near a reading can be found regardless of their duration.
    """

    key = ("reading_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = self.new_ledger("readings", _LEDGER_SCHEMA, "record_date")
        trips_schema = struct(
            ops.SUMMARY_SCHEMA, plate=STRING, first_day=DATE, last_day=DATE
        )
        self.summaries = self.table("trips", trips_schema, "first_day", "last_day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ops.filter_valid_readings(stream_df, *ops.MEASUREMENT_COLUMNS)

    def affected(self, new_df: DataFrame) -> list[Partition]:
        gap_bounds_sql = ", ".join(
            f"date(reading_ts {sign} INTERVAL {ops.TRIP_GAP})" for sign in "-+"
        )
        days = (
            new_df.selectExpr(f"stack(2, {gap_bounds_sql}) AS day")
            .distinct()
            .selectExpr("string(day)")
            .collect()
        )
        partitions = self.summaries.partitions()
        return [
            (first, last)
            for first, last in partitions
            if any(first <= day <= last for (day,) in days)
        ]

    def merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        trips_df = ops.sessionize_trips(
            existing_df.drop("first_day", "last_day").unionByName(
                ops.build_trip_segments(new_df)
            )
        )
        return trips_df.selectExpr(
            "*", "date(started_at) AS first_day", "date(ended_at) AS last_day"
        )

    def result(self) -> DataFrame:
        return ops.compute_trip_metrics(self.summaries.read())
