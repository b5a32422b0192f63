"""Streaming jobs that run until all available input is processed. Rerun with the same ``output`` to resume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans.defaults import AS_OF, SOURCE_TAG
from haulbook.plans.fleet import active_fleet
from haulbook.plans.inputs import (
    resolve_output_folder,
    read_pending,
    get_or_create_history,
)
from haulbook.sources.tables import read_registry, read_table, read_table_stream
from haulbook.streaming.history import HistoryUpsert, ResponseSync
from haulbook.streaming.readings import DailyRollup, ReadingIngestion, TripSessionizer
from haulbook.streaming.requests import RequestHealth
from haulbook.streaming.status import CurrentStatus


def _create_response_sync(
    spark: SparkSession, folder: str, source_tag: str, output: str
) -> ResponseSync:
    history = get_or_create_history(spark, folder, output)
    return ResponseSync(
        read_registry(spark, folder),
        history.path,
        source_tag,
        f"{output}/response_sync",
    )


def stream_sync_responses(
    spark: SparkSession,
    folder: str,
    source_tag: str = SOURCE_TAG,
    output: str | None = None,
) -> DataFrame:
    """Validate incoming responses, upsert their daily records and return the stored history."""
    job = _create_response_sync(
        spark, folder, source_tag, resolve_output_folder(spark, output)
    )
    return job.drain(read_table_stream(spark, folder, "api_responses"))


def consolidate_history_sources(
    spark: SparkSession,
    folder: str,
    source_tag: str = SOURCE_TAG,
    output: str | None = None,
) -> DataFrame:
    """Upsert streamed responses and pending loads into one history table, interleaved by date, and return it."""
    job = _create_response_sync(
        spark, folder, source_tag, resolve_output_folder(spark, output)
    )
    return job.drain_between_loads(
        read_table_stream(spark, folder, "api_responses"), read_pending(spark, folder)
    )


def stream_history_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert typed daily rows, which may arrive out of order, and return the stored history."""
    output = resolve_output_folder(spark, output)
    job = HistoryUpsert(
        spark,
        get_or_create_history(spark, folder, output).path,
        f"{output}/history_upsert",
    )
    return job.drain(read_table_stream(spark, folder, "pending_facts"))


def stream_current_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each vehicle's latest status from the stream of status changes."""
    job = CurrentStatus(
        read_table(spark, folder, "vehicle_status"),
        f"{resolve_output_folder(spark, output)}/current_status",
    )
    return job.drain(read_table_stream(spark, folder, "status_history"))


def stream_reading_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate tracker readings, quarantining invalid, future-dated and late ones."""
    job = ReadingIngestion(
        spark, f"{resolve_output_folder(spark, output)}/reading_intake"
    )
    return job.drain(read_table_stream(spark, folder, "tracker_readings"))


def stream_daily_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Aggregate the active fleet's daily distance, fuel and speed, updating results as late readings arrive."""
    job = DailyRollup(
        active_fleet(spark, folder, as_of),
        f"{resolve_output_folder(spark, output)}/daily_rollup",
    )
    return job.drain(read_table_stream(spark, folder, "tracker_readings"))


def stream_trip_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's readings into trips, splitting on gaps longer than 30 minutes."""
    job = TripSessionizer(
        spark, f"{resolve_output_folder(spark, output)}/trip_sessions"
    )
    return job.drain(read_table_stream(spark, folder, "tracker_readings"))


def stream_request_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor the telemetry service's failures, throttling, authentication errors and latency in sliding windows."""
    job = RequestHealth(spark, f"{resolve_output_folder(spark, output)}/request_health")
    return job.drain(read_table_stream(spark, folder, "api_responses"))
