"""Input readers and output folder helpers shared across plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.jobs.history import StoredHistory
from haulbook.operators.fleet import get_fleet_by_run
from haulbook.operators.responses import (
    resolve_fleet_outcomes,
    classify_responses,
    get_responses_for_runs,
)
from haulbook.operators.skew import repartition_small_input
from haulbook.operators.status import get_valid_entries
from haulbook.sources.scratch import create_scratch_dir
from haulbook.sources.service import TelemetryService
from haulbook.sources.tables import read_registry, read_table


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder."""
    return output or create_scratch_dir(spark, "output")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the telemetry history input table."""
    return read_table(spark, folder, "telemetry_history")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw tracker readings."""
    return read_table(spark, folder, "tracker_readings")


def read_response_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the API response log."""
    return read_table(spark, folder, "api_responses")


def read_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily fact rows that have not been saved yet."""
    return read_table(spark, folder, "pending_facts")


def read_status_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid status entries, joined with their labels."""
    return get_valid_entries(
        read_table(spark, folder, "status_history"),
        read_table(spark, folder, "vehicle_status"),
    )


def read_classified_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full response log and add each response's verdict and parsed records."""
    return classify_responses(repartition_small_input(read_response_log(spark, folder)))


def read_fleet_outcomes(
    spark: SparkSession, folder: str, run_dates: Sequence[date]
) -> DataFrame:
    """Return each run's active fleet with its fetch outcomes from the response log."""
    fleet_df = get_fleet_by_run(read_registry(spark, folder), run_dates)
    return resolve_fleet_outcomes(
        fleet_df, get_responses_for_runs(read_response_log(spark, folder), run_dates)
    )


def create_replay_service(
    spark: SparkSession, folder: str, run_date: date
) -> TelemetryService:
    """Create a service that replays the responses logged for ``run_date``."""
    return TelemetryService.replaying(
        read_response_log(spark, folder).where(col("run_date") == run_date)
    )


def get_or_create_history(
    spark: SparkSession, folder: str, output: str
) -> StoredHistory:
    """Return the stored history in ``output``, seeding it from the input table on first use."""
    history = StoredHistory(spark, f"{output}/history")
    if not history.commit.version:
        history.load(read_history(spark, folder))
    return history
