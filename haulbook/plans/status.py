"""Reports on the status change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.exports import export_status_log
from haulbook.operators import status
from haulbook.plans.defaults import AS_OF, CLOSING_RUN_DATE
from haulbook.plans.inputs import (
    resolve_output_folder,
    read_status_entries,
    read_history,
)


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the status log to validity intervals for point-in-time lookups of vehicle status."""
    return status.build_status_intervals(read_status_entries(spark, folder))


def ordered_status_log(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Export status entries through ``as_of`` for a fleet audit, numbered and sorted by plate, then newest first."""
    entries_df = status.filter_entries_until(read_status_entries(spark, folder), as_of)
    return export_status_log(
        entries_df, f"{resolve_output_folder(spark, output)}/status_log"
    )


def monthly_time_in_status(
    spark: SparkSession, folder: str, until: date = CLOSING_RUN_DATE
) -> DataFrame:
    """Report availability as the hours each vehicle spent in each status per month."""
    return status.compute_monthly_time_in_status(
        read_status_entries(spark, folder), until
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise status transitions and the time spent in the preceding status."""
    return status.summarise_status_transitions(read_status_entries(spark, folder))


def driving_while_not_active(spark: SparkSession, folder: str) -> DataFrame:
    """Find days in the history on which a vehicle was driven while not in service."""
    return status.find_driving_while_not_active(
        read_history(spark, folder), read_status_entries(spark, folder)
    )


def usage_between_workshop_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vehicle's total distance and fuel use between consecutive workshop visits."""
    return status.compute_usage_between_workshop_visits(
        read_history(spark, folder), read_status_entries(spark, folder)
    )
