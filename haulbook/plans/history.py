"""Plans that load, update, validate and repair the stored history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.compaction import compact_history
from haulbook.jobs.history import StoredHistory, refresh_summary, save_loads
from haulbook.operators import quality, upsert, usage
from haulbook.plans.defaults import HISTORY_END, READINGS_START, TRACKER_TAG
from haulbook.plans.fleet import active_fleet
from haulbook.plans.inputs import (
    resolve_output_folder,
    read_history,
    read_pending,
    read_readings,
    get_or_create_history,
)
from haulbook.schemas import MONTH_COLUMNS
from haulbook.sources.scratch import materialize
from haulbook.sources.storage import SnapshotTable
from haulbook.sources.tables import read_validated_table


def save_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending daily rows and return the stored history. No rows are deleted."""
    history = get_or_create_history(spark, folder, resolve_output_folder(spark, output))
    history.save(read_pending(spark, folder))
    return history.read()


def history_partitioned_load(
    spark: SparkSession, folder: str, loads: int = 2, output: str | None = None
) -> DataFrame:
    """Load the history into month-partitioned storage and return control totals for the stored data.

    The load runs twice by default, so the totals also verify that it is idempotent.
    """
    history = StoredHistory(spark, f"{resolve_output_folder(spark, output)}/history")
    source_df = read_validated_table(spark, folder, "telemetry_history")
    for _ in range(loads):
        history.load(source_df)
    return quality.compute_monthly_control_totals(history.read())


def history_compaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the pending loads sequentially, compact the history, and return its totals and file counts by month."""
    history = get_or_create_history(spark, folder, resolve_output_folder(spark, output))
    save_loads(read_pending(spark, folder), history)
    return compact_history(history)


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily rows that each pending load inserts, updates or rewrites unchanged."""
    return upsert.build_change_feed(
        read_history(spark, folder), read_pending(spark, folder)
    )


def monthly_summary_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly summary after each pending load, rebuilding only affected months."""
    output = resolve_output_folder(spark, output)
    history = get_or_create_history(spark, folder, output)
    summary = SnapshotTable(
        spark, f"{output}/monthly_summary", usage.MONTHLY_SUMMARY_SCHEMA, MONTH_COLUMNS
    )
    refresh = partial(refresh_summary, history, summary, usage.monthly_summary)
    refresh()
    save_loads(read_pending(spark, folder), history, after_each=refresh)
    return summary.read()


def history_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile how often each stored metric is missing, zero, negative or NaN, by source and month."""
    return quality.profile_metrics(read_history(spark, folder))


def odometer_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Detect odometer rollbacks, missing days and inflated distances by checking each day against the odometer delta."""
    return quality.find_odometer_discontinuities(read_history(spark, folder))


def odometer_daily_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return an odometer value for every vehicle and calendar day, forward-filled over idle and missing days."""
    return quality.forward_fill_odometer(read_history(spark, folder))


def distance_unit_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return short-distance days that appear to be recorded in metres, and write a repaired copy of the history.

    Only the unit errors confirmed by fuel usage are corrected.
    """
    history = read_history(spark, folder)
    StoredHistory(
        spark, f"{resolve_output_folder(spark, output)}/repaired_history"
    ).load(quality.repair_distances(history))
    return quality.find_suspect_distances(history)


def readings_history_reconciliation(
    spark: SparkSession,
    folder: str,
    first_day: date = READINGS_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Reconcile stored daily distances with those aggregated from raw readings, including days missing on one side."""
    history = read_history(spark, folder)
    readings = read_readings(spark, folder)
    return quality.reconcile_with_readings(history, readings, first_day, last_day)


def backfill_from_readings(
    spark: SparkSession,
    folder: str,
    first_day: date = READINGS_START,
    last_day: date = HISTORY_END,
    output: str | None = None,
) -> DataFrame:
    """Backfill the fleet's missing days in the date range from raw readings and return the new rows.

    Existing rows are not modified.
    """
    history = get_or_create_history(spark, folder, resolve_output_folder(spark, output))
    readings = read_readings(spark, folder)
    fleet = active_fleet(spark, folder, last_day)
    stored = history.read_months(first_day, last_day)
    backfill_df = materialize(
        quality.build_backfill_rows(
            stored, readings, fleet, first_day, last_day, TRACKER_TAG
        ),
        "filled",
    )
    history.save(backfill_df, order=["record_date"])
    return backfill_df
