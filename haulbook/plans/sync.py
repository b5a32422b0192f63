"""The sync pipeline and its stages. The response log is replayed in place of the telemetry service."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.jobs.drill import run_until_commit
from haulbook.jobs.fetch import Fetcher
from haulbook.jobs.history import StoredHistory
from haulbook.jobs.sync import Sync, keep_rejected
from haulbook.operators import request_audit, response_audit
from haulbook.operators.fleet import get_fleet_by_run
from haulbook.operators.responses import (
    build_daily_facts,
    is_terminal_verdict,
    get_logged_run_dates,
)
from haulbook.plans.defaults import CLOSING_RUN_DATE, RUN_DATE, SOURCE_TAG
from haulbook.plans.inputs import (
    read_classified_log,
    read_fleet_outcomes,
    resolve_output_folder,
    read_response_log,
    create_replay_service,
    get_or_create_history,
)
from haulbook.sources.scratch import materialize
from haulbook.sources.service import TelemetryService, with_parameters
from haulbook.sources.tables import read_registry


def _create_sync(
    spark: SparkSession, folder: str, output: str, source_tag: str
) -> tuple[Sync, StoredHistory]:
    history = get_or_create_history(spark, folder, output)
    return (
        Sync(
            read_registry(spark, folder),
            read_response_log(spark, folder),
            history,
            source_tag,
            output,
        ),
        history,
    )


def sync_month_to_date(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    source_tag: str = SOURCE_TAG,
    output: str | None = None,
) -> DataFrame:
    """Run the nightly sync and return the updated history."""
    sync, history = _create_sync(
        spark, folder, resolve_output_folder(spark, output), source_tag
    )
    sync.run(run_date)
    return history.read()


def sync_successive_runs(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[date] | None = None,
    source_tag: str = SOURCE_TAG,
    output: str | None = None,
) -> DataFrame:
    """Backfill ``run_dates`` (all logged runs by default) and return the updated history."""
    sync, history = _create_sync(
        spark, folder, resolve_output_folder(spark, output), source_tag
    )
    sync.catch_up(
        get_logged_run_dates(read_response_log(spark, folder))
        if run_dates is None
        else run_dates
    )
    return history.read()


def resume_interrupted_sync(
    spark: SparkSession,
    folder: str,
    run_date: date = CLOSING_RUN_DATE,
    source_tag: str = SOURCE_TAG,
    output: str | None = None,
) -> DataFrame:
    """Interrupt a sync mid-write, restart it from persisted state and return the updated history."""
    output = resolve_output_folder(spark, output)
    run_until_commit(*_create_sync(spark, folder, output, source_tag), run_date)
    return sync_month_to_date(spark, folder, run_date, source_tag, output)


def sync_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged run's window and its counts of active vehicles, request outcomes and submitted rows."""
    run_dates = get_logged_run_dates(read_response_log(spark, folder))
    return response_audit.run_counts(
        read_fleet_outcomes(spark, folder, run_dates), run_dates
    )


def fetch_with_retries(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    service: TelemetryService | None = None,
    output: str | None = None,
) -> DataFrame:
    """Call ``service`` (a log replay by default) for each active vehicle and return one row per attempt."""
    service = service or create_replay_service(spark, folder, run_date)
    fetcher = Fetcher(service, f"{resolve_output_folder(spark, output)}/responses")
    responses_df = with_parameters(
        fetcher.fetch(get_fleet_by_run(read_registry(spark, folder), [run_date]))
    )
    is_last_attempt = is_terminal_verdict() | (
        col("attempt") == fetcher.rules.max_attempts
    )
    request_columns = ("plate", "attempt", "start_date", "end_date", "group_by")
    return responses_df.select(
        *request_columns,
        "http_status",
        "body",
        "verdict",
        is_last_attempt.alias("is_last"),
    )


def daily_telemetry(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    source_tag: str = SOURCE_TAG,
    output: str | None = None,
) -> DataFrame:
    """Return a run's accepted records as typed daily rows with registry labels. Quarantine rejected responses."""
    outcomes = materialize(read_fleet_outcomes(spark, folder, [run_date]), "outcomes")
    keep_rejected(outcomes, resolve_output_folder(spark, output), [run_date])
    return build_daily_facts(outcomes, source_tag)


def telemetry_coverage(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the moving, idle and missing days in a run's window for each active vehicle."""
    return response_audit.compute_coverage(
        read_fleet_outcomes(spark, folder, [run_date])
    )


def unsynced_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unsynced date range per vehicle and month, and whether a nightly run can still backfill it."""
    run_dates = get_logged_run_dates(read_response_log(spark, folder))
    expected_run_dates = [
        *run_dates,
        *request_audit.find_missed_closing_runs(run_dates),
    ]
    return request_audit.find_unsynced_days(
        read_fleet_outcomes(spark, folder, sorted(expected_run_dates)), run_dates
    )


def wasted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the requests and time each run spent on unnecessary plates and attempts."""
    fleets = get_fleet_by_run(
        read_registry(spark, folder),
        get_logged_run_dates(read_response_log(spark, folder)),
    )
    return request_audit.summarise_wasted_requests(
        read_classified_log(spark, folder), fleets
    )
