"""Audits of telemetry service requests: wasted requests, retry outcomes and unsynced days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    inline,
    last_day,
    map_from_arrays,
    when,
)

from haulbook.functions.periods import (
    date_array,
    is_in_dates,
    get_sync_window,
    window_first_day,
)
from haulbook.functions.values import sum_or_zero
from haulbook.operators.responses import is_terminal_verdict, deduplicate_attempts
from haulbook.rules import DEFAULT_RESPONSE_RULES, ResponseRules
from haulbook.schemas import REQUEST_KEY


def summarise_wasted_requests(
    classified: DataFrame,
    fleets: DataFrame,
    rules: ResponseRules = DEFAULT_RESPONSE_RULES,
) -> DataFrame:
    """Summarise request counts and elapsed time per run, split into 'needed' and three categories of waste.

    A request is wasted if its plate was 'not_in_fleet', if it was 'over_limit' on attempts, or if an earlier attempt
    already had a terminal verdict ('after_settled').
    """
    attempt_slot = expr(
        f"if(attempt BETWEEN 1 AND {rules.max_attempts}, attempt, NULL) AS slot"
    )
    attempt_stats = (
        deduplicate_attempts(classified, "verdict", "elapsed_ms")
        .groupBy(*REQUEST_KEY, attempt_slot)
        .agg(
            count("*").alias("requests"),
            F.sum("elapsed_ms").alias("ms"),
            bool_or(is_terminal_verdict()).alias("settled"),
        )
    )
    first_terminal_attempt = F.min(expr("if(settled, slot, NULL)")).over(
        Window.partitionBy(*REQUEST_KEY)
    )
    finding_sql = """CASE WHEN fleet IS NULL THEN 'not_in_fleet' WHEN slot IS NULL THEN 'over_limit'
        WHEN slot > settled_at THEN 'after_settled' ELSE 'needed' END AS finding"""
    return (
        attempt_stats.withColumn("settled_at", first_terminal_attempt)
        .join(fleets.select(*REQUEST_KEY, "fleet"), list(REQUEST_KEY), "left")
        .groupBy("run_date", expr(finding_sql))
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("plate").alias("plates"),
            sum_or_zero("ms").alias("elapsed_ms"),
        )
    )


def summarise_retry_outcomes(
    resolved: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Count failures with retries remaining by type, and how often the next or any later attempt succeeded."""
    return (
        resolved.select("accepted_attempt", inline("rejected"))
        .where(f"attempt < coalesce(accepted_attempt, {rules.max_attempts})")
        .groupBy(
            "verdict",
            expr("if(verdict = 'bad_record', 'a malformed record', detail) AS failure"),
        )
        .agg(
            count("*").alias("failures"),
            expr("count_if(accepted_attempt = attempt + 1) AS settled_next"),
            count("accepted_attempt").alias("settled_eventually"),
        )
        .selectExpr("*", "settled_eventually / failures AS recovery_rate")
    )


def find_missed_closing_runs(run_dates: Sequence[date]) -> list[date]:
    """Return the dates of missed closing runs between the first and last run.

    A closing run is due on the first of each month and closes the previous month.
    """
    if not run_dates:
        return []
    months = range(
        *(12 * run.year + run.month for run in (min(run_dates), max(run_dates)))
    )
    return sorted(
        {date(month // 12, month % 12 + 1, 1) for month in months} - set(run_dates)
    )


def find_unsynced_days(outcomes: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Find the unsynced days per vehicle and month, from its last successful run to the end of the last sync window.

    ``outcomes`` must cover the runs and the dates from `find_missed_closing_runs`, so a completed month is measured to
    its last day even if it had no runs. ``reason`` is 'requests_failed', 'run_missed' or 'left_fleet'. ``is_final`` is
    true once the latest run is in a later month, so no nightly run will request these days again.
    """
    missed_runs = find_missed_closing_runs(run_dates)
    last_run_by_month = {
        get_sync_window(run).first_day: run
        for run in sorted([*run_dates, *missed_runs])
    }
    month_last_run = map_from_arrays(
        date_array(last_run_by_month), date_array(last_run_by_month.values())
    )[col("month_start")]
    latest_run = array_max(date_array(run_dates))
    plate_months = outcomes.groupBy(
        "plate", window_first_day().alias("month_start")
    ).agg(
        F.max("run_date").alias("due_in"),
        expr("max(if(outcome = 'failed', NULL, run_date)) AS answered_in"),
    )
    reason = (
        when(col("due_in") != month_last_run, "left_fleet")
        .when(is_in_dates("due_in", missed_runs), "run_missed")
        .otherwise("requests_failed")
    )
    return plate_months.where(~col("answered_in").eqNullSafe(month_last_run)).select(
        "plate",
        coalesce("answered_in", "month_start").alias("first_day"),
        date_sub(month_last_run, 1).alias("last_day"),
        reason.alias("reason"),
        (last_day("month_start") < latest_run).alias("is_final"),
    )
