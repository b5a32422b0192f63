"""Audits of the response log for malformed, restated and missing data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lag,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from haulbook.functions import payload
from haulbook.functions.periods import (
    date_array,
    window_bounds,
    window_first_day,
    window_last_day,
)
from haulbook.functions.values import active_records, sum_or_zero
from haulbook.operators.responses import (
    filter_allowed_attempts,
    is_terminal_verdict,
    deduplicate_attempts,
    record_list_sql,
    parse_envelope,
)
from haulbook.rules import DEFAULT_RESPONSE_RULES, ResponseRules
from haulbook.schemas import ATTEMPT_KEY, METRIC_COLUMNS, REQUEST_KEY


def run_counts(outcomes: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return each run's sync window, plate counts by outcome, and the number of rows read and submitted."""
    counts = outcomes.groupBy("run_date").agg(
        count("*").alias("active_vehicles"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {outcome}_plates")
            for outcome in ("ok", "empty", "failed")
        ),
        sum_or_zero(array_size("records")).alias("dated_records"),
        sum_or_zero(array_size(active_records())).alias("submitted_rows"),
    )
    runs = outcomes.sparkSession.range(1).select(
        explode(date_array(run_dates)).alias("run_date")
    )
    return runs.withColumns(window_bounds()).join(counts, "run_date", "left").fillna(0)


def compute_coverage(outcomes: DataFrame) -> DataFrame:
    """Count each vehicle's moving, idle and missing days in its run's sync window."""
    empty_dates = date_array([])
    with_dates = outcomes.withColumns(
        {
            "asked": sequence(window_first_day(), window_last_day()),
            "answered": coalesce("records.record_date", empty_dates),
            "moving": coalesce(active_records()["record_date"], empty_dates),
        }
    )
    return with_dates.selectExpr(
        "*", "array_except(asked, answered) AS missing"
    ).selectExpr(
        "plate",
        "vehicle_group",
        "outcome",
        "array_size(array_intersect(asked, moving)) AS moving_days",
        "array_size(array_except(array_intersect(asked, answered), moving)) AS idle_days",
        "array_size(missing) AS missing_days",
        "array_min(missing) AS first_missing",
        "array_max(missing) AS last_missing",
        "array_size(array_except(answered, asked)) AS outside_days",
    )


def find_malformed_records(
    classified: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Return each element that caused a response to be rejected, with its first invalid field and its raw JSON."""
    rejected = deduplicate_attempts(
        classified.where("verdict = 'bad_record'"),
        "http_status",
        "body",
        "list_length",
        "faults",
    )
    raw_element = payload.json_text("raw[fault.pos]")
    fault_details_sql = f"fault -> struct(fault.pos, fault.bad_field, list_length, {raw_element} AS raw_element)"
    return (
        parse_envelope(rejected, rules)
        .selectExpr("*", f"explode(array({record_list_sql('VARIANT', rules)})) AS raw")
        .selectExpr(*ATTEMPT_KEY, f"inline(transform(faults, {fault_details_sql}))")
    )


def recover_valid_records(
    classified: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """For plates whose attempts all failed, return the valid records of the first attempt that had any."""
    candidate_attempt = when(
        ~is_terminal_verdict() & (array_size("records") > 0), col("attempt")
    )
    return (
        filter_allowed_attempts(classified, rules)
        .groupBy(*REQUEST_KEY)
        .agg(
            bool_or(is_terminal_verdict()).alias("settled"),
            min_by(struct("attempt", "bare_array", "records"), candidate_attempt).alias(
                "used"
            ),
        )
        .where("NOT settled")
        .select("*", inline("used.records"))
        .select(
            *REQUEST_KEY,
            "pos",
            "used.attempt",
            "used.bare_array",
            "record_date",
            *METRIC_COLUMNS,
        )
    )


def profile_fields(
    log: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Count occurrences of each record member per run and JSON type, and flag whether it maps to a known field.

    This detects schema drift: a renamed member does not fail a response and its field silently becomes 0, but it
    appears here as a new, unrecognised name.
    """
    responses = deduplicate_attempts(
        log.where("http_status = 200"), "http_status", "body"
    )
    record_maps_sql = record_list_sql("MAP<STRING, VARIANT>", rules)
    members = (
        parse_envelope(responses, rules)
        .selectExpr(
            *REQUEST_KEY,
            f"explode(if(shape = 'object', {record_maps_sql}, NULL)) AS item",
        )
        .selectExpr(*REQUEST_KEY, "explode(item) AS (member_name, value)")
        .selectExpr(
            *REQUEST_KEY, "member_name", f"{payload.json_text('value')} AS json"
        )
        .selectExpr(
            "*",
            f"{payload.json_type('json')} AS json_type",
            f"{payload.json_is_truthy('json')} AS truthy",
        )
    )
    profile = members.groupBy("run_date", "member_name", "json_type").agg(
        count("*").alias("occurrences"),
        count_if("truthy").alias("truthy_values"),
        count_distinct("plate").alias("plates"),
    )
    return profile.withColumns(
        {
            "recognised": col("member_name").isin(rules.known_members),
            "first_run": F.min("run_date").over(Window.partitionBy("member_name")),
        }
    )


def find_restated_days(resolved: DataFrame) -> DataFrame:
    """Find days added late, corrected or withdrawn since a plate's previous 'ok' run for the same month."""
    plate_month_window = Window.partitionBy("plate", "month_start").orderBy("run_date")
    run_pairs = (
        resolved.where("outcome = 'ok'")
        .withColumn("month_start", window_first_day())
        .withColumns(
            {
                "previous_run": lag("run_date").over(plate_month_window),
                "earlier": lag("records").over(plate_month_window),
            }
        )
        .where("previous_run IS NOT NULL")
    )
    pair_key = ["plate", "month_start", "run_date", "previous_run"]
    versions = (
        run_pairs.selectExpr(
            *pair_key, "stack(2, 'old', earlier, 'new', records) AS (side, records)"
        )
        .selectExpr(*pair_key, "side", "inline(records)")
        .where("record_date >= month_start AND record_date < previous_run")
    )
    metric_aggs = {
        f"{side}_{name}": f"max_by({name}, if(side = '{side}', pos, NULL))"
        for name in ("distance_km", "fuel_total")
        for side in ("old", "new")
    }
    change_type_sql = """CASE
        WHEN old_distance_km IS NULL THEN 'late'
        WHEN new_distance_km IS NULL THEN 'withdrawn'
        WHEN old_distance_km <> new_distance_km OR old_fuel_total <> new_fuel_total THEN 'corrected' END"""
    return (
        versions.groupBy(*pair_key, "record_date")
        .agg(*(expr(agg_sql).alias(name) for name, agg_sql in metric_aggs.items()))
        .selectExpr(
            "plate",
            "run_date",
            "record_date",
            "previous_run",
            f"{change_type_sql} AS change_type",
            *metric_aggs,
        )
        .where("change_type IS NOT NULL")
    )


def find_stale_rows(
    history: DataFrame, resolved: DataFrame, source_tag: str
) -> DataFrame:
    """Find history rows from the service that its latest 'ok' response reports as idle or no longer includes.

    Sync windows only grow within a month, so a plate's last 'ok' run for the month covers all earlier runs' days.
    """
    latest_runs = (
        resolved.where("outcome = 'ok'")
        .withColumns(
            {
                "answered": col("records.record_date"),
                "moving": active_records()["record_date"],
            }
        )
        .groupBy("plate", window_first_day().alias("month_start"))
        .agg(max_by(struct("run_date", "answered", "moving"), "run_date").alias("run"))
    )
    return (
        history.where(col("source") == source_tag)
        .withColumn("month_start", trunc("record_date", "month"))
        .join(latest_runs, ["plate", "month_start"])
        .where(
            "record_date < run.run_date AND NOT array_contains(run.moving, record_date)"
        )
        .selectExpr(
            "plate",
            "record_date",
            "run.run_date",
            "if(array_contains(run.answered, record_date), 'zeroed', 'absent') AS reason",
            "distance_km",
            "fuel_total",
        )
    )
