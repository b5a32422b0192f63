"""Parse raw telemetry service responses into verdicts, outcomes and typed daily records.

Each body is parsed once, in the scan stage, and entirely in the JVM. Its records stay in one array, so classifying a
response needs no shuffle, and later shuffles move the typed records rather than the JSON.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from haulbook.functions import payload
from haulbook.functions.periods import year_month_columns
from haulbook.operators.skew import repartition_small_input
from haulbook.rules import DEFAULT_RESPONSE_RULES, ResponseRules
from haulbook.schemas import ATTEMPT_KEY, HISTORY, METRIC_COLUMNS, REQUEST_KEY


def is_terminal_verdict() -> Column:
    """Return whether the verdict ends a plate's retries, because the response was either valid or empty."""
    return expr("verdict IN ('ok', 'empty')")


def get_logged_run_dates(log: DataFrame) -> list[date]:
    """Return the log's run dates in ascending order. There is at most one run per calendar day."""
    return sorted(row.run_date for row in log.select("run_date").distinct().collect())


def get_responses_for_runs(log: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the log rows for the given runs, repartitioned if needed so that parsing uses all cores."""
    return repartition_small_input(log.where(col("run_date").isin(list(run_dates))))


def parse_envelope(
    log: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Parse each HTTP 200 response and locate its record list, which `record_list_sql` then extracts.

    Adds ``shape``, which is 'object', 'array', 'scalar' or null for invalid JSON, and ``list_name``, an object's
    first truthy list member. The list is not extracted here, since copying a VARIANT re-encodes it.

    For duplicate JSON keys, the last value is used. Spark only supports this through a session config, which this
    function sets as a side effect.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (
        log.selectExpr(
            "*",
            f"if(http_status = 200, {payload.parse_json_with_checksum('body')}, NULL) AS document",
        )
        .selectExpr("*", f"{payload.shape('document', 'body')} AS shape")
        .selectExpr(
            "*",
            f"if(shape = 'object', {payload.first_truthy_member_name('document', rules.list_names)}, NULL) AS list_name",
        )
    )


def record_list_sql(
    element_type: str, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> str:
    """Return SQL that extracts the record list or top-level array from the output of `parse_envelope`.

    The result is null if the response has neither. An element that is not of ``element_type`` is null.
    """
    array_type = f"ARRAY<{element_type}>"
    when_clauses = (
        f"WHEN list_name = '{name}' THEN {payload.extract_member('document', name, array_type)}"
        for name in rules.list_names
    )
    return f"CASE {' '.join(when_clauses)} WHEN shape = 'array' THEN {payload.extract_member('document', kind=array_type)} END"


def transform_objects_sql(
    fields: Mapping[str, str], rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> str:
    """Return SQL that maps each object in the record list to a struct of ``fields``, and any other element to null."""
    raw_sql, coerced_sql = (
        record_list_sql(element_type, rules)
        for element_type in (
            payload.raw_record_type(rules),
            payload.coerced_record_type(rules),
        )
    )
    return f"zip_with({raw_sql}, {coerced_sql}, (sent, coerced) -> if(sent IS NULL, NULL, {payload.struct_expr(fields)}))"


def record_values_sql(rules: ResponseRules = DEFAULT_RESPONSE_RULES) -> str:
    """Return SQL for each object's unparsed date string and its metrics. Malformed metrics are null."""
    return transform_objects_sql(
        {
            field: payload.field_value(field, names)
            for field, names in rules.member_names
        },
        rules,
    )


def _parse_records(envelopes: DataFrame, rules: ResponseRules) -> DataFrame:
    """Split the elements into valid ``records`` and malformed ``faults``. Objects without a date are skipped."""
    record_exprs = {
        "pos": "pos",
        "record_date": payload.record_date("item.record_date"),
    }
    record_exprs |= {name: f"item.{name}" for name in METRIC_COLUMNS}
    record_exprs["distance_km"] = payload.distance_in_km("item.distance_km", rules)
    parse_item_sql = f"(item, pos) -> if(item IS NULL OR item.record_date IS NOT NULL, {payload.struct_expr(record_exprs)}, NULL)"

    fields = [field for field, _ in rules.member_names]
    is_valid_sql = " AND ".join(f"item.{field} IS NOT NULL" for field in fields)
    bad_field_clauses = " ".join(
        f"WHEN item.{field} IS NULL THEN '{field}'" for field in fields
    )
    fault_sql = f"struct(item.pos AS pos, CASE WHEN chosen[item.pos] IS NULL THEN 'element' {bad_field_clauses} END AS bad_field)"
    return (
        envelopes.selectExpr("*", f"{record_values_sql(rules)} AS chosen")
        .selectExpr(
            "*",
            "array_size(chosen) AS list_length",
            f"transform(chosen, {parse_item_sql}) AS typed",
        )
        .selectExpr(
            "*",
            f"filter(typed, item -> {is_valid_sql}) AS records",
            f"transform(filter(typed, item -> item IS NOT NULL AND NOT ({is_valid_sql})), item -> {fault_sql}) AS faults",
        )
    )


def classify_responses(
    log: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Classify each log row by its ``http_status`` and ``body``. A malformed body never fails the job.

    ``verdict`` is 'http_error', 'bad_body', 'empty', 'bad_record' or 'ok', and ``detail`` explains a rejection. One
    malformed element rejects the whole response. ``records`` holds the valid dated elements and ``faults`` the
    malformed ones regardless of the verdict; ``bare_array`` and ``list_length`` describe the list.
    """
    allowed_shapes = "'object', 'array'" if rules.accept_bare_array else "'object'"
    verdict_cases = [
        (
            "http_status IS DISTINCT FROM 200",
            "http_error",
            "coalesce(concat('status ', http_status), 'no answer')",
        ),
        ("shape IS NULL", "bad_body", "'the body is not valid JSON'"),
        (
            f"shape NOT IN ({allowed_shapes})",
            "bad_body",
            "'the body is not a JSON object'",
        ),
        (
            "list_name IS NOT NULL AND list_length IS NULL",
            "bad_body",
            "'the record list is not an array'",
        ),
        ("zeroifnull(list_length) = 0", "empty", "'no records'"),
        (
            "array_size(faults) > 0",
            "bad_record",
            "concat('unreadable ', faults[0].bad_field, ' at ', faults[0].pos)",
        ),
        ("true", "ok", "concat(array_size(records), ' dated records')"),
    ]
    classification_sql = payload.struct_expr(
        {
            "verdict": f"CASE {' '.join(f'WHEN {condition} THEN {verdict!r}' for condition, verdict, _ in verdict_cases)} END",
            "detail": f"CASE {' '.join(f'WHEN {condition} THEN {detail}' for condition, _, detail in verdict_cases)} END",
            "bare_array": "shape <=> 'array'",
            "list_length": "list_length",
            "records": "records",
            "faults": "faults",
        }
    )
    parsed = _parse_records(parse_envelope(log, rules), rules)
    # The generator blocks predicate pushdown on the classification columns. With a plain projection, Spark would
    # push filters down and re-parse the body for every reference to those columns.
    return parsed.selectExpr(
        *(f"`{name}`" for name in log.columns), f"inline(array({classification_sql}))"
    )


def deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per logged attempt, with the attempt key and the given columns."""
    return log.select(*ATTEMPT_KEY, *columns).dropDuplicates(list(ATTEMPT_KEY))


def filter_allowed_attempts(
    log: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Keep the attempts within ``rules.max_attempts``. Later attempts never affect the outcome."""
    return log.where(f"attempt BETWEEN 1 AND {rules.max_attempts}")


def extract_normalized_records(classified: DataFrame) -> DataFrame:
    """Return one typed row per dated record of every 'ok' response, regardless of attempt number."""
    return deduplicate_attempts(classified.where("verdict = 'ok'"), "records").select(
        *ATTEMPT_KEY, inline("records")
    )


def resolve_attempts(
    classified: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Resolve the attempts into one outcome per run and plate.

    ``outcome`` is the verdict of the first terminal attempt (``accepted_attempt``), or 'failed' if there is none.
    ``records`` comes from that attempt, and ``rejected`` lists the rejected attempts in order.
    """
    is_allowed = expr(f"attempt BETWEEN 1 AND {rules.max_attempts}")
    terminal_attempt = when(is_allowed & is_terminal_verdict(), col("attempt"))
    rejection = when(
        is_allowed & ~is_terminal_verdict(), struct("attempt", "verdict", "detail")
    )
    resolved = classified.groupBy(*REQUEST_KEY).agg(
        min_by(struct("attempt", "verdict", "records"), terminal_attempt).alias(
            "accepted"
        ),
        sort_array(collect_set(rejection)).alias("rejected"),
    )
    return resolved.selectExpr(
        *REQUEST_KEY,
        "coalesce(accepted.verdict, 'failed') AS outcome",
        "accepted.attempt AS accepted_attempt",
        "accepted.records",
        "rejected",
    )


def summarise_outcomes(resolved: DataFrame) -> DataFrame:
    """Return each outcome with its record count and the verdict of the last failed attempt leading up to it."""
    failures_sql = "filter(rejected, failure -> accepted_attempt IS NULL OR failure.attempt < accepted_attempt)"
    return resolved.selectExpr(
        *REQUEST_KEY,
        "outcome",
        "accepted_attempt",
        "bigint(coalesce(array_size(records), 0)) AS dated_records",
        f"try_element_at({failures_sql}, -1).verdict AS last_failure",
    )


def resolve_fleet_outcomes(
    fleet: DataFrame, log: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Join each run's fleet to the output of `resolve_attempts`. Vehicles with no requests are marked 'failed'."""
    return resolve_classified_outcomes(
        fleet, classify_responses(filter_allowed_attempts(log, rules), rules), rules
    )


def resolve_classified_outcomes(
    fleet: DataFrame,
    classified: DataFrame,
    rules: ResponseRules = DEFAULT_RESPONSE_RULES,
) -> DataFrame:
    """Resolve outcomes as in `resolve_fleet_outcomes`, for a log that is already classified."""
    return fleet.join(
        resolve_attempts(classified, rules), list(REQUEST_KEY), "left"
    ).fillna({"outcome": "failed"})


def build_daily_facts(
    vehicles: DataFrame, source_tag: str, *passthrough_columns: str
) -> DataFrame:
    """Explode each vehicle's ``records`` into history rows, appending ``pos`` and ``passthrough_columns``."""
    daily_records = vehicles.select("*", inline("records"))
    enriched = daily_records.withColumns(
        {"source": lit(source_tag), **year_month_columns("record_date")}
    )
    return enriched.selectExpr(*HISTORY.names, "pos", *passthrough_columns)
