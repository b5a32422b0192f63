"""DuckDB SQL equivalents of the plans in `haulbook.plans.responses`."""

from haulbook.plans.defaults import SOURCE_TAG
from haulbook.plans.usage_sql import HAS_ACTIVITY
from haulbook.rules import DEFAULT_RESPONSE_RULES, FIELD_ALIASES
from haulbook.schemas import METRIC_COLUMNS

METRIC_LIST = ", ".join(METRIC_COLUMNS)


def json_type_name_sql(value: str) -> str:
    """Build a SQL expression that returns the standard JSON type name of ``value``."""
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(json_type({value})) END"""


def is_truthy_sql(value: str) -> str:
    """Build a SQL predicate that is true unless the JSON value is missing, null, false, zero or empty."""
    return f"""coalesce(CASE json_type({value})
        WHEN 'VARCHAR' THEN {value}::VARCHAR <> '""'
        WHEN 'ARRAY' THEN json_array_length({value}) > 0
        WHEN 'OBJECT' THEN len(json_keys({value})) > 0
        WHEN 'BOOLEAN' THEN {value}::VARCHAR = 'true'
        ELSE try_cast({value}::VARCHAR AS DOUBLE) <> 0 END, false)"""


def _first_truthy_sql(json_object: str, keys: tuple[str, ...]) -> str:
    field_exprs = (f"json_extract({json_object}, '$.{key}')" for key in keys)
    return f"CASE {' '.join(f'WHEN {is_truthy_sql(expr)} THEN {expr}' for expr in field_exprs)} END"


def _to_number_sql(value: str) -> str:
    return f"""CASE WHEN {value} IS NULL THEN 0 WHEN json_type({value}) = 'BOOLEAN' THEN 1
        ELSE try_cast(json_extract_string({value}, '$') AS DOUBLE) END"""


RECORD_LISTS = f"""
SELECT *, if(json_type(document) = 'OBJECT', {_first_truthy_sql("document", ("records", "data"))}, document) AS list
FROM (SELECT DISTINCT *, if(http_status = 200 AND json_valid(body), json(body), NULL) AS document FROM api_responses)"""

LIST_ELEMENTS = f"""
SELECT run_date, plate, attempt, json_type(document) = 'ARRAY' AS bare_array,
    json_array_length(list)::INT AS list_length,
    unnest(range(json_array_length(list)::INT))::INT AS pos, unnest(json_extract(list, '$[*]')) AS element
FROM ({RECORD_LISTS}) WHERE json_type(list) = 'ARRAY'"""

SELECTED_FIELDS = f"""
SELECT *, json_type(element) = 'OBJECT' AS is_object,
    {", ".join(f"{_first_truthy_sql('element', aliases)} AS sent_{field}" for field, aliases in FIELD_ALIASES)}
FROM ({LIST_ELEMENTS})"""

TYPED_ELEMENTS = f"""
SELECT *, left(json_extract_string(sent_record_date, '$'), 10) AS day,
    if(regexp_full_match(day, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), try_cast(day AS DATE), NULL) AS record_date,
    {", ".join(f"{_to_number_sql(f'sent_{name}')} AS {name}" for name in METRIC_COLUMNS)}
FROM ({SELECTED_FIELDS}) WHERE NOT is_object OR sent_record_date IS NOT NULL"""

# CTEs shared by most of the queries below.
CLASSIFIED_LOG = f"""
elements AS MATERIALIZED (
    SELECT * REPLACE (if(distance_km > 100000, distance_km / 1000, distance_km) AS distance_km),
        CASE WHEN NOT is_object THEN 'element'
            {" ".join(f"WHEN {field} IS NULL THEN '{field}'" for field, _ in FIELD_ALIASES)} END AS bad_field
    FROM ({TYPED_ELEMENTS})
), tallies AS (
    SELECT run_date, plate, attempt, count(*) AS dated_records,
        arg_min(bad_field || ' at ' || pos, pos) AS first_fault
    FROM elements GROUP BY ALL
), verdicts AS MATERIALIZED (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(list) <> 'ARRAY' THEN 'bad_body'
        WHEN list IS NULL THEN 'empty'
        WHEN first_fault IS NOT NULL THEN 'bad_record'
        ELSE 'ok' END AS verdict
    FROM ({RECORD_LISTS}) LEFT JOIN tallies USING (run_date, plate, attempt)
), accepted AS (
    SELECT DISTINCT ON (run_date, plate) run_date, plate, attempt, verdict, dated_records
    FROM verdicts WHERE attempt IN (1, 2, 3) AND verdict IN ('ok', 'empty') ORDER BY run_date, plate, attempt
), accepted_records AS (
    SELECT run_date, plate, pos, record_date, {METRIC_LIST} FROM elements JOIN accepted USING (run_date, plate, attempt)
)"""

VALIDATE_RESPONSES = f"""
WITH {CLASSIFIED_LOG}
SELECT run_date, plate, attempt, verdict, CASE
    WHEN verdict = 'http_error' THEN coalesce('status ' || http_status, 'no answer')
    WHEN verdict = 'empty' THEN 'no records'
    WHEN verdict = 'bad_record' THEN 'unreadable ' || first_fault
    WHEN verdict = 'ok' THEN coalesce(dated_records, 0) || ' dated records'
    WHEN document IS NULL THEN 'the body is not valid JSON'
    WHEN json_type(document) <> 'OBJECT' THEN 'the body is not a JSON object'
    ELSE 'the record list is not an array' END AS detail
FROM verdicts"""

NORMALIZE_RECORDS = f"""
WITH {CLASSIFIED_LOG}
SELECT run_date, plate, attempt, pos, record_date, {METRIC_LIST}
FROM elements JOIN verdicts USING (run_date, plate, attempt) WHERE verdict = 'ok'"""

FETCH_OUTCOMES = f"""
WITH {CLASSIFIED_LOG}
SELECT run_date, plate, coalesce(a.verdict, 'failed') AS outcome, a.attempt AS accepted_attempt,
    coalesce(a.dated_records, 0) AS dated_records,
    arg_max(v.verdict, v.attempt) FILTER (v.attempt >= 1 AND v.attempt < coalesce(a.attempt, 4)) AS last_failure
FROM verdicts v LEFT JOIN accepted a USING (run_date, plate) GROUP BY ALL"""

QUARANTINE_BAD_RECORDS = f"""
WITH {CLASSIFIED_LOG}
SELECT run_date, plate, attempt, pos, bad_field, list_length, element::VARCHAR AS raw_element
FROM elements JOIN verdicts USING (run_date, plate, attempt) WHERE verdict = 'bad_record' AND bad_field IS NOT NULL"""

RECOVER_REJECTED_RECORDS = f"""
WITH {CLASSIFIED_LOG}
SELECT run_date, plate, pos, attempt, bare_array, record_date, {METRIC_LIST}
FROM elements ANTI JOIN accepted USING (run_date, plate)
WHERE attempt IN (1, 2, 3) AND bad_field IS NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_date, plate)"""

PAYLOAD_FIELD_PROFILE = f"""
WITH named AS (
    SELECT *, unnest(json_keys(element)) AS member_name, unnest(json_extract(element, '$.*')) AS member
    FROM ({LIST_ELEMENTS}) WHERE NOT bare_array AND json_type(element) = 'OBJECT'
), profile AS (
    SELECT run_date, member_name,
        {json_type_name_sql("member")} AS json_type,
        count(*) AS occurrences, count(*) FILTER ({is_truthy_sql("member")}) AS truthy_values,
            count(DISTINCT plate) AS plates
    FROM named GROUP BY ALL
)
SELECT *, list_contains({DEFAULT_RESPONSE_RULES.known_members}, member_name) AS recognised,
    min(run_date) OVER (PARTITION BY member_name) AS first_run
FROM profile"""

RESTATED_DAYS = f"""
WITH {CLASSIFIED_LOG}, good_runs AS (
    SELECT plate, run_date, date_trunc('month', run_date - 1)::DATE AS first_day FROM accepted WHERE verdict = 'ok'
), pairs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY plate, first_day ORDER BY run_date) AS previous_run FROM good_runs
), days AS (
    SELECT *, unnest(range(first_day, previous_run, INTERVAL 1 DAY))::DATE AS record_date FROM pairs
), versions AS (
    FROM accepted_records QUALIFY pos = max(pos) OVER (PARTITION BY run_date, plate, record_date)
)
SELECT d.plate, d.run_date, d.record_date, previous_run,
    CASE WHEN o.pos IS NULL THEN 'late' WHEN n.pos IS NULL THEN 'withdrawn' ELSE 'corrected' END AS change_type,
    o.distance_km AS old_distance_km, n.distance_km AS new_distance_km,
    o.fuel_total AS old_fuel_total, n.fuel_total AS new_fuel_total
FROM days d
LEFT JOIN versions o ON o.plate = d.plate AND o.record_date = d.record_date AND o.run_date = previous_run
LEFT JOIN versions n ON n.plate = d.plate AND n.record_date = d.record_date AND n.run_date = d.run_date
WHERE o.distance_km IS DISTINCT FROM n.distance_km OR o.fuel_total IS DISTINCT FROM n.fuel_total"""

STALE_HISTORY_ROWS = f"""
WITH {CLASSIFIED_LOG}, checked AS (
    SELECT plate, record_date, distance_km, fuel_total, max(run_date) AS run_date
    FROM telemetry_history JOIN accepted USING (plate)
    WHERE source = '{SOURCE_TAG}' AND verdict = 'ok'
        AND record_date BETWEEN date_trunc('month', run_date - 1) AND run_date - 1
    GROUP BY ALL
), answered AS (
    SELECT run_date, plate, record_date, bool_or({HAS_ACTIVITY}) AS moving FROM accepted_records GROUP BY ALL
)
SELECT plate, record_date, run_date, if(moving IS NULL, 'absent', 'zeroed') AS reason, distance_km, fuel_total
FROM checked LEFT JOIN answered USING (run_date, plate, record_date) WHERE moving IS NOT TRUE"""

RETRY_EFFECTIVENESS = f"""
SELECT verdict, if(verdict = 'bad_record', 'a malformed record', detail) AS failure, count(*) AS failures,
    count(*) FILTER (accepted_attempt = attempt + 1) AS settled_next,
    count(*) FILTER (outcome <> 'failed') AS settled_eventually, settled_eventually / failures AS recovery_rate
FROM ({VALIDATE_RESPONSES}) JOIN ({FETCH_OUTCOMES}) USING (run_date, plate)
WHERE attempt IN (1, 2) AND (outcome = 'failed' OR attempt < accepted_attempt) GROUP BY verdict, failure"""
