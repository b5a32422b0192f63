"""DuckDB SQL equivalents of `haulbook.plans.steps`, for steps not covered by other modules."""

from haulbook.plans.defaults import AS_OF, SOURCE_TAG
from haulbook.plans.fleet_sql import (
    ACTIVE_FLEET,
    DEFAULT_DAY,
    statuses_as_of_sql,
    vehicles_as_of_sql,
)
from haulbook.plans.history_sql import HISTORY_COLUMNS, upsert_sql
from haulbook.plans.responses_sql import (
    FETCH_OUTCOMES,
    LIST_ELEMENTS,
    METRIC_LIST,
    RECORD_LISTS,
    TYPED_ELEMENTS,
    is_truthy_sql,
    json_type_name_sql,
)
from haulbook.plans.status_sql import HAS_PLATE, VALID_ENTRIES, IS_ACTIVE_STATUS
from haulbook.plans.sync_sql import DAILY_TELEMETRY, RUN_FLEET, SYNC_MONTH_TO_DATE
from haulbook.plans.usage_sql import HAS_ACTIVITY
from haulbook.rules import FIELD_ALIASES

_UNTIL_CUTOFF = f"status_ts <= TIMESTAMP '{AS_OF} 23:59:59'"
_ELEMENT_KEY = "run_date, plate, attempt, pos"
_DATED_OBJECTS = f"FROM ({TYPED_ELEMENTS}) WHERE is_object"

VEHICLES_WITH_PLATE = f"FROM vehicle WHERE {HAS_PLATE}"

VEHICLE_MAKES = """
SELECT plate, brand, model FROM vehicle JOIN vehicle_brand USING (brand_id) JOIN vehicle_model USING (model_id)"""

VEHICLE_GROUPS = """
SELECT plate, body_type_id, description AS vehicle_group
FROM vehicle JOIN body_type USING (body_type_id) JOIN vehicle_group USING (group_id)"""

NON_TRAILERS = f"FROM ({VEHICLE_GROUPS}) WHERE NOT contains(vehicle_group, 'REBOQUE')"

OWN_PLATES = "SELECT DISTINCT plate, modality AS fleet FROM vehicle_modality WHERE modality = 'FROTA'"

LOG_UNTIL_CUTOFF = f"FROM status_history WHERE {_UNTIL_CUTOFF}"

_ENTRY_COLUMNS = "plate, status_ts, seq, status_id"
_NEWEST_FIRST = "ORDER BY plate, status_ts DESC, seq DESC"

SORTED_ENTRIES = f"SELECT status_id, * EXCLUDE (status_id) FROM ({VALID_ENTRIES}) WHERE {_UNTIL_CUTOFF} {_NEWEST_FIRST}"

LATEST_LOG_ROWS = f"SELECT DISTINCT ON (plate) {_ENTRY_COLUMNS} FROM ({LOG_UNTIL_CUTOFF}) {_NEWEST_FIRST}"

STATUS_AT_CUTOFF = (
    f"SELECT {_ENTRY_COLUMNS}, status FROM ({statuses_as_of_sql(DEFAULT_DAY)})"
)

ACTIVE_AT_CUTOFF = f"FROM ({STATUS_AT_CUTOFF}) WHERE {IS_ACTIVE_STATUS}"

VEHICLES_WITH_STATUS = (
    f"SELECT * EXCLUDE (as_of) FROM ({vehicles_as_of_sql(DEFAULT_DAY)})"
)

FLEET_CONSTANTS = (
    f"SELECT plate, fleet, traction, '{SOURCE_TAG}' AS source FROM ({ACTIVE_FLEET})"
)

FIRST_RESPONSES = f"""
SELECT DISTINCT run_date, plate, attempt, http_status, body
FROM (SELECT *, 1 AS attempt FROM ({RUN_FLEET})) LEFT JOIN api_responses USING (run_date, plate, attempt)"""

ENVELOPES = f"""
SELECT run_date, plate, attempt,
    CASE WHEN json_type(document) NOT IN ('OBJECT', 'ARRAY') THEN 'scalar' ELSE lower(json_type(document)) END AS shape,
    if(json_type(list) = 'ARRAY', json_array_length(list)::INT, NULL) AS list_length
FROM ({RECORD_LISTS}) WHERE http_status = 200"""

ELEMENT_TYPES = f"SELECT {_ELEMENT_KEY}, {json_type_name_sql('element')} AS json_type FROM ({LIST_ELEMENTS})"


def _first_truthy_name_sql(aliases: tuple[str, ...]) -> str:
    conditions = {
        alias: is_truthy_sql(f"json_extract(element, '$.{alias}')") for alias in aliases
    }
    return f"CASE {' '.join(f'WHEN {condition} THEN {alias!r}' for alias, condition in conditions.items())} END"


SELECTED_FIELD_NAMES = f"""
SELECT {_ELEMENT_KEY}, {", ".join(f"{_first_truthy_name_sql(aliases)} AS {field}_from" for field, aliases in FIELD_ALIASES)}
FROM ({LIST_ELEMENTS}) WHERE json_type(element) = 'OBJECT'"""

PARSED_DATES = f"""
SELECT {_ELEMENT_KEY}, json_extract_string(sent_record_date, '$') AS sent_date, record_date {_DATED_OBJECTS}"""

RAW_DATES = f"SELECT * EXCLUDE (record_date) FROM ({PARSED_DATES})"

RECORDS_PER_DAY = f"""
SELECT record_date, count(*) AS records, year(record_date)::INT AS year, month(record_date)::INT AS month,
    strftime(record_date, '%Y-%m-%d') AS iso_text, strftime(record_date, '%d/%m/%Y') AS day_month_year
FROM ({PARSED_DATES}) GROUP BY record_date"""

PARSED_METRICS = f"SELECT {_ELEMENT_KEY}, {METRIC_LIST} {_DATED_OBJECTS}"

DISTANCES_IN_KM = f"""
SELECT {_ELEMENT_KEY}, distance_km AS sent_distance, distance_km / if(distance_km > 100000, 1000, 1) AS distance_km
FROM ({PARSED_METRICS})"""

FLEET_OUTCOMES = f"""
SELECT run_date, plate, coalesce(outcome, 'failed') AS outcome, accepted_attempt,
    coalesce(dated_records, 0) AS dated_records, last_failure
FROM ({RUN_FLEET}) LEFT JOIN ({FETCH_OUTCOMES}) USING (run_date, plate)"""

SUBMITTED_BATCH = (
    f"SELECT {HISTORY_COLUMNS} FROM ({DAILY_TELEMETRY}) WHERE {HAS_ACTIVITY}"
)

REPORTED_COUNTS = f"""
SELECT (SELECT count(*) FROM ({RUN_FLEET})) AS active_vehicles, count(*) AS submitted_rows FROM ({SUBMITTED_BATCH})"""

PENDING_WITH_ACTIVITY = f"FROM pending_facts WHERE {HAS_ACTIVITY}"

NET_PENDING_WRITES = upsert_sql(
    "FROM pending_facts", "load_date, write_seq", "FROM telemetry_history WHERE false"
)

REWRITTEN_MONTHS = (
    f"FROM ({SYNC_MONTH_TO_DATE}) SEMI JOIN ({SUBMITTED_BATCH}) USING (year, month)"
)
