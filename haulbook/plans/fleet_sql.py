"""DuckDB reference queries for `haulbook.plans.fleet`."""

from datetime import date

from haulbook.plans.defaults import (
    AS_OF,
    HISTORY_END,
    HISTORY_START,
    MONTH_END,
    REGISTRY_START,
)
from haulbook.plans.status_sql import HAS_PLATE, VALID_ENTRIES, IS_ACTIVE_STATUS
from haulbook.plans.usage_sql import HAS_ACTIVITY
from haulbook.schemas import PLATE_TABLES

ELIGIBLE_VEHICLES = f"""
SELECT DISTINCT ON (plate) plate, brand, model, modality AS fleet, description AS vehicle_group
FROM vehicle JOIN vehicle_modality USING (plate) JOIN vehicle_brand USING (brand_id) JOIN vehicle_model USING (model_id)
    JOIN body_type USING (body_type_id) JOIN vehicle_group USING (group_id)
WHERE {HAS_PLATE} AND modality = 'FROTA' AND NOT contains(description, 'REBOQUE')
ORDER BY plate, brand_id, model_id, body_type_id"""


def statuses_as_of_sql(days_sql: str) -> str:
    """Build a query for each plate's latest entry on every ``as_of`` date returned by ``days_sql``."""
    return f"""
    SELECT DISTINCT ON (as_of, plate) *
    FROM ({days_sql}) JOIN ({VALID_ENTRIES}) ON status_ts <= as_of + TIME '23:59:59'
    ORDER BY as_of, plate, status_ts DESC, seq DESC"""


def vehicles_as_of_sql(days_sql: str) -> str:
    """Build a query for the eligible vehicles and their status on every ``as_of`` date returned by ``days_sql``."""
    return f"SELECT v.*, status, status_ts, as_of FROM ({ELIGIBLE_VEHICLES}) v JOIN ({statuses_as_of_sql(days_sql)}) USING (plate)"


def fleet_as_of_sql(days_sql: str) -> str:
    """Build a query for the active fleet on every ``as_of`` date returned by ``days_sql``."""
    return f"SELECT *, 'NÃO INFORMADO' AS traction FROM ({vehicles_as_of_sql(days_sql)}) WHERE {IS_ACTIVE_STATUS}"


def _date_range_sql(first_day: date, last_day: date) -> str:
    return f"SELECT unnest(generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY))::DATE AS as_of"


DEFAULT_DAY = f"SELECT DATE '{AS_OF}' AS as_of"
RUN_CUTOFF_DAYS = "SELECT DISTINCT run_date - 1 AS as_of FROM api_responses"

ACTIVE_FLEET = f"SELECT * EXCLUDE (as_of) FROM ({fleet_as_of_sql(DEFAULT_DAY)})"

ACTIVE_FLEET_EXACT_STATUS = f"FROM ({ACTIVE_FLEET}) WHERE upper(status) = 'ATIVO'"

FLEET_EXCLUSION_REASONS = f"""
WITH judged AS (
    SELECT v.plate, CASE
        WHEN trim(v.plate, ' ') = '' THEN '01 blank_plate'
        WHEN NOT EXISTS (FROM vehicle_modality m WHERE m.plate = v.plate AND modality = 'FROTA') THEN '02 not_own_fleet'
        WHEN b.brand_id IS NULL THEN '03 unknown_brand'
        WHEN o.model_id IS NULL THEN '04 unknown_model'
        WHEN t.body_type_id IS NULL THEN '05 unknown_body_type'
        WHEN g.group_id IS NULL THEN '06 unknown_group'
        WHEN description IS NULL THEN '07 unnamed_group'
        WHEN contains(description, 'REBOQUE') THEN '08 trailer'
        WHEN s.plate IS NULL THEN '09 no_status'
        WHEN NOT {IS_ACTIVE_STATUS} THEN '10 status_not_active'
        ELSE '11 active' END AS ranked_reason
    FROM vehicle v
    LEFT JOIN vehicle_brand b ON b.brand_id = v.brand_id
    LEFT JOIN vehicle_model o ON o.model_id = v.model_id
    LEFT JOIN body_type t ON t.body_type_id = v.body_type_id
    LEFT JOIN vehicle_group g ON g.group_id = t.group_id
    LEFT JOIN ({statuses_as_of_sql(DEFAULT_DAY)}) s ON s.plate = v.plate
)
SELECT plate, max(ranked_reason)[4:] AS reason, count(*) AS registry_rows
FROM judged WHERE plate IS NOT NULL GROUP BY plate"""


def _not_exists_sql(table: str, key: str) -> str:
    return f"NOT EXISTS (FROM {table} o WHERE o.{key} = t.{key})"


_INTEGRITY_CHECKS = (
    ("blank_plate", "vehicle", "plate IS NULL OR trim(plate, ' ') = ''"),
    (
        "repeated_plate",
        "vehicle",
        "(SELECT count(*) FROM vehicle o WHERE o.plate = t.plate) > 1",
    ),
    ("unknown_brand", "vehicle", _not_exists_sql("vehicle_brand", "brand_id")),
    ("unknown_model", "vehicle", _not_exists_sql("vehicle_model", "model_id")),
    ("unknown_body_type", "vehicle", _not_exists_sql("body_type", "body_type_id")),
    ("no_modality", "vehicle", _not_exists_sql("vehicle_modality", "plate")),
    ("no_history", "vehicle", _not_exists_sql("status_history", "plate")),
    ("unknown_group", "body_type", _not_exists_sql("vehicle_group", "group_id")),
    (
        "modality_conflict",
        "vehicle_modality",
        "(SELECT count(DISTINCT modality) FROM vehicle_modality o WHERE o.plate = t.plate) > 1",
    ),
    ("modality_unregistered", "vehicle_modality", _not_exists_sql("vehicle", "plate")),
    ("history_unregistered", "status_history", _not_exists_sql("vehicle", "plate")),
    (
        "unknown_status",
        "status_history",
        _not_exists_sql("vehicle_status", "status_id"),
    ),
    ("null_time", "status_history", "status_ts IS NULL"),
    (
        "tied_time",
        "status_history",
        "(SELECT count(*) FROM status_history o WHERE o.plate = t.plate AND o.status_ts = t.status_ts) > 1",
    ),
)

REGISTRY_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS bad_rows FROM {table} t"
    for name, table, failure_condition in _INTEGRITY_CHECKS
)

DAILY_FLEET_SIZE = f"""
SELECT as_of AS as_of_date, vehicle_group, count(*) AS vehicles,
    count(*) FILTER (upper(status) = 'ATIVO') AS strictly_active
FROM ({fleet_as_of_sql(_date_range_sql(REGISTRY_START, MONTH_END))}) GROUP BY ALL"""

FLEET_CHANGES_BETWEEN_RUNS = f"""
WITH runs AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS earlier FROM ({RUN_CUTOFF_DAYS})
), states AS (
    SELECT *, {IS_ACTIVE_STATUS} AS active FROM ({vehicles_as_of_sql(RUN_CUTOFF_DAYS)})
)
SELECT r.as_of + 1 AS run_date, s.plate, earlier + 1 AS previous_run, if(s.active, 'joined', 'left') AS change_type,
    s.status, s.status_ts, NOT s.active AND last_day(earlier) = last_day(r.as_of) AS month_cut_short
FROM runs r JOIN states s ON s.as_of = r.as_of LEFT JOIN states p ON p.as_of = earlier AND p.plate = s.plate
WHERE earlier IS NOT NULL AND s.active <> coalesce(p.active, false)"""

HISTORY_ATTRIBUTE_DRIFT = f"WITH active AS ({ACTIVE_FLEET}) " + " UNION ALL ".join(
    f"""
    SELECT plate, '{name}' AS attribute, h.{name} AS stored_value, a.{name} AS registry_value,
        count(*) AS stored_days, min(record_date) AS first_day, max(record_date) AS last_day
    FROM telemetry_history h JOIN active a USING (plate) WHERE h.{name} IS DISTINCT FROM a.{name} GROUP BY ALL"""
    for name in ("brand", "model", "fleet", "vehicle_group")
)

_PLATE_COUNTS_BY_TABLE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, plate, count(*) AS lost_rows FROM {name} GROUP BY plate"
    for name in PLATE_TABLES
)
_NORMALIZED_PLATE = r"upper(regexp_replace(plate, '[\t-\r\pZ]', '', 'g')) AS bare"

MISSPELT_PLATES = f"""
SELECT table_name, m.plate, lost_rows, min(v.plate) AS registered_as
FROM (SELECT *, {_NORMALIZED_PLATE} FROM ({_PLATE_COUNTS_BY_TABLE})) m JOIN (SELECT plate, {_NORMALIZED_PLATE} FROM vehicle) v USING (bare)
WHERE bare <> '' GROUP BY ALL HAVING NOT bool_or(m.plate = v.plate)"""

FLEET_UTILISATION = f"""
SELECT f.plate, date_trunc('month', as_of)::DATE AS month_start, f.vehicle_group, count(*)::INT AS available_days,
    count(*) FILTER ({HAS_ACTIVITY})::INT AS working_days, working_days / available_days AS utilisation
FROM ({fleet_as_of_sql(_date_range_sql(HISTORY_START, HISTORY_END))}) f
LEFT JOIN telemetry_history h ON h.plate = f.plate AND record_date = as_of
GROUP BY f.plate, month_start, f.vehicle_group"""
