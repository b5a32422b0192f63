"""DuckDB SQL equivalents of the plans in `haulbook.plans.history`."""

from haulbook.plans.defaults import HISTORY_END, READINGS_START, TRACKER_TAG
from haulbook.plans.fleet_sql import fleet_as_of_sql
from haulbook.plans.readings_sql import DAILY_ROLLUP
from haulbook.plans.usage_sql import (
    HAS_ACTIVITY,
    finite_sum_sql,
    is_positive_sql,
    monthly_summary_sql,
)
from haulbook.schemas import HISTORY, METRIC_COLUMNS, UPDATED_COLUMNS

HISTORY_COLUMNS = ", ".join(HISTORY.names)


def upsert_sql(
    batch_query: str, order_by: str, target_query: str = "FROM telemetry_history"
) -> str:
    """Build a query for the result of upserting ``batch_query`` into ``target_query``.

    Only batch rows with activity are applied, in ``order_by`` order.
    """
    columns = ", ".join(
        f"{'newest' if name in UPDATED_COLUMNS else 'oldest'}.{name}"
        for name in HISTORY.names
    )
    return f"""
    WITH writes AS MATERIALIZED (
        SELECT {HISTORY_COLUMNS}, 0 AS turn FROM ({target_query})
        UNION ALL
        SELECT {HISTORY_COLUMNS}, row_number() OVER (ORDER BY {order_by}) FROM ({batch_query}) WHERE {HAS_ACTIVITY}
    )
    SELECT {columns}
    FROM (FROM writes QUALIFY turn = min(turn) OVER (PARTITION BY plate, record_date)) oldest
    JOIN (FROM writes QUALIFY turn = max(turn) OVER (PARTITION BY plate, record_date)) newest
    USING (plate, record_date)"""


SAVE_HISTORY = upsert_sql("FROM pending_facts", "load_date, write_seq")

_MONTH_TOTALS = f"""
SELECT year, month, count(*) AS stored_rows, count(DISTINCT plate) AS plates,
    min(record_date) AS first_day, max(record_date) AS last_day,
    {finite_sum_sql("distance_km")} AS distance_km, {finite_sum_sql("fuel_total")} AS fuel_total"""

MONTH_CONTROL_TOTALS = f"{_MONTH_TOTALS} FROM telemetry_history GROUP BY ALL"

COMPACTED_TOTALS = f"""
SELECT * EXCLUDE (first_day, last_day), stored_rows AS rows_on_storage
FROM ({_MONTH_TOTALS} FROM ({SAVE_HISTORY}) GROUP BY ALL)"""

_CHANGED_COLUMNS = ", ".join(
    f"if(b.{name} IS DISTINCT FROM a.{name}, '{name}', NULL)"
    for name in UPDATED_COLUMNS
)

HISTORY_CHANGE_FEED = f"""
WITH loads AS (
    SELECT load_date, count(*) OVER load AS writes, {HISTORY_COLUMNS} FROM pending_facts WHERE {HAS_ACTIVITY}
    WINDOW load AS (PARTITION BY load_date, plate, record_date) QUALIFY write_seq = max(write_seq) OVER load
), states AS (
    FROM loads UNION ALL SELECT DATE '0001-01-01', 0, {HISTORY_COLUMNS} FROM telemetry_history
), compared AS (
    SELECT a.*, b.distance_km AS old_distance_km,
        if(b.plate IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns
    FROM loads a ASOF LEFT JOIN states b
        ON a.plate = b.plate AND a.record_date = b.record_date AND a.load_date > b.load_date
)
SELECT load_date, plate, record_date, writes,
    CASE WHEN changed_columns IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged'
        ELSE 'update' END AS change_type,
    changed_columns, old_distance_km, distance_km AS new_distance_km
FROM compared"""

MONTHLY_SUMMARY_REFRESH = monthly_summary_sql(SAVE_HISTORY)

HISTORY_QUALITY_PROFILE = f"""
SELECT source, year, month, metric,
    count(*) FILTER (x IS NULL) AS null_values, count(*) FILTER (NOT isfinite(x)) AS nonfinite_values,
    count(*) FILTER (isfinite(x) AND x < 0) AS negative_values, count(*) FILTER (x = 0) AS zero_values,
    count(*) FILTER ({is_positive_sql("x")}) AS positive_values, min(x) FILTER ({is_positive_sql("x")}) AS min_positive,
    avg(x) FILTER ({is_positive_sql("x")}) AS mean_positive, max(x) FILTER ({is_positive_sql("x")}) AS max_positive
FROM telemetry_history UNPIVOT INCLUDE NULLS (x FOR metric IN ({", ".join(METRIC_COLUMNS)})) GROUP BY ALL"""

ODOMETER_CONTINUITY = f"""
WITH steps AS (
    SELECT plate, record_date, lag(record_date) OVER days AS previous_date,
        odometer - lag(odometer) OVER days AS odometer_step, distance_km
    FROM telemetry_history WHERE {is_positive_sql("odometer")} AND isfinite(distance_km)
    WINDOW days AS (PARTITION BY plate ORDER BY record_date)
)
SELECT *, CASE WHEN odometer_step < 0 THEN 'rollback'
    WHEN round(odometer_step - distance_km, 3) > 5 THEN 'unrecorded_distance'
    WHEN round(odometer_step - distance_km, 3) < -5 THEN 'distance_too_high' END AS finding
FROM steps WHERE finding IS NOT NULL"""

ODOMETER_DAILY_FILL = f"""
WITH observations AS (
    FROM telemetry_history WHERE {is_positive_sql("odometer")}
), calendar AS (
    SELECT plate, unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM observations GROUP BY plate
)
SELECT c.plate, calendar_date, odometer, record_date AS observed_on, (calendar_date - record_date)::INT AS age_days
FROM calendar c ASOF JOIN observations o ON c.plate = o.plate AND calendar_date >= record_date"""

DISTANCE_UNIT_REPAIR = f"""
SELECT plate, record_date, distance_km, distance_km / 1000 AS rescaled_km,
    if({is_positive_sql("fuel_total")} AND {is_positive_sql("onboard_avg")}, fuel_total * onboard_avg, NULL) AS expected_km,
    coalesce(rescaled_km BETWEEN expected_km / 2 AND expected_km * 2, false) AS confirmed
FROM telemetry_history WHERE distance_km > 2000 AND distance_km <= 100000"""

READINGS_HISTORY_RECONCILIATION = f"""
WITH rolled AS ({DAILY_ROLLUP})
SELECT plate, record_date, r.distance_km AS readings_km, h.distance_km AS history_km,
    CASE WHEN h.year IS NULL THEN 'only_readings' WHEN r.readings IS NULL THEN 'only_history'
        WHEN (isfinite(readings_km) AND isfinite(history_km)) IS NOT TRUE THEN 'unknown'
        WHEN round(abs(readings_km - history_km), 3) <= 5 THEN 'match' ELSE 'mismatch' END AS verdict
FROM rolled r FULL JOIN telemetry_history h USING (plate, record_date)
WHERE record_date BETWEEN DATE '{READINGS_START}' AND DATE '{HISTORY_END}' AND plate IN (SELECT plate FROM rolled)"""

_LAST_DAY = f"SELECT DATE '{HISTORY_END}' AS as_of"

BACKFILL_FROM_READINGS = f"""
WITH days AS (
    SELECT * REPLACE (coalesce(avg_speed, 0) AS avg_speed), '{TRACKER_TAG}' AS source, 0::DOUBLE AS score,
        0::DOUBLE AS onboard_avg, year(record_date)::INT AS year, month(record_date)::INT AS month
    FROM ({DAILY_ROLLUP}) JOIN ({fleet_as_of_sql(_LAST_DAY)}) USING (plate)
        ANTI JOIN telemetry_history USING (plate, record_date)
    WHERE record_date BETWEEN DATE '{READINGS_START}' AND as_of
)
SELECT {HISTORY_COLUMNS} FROM days WHERE distance_km > 0 AND distance_km <= 2000 AND fuel_total > 0"""
