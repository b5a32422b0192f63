"""DuckDB SQL equivalents of the `haulbook.plans.models` outputs that do not depend on a fitted model."""

from haulbook.plans.defaults import AS_OF, FORECAST_START, HOLDOUT_START
from haulbook.plans.status_sql import STATUS_INTERVALS
from haulbook.plans.usage_sql import DRIVEN_DAYS, is_positive_sql

_SWEEPS = ", ".join(f"""
    vehicles_{sweep} AS (
        SELECT plate, count(*) AS driven_days, avg(y) AS raw, avg(y - effect) AS effect
        FROM days JOIN days_{sweep - 1} USING (record_date) GROUP BY plate
    ), days_{sweep} AS (
        SELECT record_date, avg(y - effect) AS effect FROM days JOIN vehicles_{sweep} USING (plate) GROUP BY record_date
    )""" for sweep in range(1, 11))

VEHICLE_DAY_EFFICIENCY_EFFECTS = f"""
WITH days AS MATERIALIZED (
    SELECT plate, record_date, ln(distance_km / fuel_total) AS y FROM ({DRIVEN_DAYS})
), days_0 AS (
    SELECT DISTINCT record_date, 0 AS effect FROM days
), {_SWEEPS}
SELECT plate, driven_days, exp(raw) AS raw_km_per_litre, exp(effect) AS adjusted_km_per_litre FROM vehicles_10"""

STATUS_MIX_PROJECTION = f"""
WITH RECURSIVE calendar AS (
    SELECT *,
        unnest(generate_series(valid_from::DATE, least(valid_to::DATE, DATE '{AS_OF}'), INTERVAL 1 DAY))::DATE AS day
    FROM ({STATUS_INTERVALS})
), states AS MATERIALIZED (
    SELECT plate, day, status_id FROM calendar
    WHERE valid_from <= day + TIME '23:59:59' AND (valid_to IS NULL OR valid_to > day + TIME '23:59:59')
), seen AS MATERIALIZED (
    SELECT a.status_id AS origin, b.status_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.status_id) AS chance
    FROM states a JOIN states b ON a.plate = b.plate AND a.day + 1 = b.day GROUP BY a.status_id, b.status_id
), mixes AS (
    SELECT 0 AS days_ahead, status_id, count(*)::DOUBLE AS vehicles
    FROM states WHERE day = DATE '{AS_OF}' GROUP BY status_id
    UNION ALL
    SELECT days_ahead + 1, coalesce(target, status_id), sum(vehicles * coalesce(chance, 1))
    FROM mixes LEFT JOIN seen ON origin = status_id WHERE days_ahead < 90 GROUP BY ALL
)
SELECT days_ahead, status_id, coalesce(vehicles, 0) AS expected_vehicles
FROM (SELECT unnest(range(91))::INT AS days_ahead, status_id FROM vehicle_status)
LEFT JOIN mixes USING (days_ahead, status_id)"""

FUEL_BASELINES = f"""
WITH training AS (
    FROM ({DRIVEN_DAYS}) WHERE record_date < DATE '{HOLDOUT_START}'
), rates AS (
    SELECT vehicle_group, sum(fuel_total) / sum(distance_km) AS rate FROM training GROUP BY ALL
)
SELECT plate, record_date, fuel_total,
    distance_km * coalesce(rate, (SELECT sum(fuel_total) / sum(distance_km) FROM training)) AS baseline_fuel
FROM ({DRIVEN_DAYS}) d LEFT JOIN rates r ON d.vehicle_group IS NOT DISTINCT FROM r.vehicle_group
WHERE record_date >= DATE '{HOLDOUT_START}'"""

SCORE_ROW_KINDS = f"""
SELECT plate, record_date, if({is_positive_sql("score")}, 'holdout', 'missing') AS row_kind,
    if({is_positive_sql("score")}, score, NULL) AS score
FROM ({DRIVEN_DAYS}) WHERE row_kind = 'missing' OR record_date >= DATE '{HOLDOUT_START}'"""

USAGE_FEATURES = f"""
SELECT plate, avg(distance_km) AS mean_km, count(*) / (max(record_date) - min(record_date) + 1) AS usage_share,
    avg((isodow(record_date) >= 6)::INT) AS weekend_share, sum(distance_km) / sum(fuel_total) AS km_per_litre
FROM ({DRIVEN_DAYS}) GROUP BY plate HAVING count(*) >= 10"""

FORECAST_BASELINES = f"""
WITH days AS (
    SELECT plate, record_date AS forecast_date, distance_km FROM telemetry_history
    WHERE distance_km > 0 AND distance_km <= 2000
), week AS (
    SELECT plate, sum(distance_km) / 28 AS baseline_km, DATE '{FORECAST_START}' + unnest(range(7))::INT AS day FROM days
    WHERE DATE '{FORECAST_START}' - forecast_date BETWEEN 1 AND 28 GROUP BY plate
)
SELECT w.plate, day AS forecast_date, coalesce(distance_km, 0) AS actual_km, baseline_km
FROM week w LEFT JOIN days d ON w.plate = d.plate AND day = d.forecast_date"""

WORKSHOP_OUTCOMES = f"""
SELECT DISTINCT plate, EXISTS (
    FROM status_history s JOIN vehicle_status USING (status_id)
    WHERE s.plate = h.plate AND status = 'EM MANUTENÇÃO' AND status_ts::DATE - DATE '{HOLDOUT_START}' BETWEEN 0 AND 13
) AS entered_workshop
FROM telemetry_history h WHERE DATE '{HOLDOUT_START}' - record_date BETWEEN 1 AND 14"""
