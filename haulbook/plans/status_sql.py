"""DuckDB SQL equivalents of the plans in `haulbook.plans.status`."""

from haulbook.plans.defaults import AS_OF, CLOSING_RUN_DATE
from haulbook.plans.usage_sql import DRIVEN_DAYS

HAS_PLATE = "trim(plate, ' ') <> ''"
IS_ACTIVE_STATUS = "coalesce(contains(upper(status), 'ATIVO'), false)"

VALID_ENTRIES = f"""
SELECT seq, plate, status_id, status_ts, status
FROM status_history JOIN vehicle_status USING (status_id)
WHERE {HAS_PLATE} AND status_ts IS NOT NULL"""

STATUS_INTERVALS = f"""
WITH instants AS (
    FROM ({VALID_ENTRIES}) QUALIFY seq = max(seq) OVER (PARTITION BY plate, status_ts)
), changes AS (
    FROM instants QUALIFY status_id IS DISTINCT FROM lag(status_id) OVER (PARTITION BY plate ORDER BY status_ts)
)
SELECT plate, status_ts AS valid_from, lead(status_ts) OVER (PARTITION BY plate ORDER BY status_ts) AS valid_to,
    status_id, status, {IS_ACTIVE_STATUS} AS reads_active
FROM changes"""

ORDERED_STATUS_LOG = f"""
SELECT seq, row_number() OVER (ORDER BY plate, status_ts DESC, seq DESC) AS line_no, plate,
    row_number() OVER (PARTITION BY plate ORDER BY status_ts DESC, seq DESC) AS recency, status_ts, status
FROM ({VALID_ENTRIES})
WHERE status_ts <= TIMESTAMP '{AS_OF} 23:59:59'"""

MONTHLY_TIME_IN_STATUS = f"""
WITH cut AS (
    SELECT * REPLACE (least(valid_to, TIMESTAMP '{CLOSING_RUN_DATE}') AS valid_to) FROM ({STATUS_INTERVALS})
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', valid_from), valid_to, INTERVAL 1 MONTH)) AS month_start
    FROM cut
), pieces AS (
    SELECT *,
        epoch_us(least(valid_to, month_start + INTERVAL 1 MONTH)) - epoch_us(greatest(valid_from, month_start)) AS us
    FROM months
)
SELECT plate, month_start::DATE AS month_start, status_id, status, sum(us) / 3.6e9 AS hours, count(*) AS spells,
    sum(us) / sum(sum(us)) OVER (PARTITION BY plate, month_start) AS share
FROM pieces WHERE us > 0 GROUP BY plate, month_start, status_id, status"""

STATUS_TRANSITIONS = f"""
WITH intervals AS ({STATUS_INTERVALS}), moves AS (
    SELECT a.plate, a.status_id AS from_status_id, b.status_id AS to_status_id,
        (epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 3.6e9 AS hours
    FROM intervals a JOIN intervals b ON a.plate = b.plate AND a.valid_to = b.valid_from
)
SELECT from_status_id, to_status_id, count(*) AS transitions, count(DISTINCT plate) AS plates,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status_id) AS share,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM moves GROUP BY from_status_id, to_status_id"""

DRIVING_WHILE_NOT_ACTIVE = f"""
WITH matched AS (
    SELECT h.plate, record_date, distance_km, status, status_ts
    FROM telemetry_history h
    LEFT JOIN ({VALID_ENTRIES}) e ON h.plate = e.plate AND status_ts <= record_date + TIME '23:59:59'
    WHERE isfinite(distance_km) AND distance_km > 0
    QUALIFY row_number() OVER (PARTITION BY h.plate, record_date ORDER BY status_ts DESC, seq DESC) = 1
)
SELECT plate, record_date,
    CASE WHEN status_ts IS NULL THEN 'no_status' WHEN NOT {IS_ACTIVE_STATUS} THEN 'not_active'
        WHEN contains(upper(status), 'INATIVO') THEN 'inactive_label' END AS finding,
    distance_km, status, status_ts
FROM matched WHERE finding IS NOT NULL"""

USAGE_BETWEEN_WORKSHOP_VISITS = f"""
WITH visits AS (
    SELECT plate, valid_to AS released_at,
        lead(valid_from) OVER (PARTITION BY plate ORDER BY valid_from) AS next_visit_at
    FROM ({STATUS_INTERVALS}) WHERE status = 'EM MANUTENÇÃO'
)
SELECT v.plate, released_at, next_visit_at, count(record_date) AS driven_days,
    coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(fuel_total), 0) AS fuel_total
FROM visits v LEFT JOIN ({DRIVEN_DAYS}) d ON v.plate = d.plate AND record_date >= released_at::DATE
    AND record_date < coalesce(next_visit_at::DATE, DATE 'infinity')
WHERE released_at IS NOT NULL GROUP BY ALL"""
