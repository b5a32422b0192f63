"""DuckDB SQL equivalents of the `haulbook.plans.streams` outputs after all input is processed.

The two jobs that upsert into the history produce the same table as their batch counterparts and reuse their SQL.
"""

from haulbook.plans.fleet_sql import ACTIVE_FLEET
from haulbook.plans.readings_sql import DAILY_ROLLUP, DISTANCE_AND_FUEL, VALID_READINGS
from haulbook.plans.status_sql import VALID_ENTRIES, IS_ACTIVE_STATUS

CURRENT_STATUS = f"""
SELECT plate, seq, status_id, status, status_ts, {IS_ACTIVE_STATUS} AS reads_active,
    count(*) OVER (PARTITION BY plate) AS entries
FROM ({VALID_ENTRIES}) QUALIFY row_number() OVER (PARTITION BY plate ORDER BY status_ts DESC, seq DESC) = 1"""

ROUTED_READINGS = """
SELECT DISTINCT reading_id, plate, reading_ts, received_at, CASE
    WHEN plate IS NULL OR trim(plate, ' ') = '' THEN 'no_plate'
    WHEN reading_ts IS NULL THEN 'no_time'
    WHEN epoch_us(reading_ts) - epoch_us(received_at) > 300e6 THEN 'future'
    WHEN epoch_us(received_at) - epoch_us(reading_ts) > 86400e6 THEN 'late'
    ELSE 'accepted' END AS route
FROM tracker_readings"""

FLEET_DAILY_ROLLUP = f"""
SELECT plate, record_date, vehicle_group, readings, distance_km, fuel_total, avg_speed, odometer
FROM ({DAILY_ROLLUP}) JOIN ({ACTIVE_FLEET}) USING (plate)"""

TRIP_SESSIONS = f"""
WITH gaps AS (
    SELECT *, reading_ts - lag(reading_ts) OVER (PARTITION BY plate ORDER BY reading_ts, reading_id) AS gap
    FROM ({VALID_READINGS})
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY plate ORDER BY reading_ts, reading_id) AS trip
    FROM gaps
)
SELECT plate, min(reading_ts) AS trip_start, max(reading_ts) AS trip_end, count(*) AS readings, {DISTANCE_AND_FUEL}
FROM numbered GROUP BY plate, trip"""

REQUEST_HEALTH = """
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS requests,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status = 401) AS unauthorized, failures / requests AS failure_rate,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM windows GROUP BY window_start"""
