"""DuckDB SQL equivalents of the plans in `haulbook.plans.readings`."""

from haulbook.plans.status_sql import HAS_PLATE
from haulbook.plans.usage_sql import is_positive_sql

VALID_READINGS = f"SELECT DISTINCT * FROM tracker_readings WHERE {HAS_PLATE} AND reading_ts IS NOT NULL"


def _counter_value_sql(agg_func: str, column: str) -> str:
    return f"{agg_func}({column} ORDER BY reading_ts, reading_id) FILTER ({column} IS NOT NULL)"


DISTANCE_AND_FUEL = f"""
({_counter_value_sql("last", "odometer_m")} - {_counter_value_sql("first", "odometer_m")}) / 1000 AS distance_km,
({_counter_value_sql("last", "fuel_ml")} - {_counter_value_sql("first", "fuel_ml")}) / 1000 AS fuel_total"""

DAILY_ROLLUP = f"""
SELECT plate, reading_ts::DATE AS record_date, count(*) AS readings, {DISTANCE_AND_FUEL},
    avg(speed_kmh) FILTER ({is_positive_sql("speed_kmh")}) AS avg_speed, {_counter_value_sql("last", "odometer_m")} / 1000 AS odometer
FROM ({VALID_READINGS}) GROUP BY ALL"""

FLOODING_TRACKERS = f"""
SELECT received_at::DATE AS received_date, plate,
    (sum(count(*)) OVER (PARTITION BY received_date))::BIGINT AS day_rows, count(*) AS estimated_rows
FROM tracker_readings WHERE {HAS_PLATE} GROUP BY received_date, plate QUALIFY estimated_rows > 0.02 * day_rows"""

TRACKER_HEALTH = f"""
SELECT plate, count(DISTINCT reading_id) AS readings, count(*) - readings AS redelivered,
    count(DISTINCT reading_id) FILTER (reading_ts IS NULL) AS undated,
    count(DISTINCT reading_id) FILTER (reading_ts - received_at > INTERVAL 5 MINUTE) AS future,
    count(DISTINCT reading_id) FILTER (received_at - reading_ts > INTERVAL 24 HOUR) AS late,
    count(DISTINCT reading_id) FILTER (odometer_m IS NULL OR odometer_m <= 0) AS no_odometer,
    count(DISTINCT reading_id) FILTER (fuel_ml IS NULL) AS no_fuel,
    count(DISTINCT reading_id) FILTER ((speed_kmh BETWEEN 0 AND 180) IS NOT TRUE) AS bad_speed,
    max(received_at) AS last_heard_at
FROM tracker_readings WHERE {HAS_PLATE} GROUP BY plate"""
