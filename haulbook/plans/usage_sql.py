"""DuckDB SQL equivalents of `haulbook.plans.usage`."""

from haulbook.plans.defaults import HISTORY_RUN_DATE


def is_positive_sql(column: str) -> str:
    """Build a SQL predicate that checks whether ``column`` is finite and greater than 0."""
    return f"isfinite({column}) AND {column} > 0"


def finite_sum_sql(column: str) -> str:
    """Build a SQL expression that sums the finite values of ``column``, defaulting to 0."""
    return f"coalesce(sum({column}) FILTER (isfinite({column})), 0)"


def monthly_summary_sql(history_query: str) -> str:
    """Build a query that summarises the rows of ``history_query`` by plate and month."""
    has_distance_and_fuel = (
        f"{is_positive_sql('distance_km')} AND {is_positive_sql('fuel_total')}"
    )
    return f"""
    SELECT plate, year, month, count(*) AS stored_days,
        {finite_sum_sql("distance_km")} AS distance_km, {finite_sum_sql("fuel_total")} AS fuel_total,
        sum(distance_km) FILTER ({has_distance_and_fuel}) / sum(fuel_total) FILTER ({has_distance_and_fuel}) AS km_per_litre,
        avg(score) FILTER ({is_positive_sql("score")}) AS mean_score,
        arg_max(odometer, record_date) FILTER ({is_positive_sql("odometer")}) AS last_odometer
    FROM ({history_query}) GROUP BY ALL"""


HAS_ACTIVITY = "(distance_km > 0 AND NOT isnan(distance_km) OR fuel_total > 0 AND NOT isnan(fuel_total))"

DRIVEN_DAYS = f"FROM telemetry_history WHERE distance_km > 0 AND distance_km <= 2000 AND {is_positive_sql('fuel_total')}"

MONTHLY_VEHICLE_SUMMARY = monthly_summary_sql("FROM telemetry_history")

FLEET_SUBTOTALS = f"""
SELECT year, month, (3 - grouping(vehicle_group) - grouping(brand) - grouping(model))::INT AS depth,
    vehicle_group, brand, model, count(DISTINCT plate) AS vehicles, count(*) AS vehicle_days,
    sum(distance_km) AS distance_km, sum(fuel_total) AS fuel_total, sum(distance_km) / sum(fuel_total) AS km_per_litre
FROM ({DRIVEN_DAYS}) GROUP BY year, month, ROLLUP (vehicle_group, brand, model)"""

ROLLING_VEHICLE_METRICS = f"""
WITH driven AS ({DRIVEN_DAYS}), pairs AS (
    SELECT a.plate, a.record_date, b.distance_km AS km, b.fuel_total AS litres,
        b.record_date > a.record_date - 7 AS in_week
    FROM driven a JOIN driven b ON a.plate = b.plate AND b.record_date BETWEEN a.record_date - 29 AND a.record_date
)
SELECT plate, record_date, count(*) FILTER (in_week) AS days_7, sum(km) FILTER (in_week) AS distance_7,
    distance_7 / sum(litres) FILTER (in_week) AS km_per_litre_7,
    count(*) AS days_30, sum(km) AS distance_30, distance_30 / sum(litres) AS km_per_litre_30
FROM pairs GROUP BY plate, record_date"""

MONTH_TO_DATE_COMPARISON = f"""
WITH days AS (
    SELECT *, datediff('month', record_date, DATE '{HISTORY_RUN_DATE}' - 1) AS back FROM ({DRIVEN_DAYS})
    WHERE back IN (0, 1) AND day(record_date) <= day(DATE '{HISTORY_RUN_DATE}' - 1)
)
SELECT plate, count(*) FILTER (back = 0) AS current_days,
    sum(if(back = 0, distance_km, 0)) AS current_km, sum(if(back = 0, fuel_total, 0)) AS current_fuel,
    count(*) FILTER (back = 1) AS previous_days,
    sum(if(back = 1, distance_km, 0)) AS previous_km, sum(if(back = 1, fuel_total, 0)) AS previous_fuel,
    if(previous_days > 0, current_km / previous_km, NULL) AS km_ratio,
    if(least(current_days, previous_days) > 0, current_km / current_fuel / (previous_km / previous_fuel), NULL)
        AS efficiency_ratio
FROM days GROUP BY plate"""

IDLE_SPELLS = f"""
WITH working AS (
    SELECT plate, record_date AS day, (SELECT max(record_date) FROM telemetry_history) AS horizon
    FROM telemetry_history WHERE {HAS_ACTIVITY}
), calendar AS (
    SELECT plate, horizon, unnest(generate_series(min(day), horizon, INTERVAL 1 DAY))::DATE AS day
    FROM working GROUP BY plate, horizon
), idle AS (
    SELECT *, day - (row_number() OVER (PARTITION BY plate ORDER BY day))::INT AS spell
    FROM calendar ANTI JOIN working USING (plate, day)
)
SELECT plate, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS idle_days, bool_or(day = horizon) AS ongoing
FROM idle GROUP BY plate, spell HAVING count(*) >= 3"""

FUEL_EFFICIENCY_RANKING = f"""
WITH vehicles AS (
    SELECT year, month, vehicle_group, plate, sum(distance_km) AS km, sum(fuel_total) AS litres
    FROM ({DRIVEN_DAYS}) GROUP BY ALL
)
SELECT year, month, vehicle_group, plate, km / litres AS km_per_litre,
    sum(km) OVER peers / sum(litres) OVER peers AS group_km_per_litre, litres AS fuel_total,
    km / group_km_per_litre AS expected_fuel,
    (rank() OVER (peers ORDER BY round(km / litres, 9) DESC))::INT AS efficiency_rank
FROM vehicles WINDOW peers AS (PARTITION BY year, month, vehicle_group)"""

FUEL_OUTLIER_DAYS = f"""
WITH rates AS (
    SELECT plate, record_date, fuel_total / distance_km AS litres_per_km FROM ({DRIVEN_DAYS})
), usual AS (
    SELECT plate, median(litres_per_km) AS median_rate, mad(litres_per_km) AS median_deviation
    FROM rates GROUP BY plate HAVING count(*) >= 10 AND median_deviation >= 0.000001
)
SELECT *, (litres_per_km - median_rate) / median_deviation AS deviations
FROM rates JOIN usual USING (plate) WHERE deviations > 5"""

_BOTH_VARY = "count(DISTINCT score) > 1 AND count(DISTINCT efficiency) > 1"

SCORE_EFFICIENCY_BY_MODEL = f"""
SELECT vehicle_group, brand, model, count(*) AS vehicle_days, count(DISTINCT plate) AS vehicles,
    if({_BOTH_VARY}, corr(efficiency, score), NULL) AS correlation,
    if({_BOTH_VARY}, regr_slope(efficiency, score), NULL) AS km_per_litre_per_point,
    avg(onboard_avg / efficiency) AS onboard_ratio
FROM (SELECT *, distance_km / fuel_total AS efficiency FROM ({DRIVEN_DAYS}))
WHERE {is_positive_sql("score")} AND {is_positive_sql("onboard_avg")}
GROUP BY vehicle_group, brand, model HAVING count(*) >= 30"""

EXACT_REPORTING_VEHICLES = " UNION ALL ".join(
    f"""
    SELECT source, '{grain}' AS grain, {start_expr}::DATE AS period_start, count(*) AS vehicle_days,
        count(DISTINCT plate) AS vehicles
    FROM telemetry_history GROUP BY ALL"""
    for grain, start_expr in (
        ("day", "record_date"),
        ("week", "date_trunc('week', record_date)"),
        ("month", "date_trunc('month', record_date)"),
        ("all", "min(record_date)"),
    )
)
