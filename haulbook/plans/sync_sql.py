"""DuckDB SQL equivalents of `haulbook.plans.sync`."""

from haulbook.plans.defaults import CLOSING_RUN_DATE, RUN_DATE, SOURCE_TAG
from haulbook.plans.fleet_sql import RUN_CUTOFF_DAYS, fleet_as_of_sql
from haulbook.plans.history_sql import HISTORY_COLUMNS, upsert_sql
from haulbook.plans.responses_sql import CLASSIFIED_LOG
from haulbook.plans.usage_sql import HAS_ACTIVITY

_ALL_FLEETS = (
    f"SELECT *, as_of + 1 AS run_date FROM ({fleet_as_of_sql(RUN_CUTOFF_DAYS)})"
)
_DEFAULT_CUTOFF_DAY = f"SELECT DATE '{RUN_DATE}' - 1 AS as_of"
RUN_FLEET = (
    f"SELECT *, as_of + 1 AS run_date FROM ({fleet_as_of_sql(_DEFAULT_CUTOFF_DAY)})"
)

RUN_WINDOWS = """
SELECT DISTINCT run_date, date_trunc('month', run_date - 1)::TIMESTAMP AS window_start,
    run_date - INTERVAL 1 SECOND AS window_end
FROM api_responses"""

FACTS_OF_ALL_RUNS = f"""
WITH {CLASSIFIED_LOG}, facts AS (
    SELECT *, '{SOURCE_TAG}' AS source, year(record_date)::INT AS year, month(record_date)::INT AS month
    FROM ({_ALL_FLEETS}) JOIN accepted_records USING (run_date, plate)
)
SELECT {HISTORY_COLUMNS}, pos, run_date FROM facts"""

FACTS_OF_DEFAULT_RUN = f"FROM ({FACTS_OF_ALL_RUNS}) WHERE run_date = DATE '{RUN_DATE}'"

DAILY_TELEMETRY = f"SELECT * EXCLUDE (run_date) FROM ({FACTS_OF_DEFAULT_RUN})"

SYNC_MONTH_TO_DATE = upsert_sql(DAILY_TELEMETRY, "pos")

SYNC_SUCCESSIVE_RUNS = upsert_sql(FACTS_OF_ALL_RUNS, "run_date, pos")

SYNC_CLOSING_RUN = upsert_sql(
    f"FROM ({FACTS_OF_ALL_RUNS}) WHERE run_date = DATE '{CLOSING_RUN_DATE}'", "pos"
)

CONSOLIDATED_HISTORY = upsert_sql(
    f"""SELECT {HISTORY_COLUMNS}, run_date AS written_on, false AS is_load, pos FROM ({FACTS_OF_ALL_RUNS})
    UNION ALL SELECT {HISTORY_COLUMNS}, load_date, true, write_seq FROM pending_facts""",
    "written_on, is_load, pos",
)

SYNC_RUN_COUNTS = f"""
WITH {CLASSIFIED_LOG}, plates AS (
    SELECT run_date, plate, verdict, count(pos) AS dated, count(pos) FILTER ({HAS_ACTIVITY}) AS submitted
    FROM ({_ALL_FLEETS}) LEFT JOIN accepted USING (run_date, plate) LEFT JOIN accepted_records USING (run_date, plate)
    GROUP BY ALL
)
SELECT run_date, window_start, window_end, count(plate) AS active_vehicles,
    count(plate) FILTER (verdict = 'ok') AS ok_plates, count(plate) FILTER (verdict = 'empty') AS empty_plates,
    count(plate) FILTER (verdict IS NULL) AS failed_plates,
    coalesce(sum(dated), 0)::BIGINT AS dated_records, coalesce(sum(submitted), 0)::BIGINT AS submitted_rows
FROM ({RUN_WINDOWS}) LEFT JOIN plates USING (run_date) GROUP BY ALL"""

FETCH_WITH_RETRIES = f"""
WITH {CLASSIFIED_LOG}, requests AS (
    SELECT run_date, plate, as_of, coalesce(attempt, 3) AS final, unnest(generate_series(1, final))::INT AS request
    FROM ({RUN_FLEET}) LEFT JOIN accepted USING (run_date, plate)
)
SELECT r.plate, request AS attempt, strftime(as_of, '%Y-%m-01 00:00:00') AS start_date,
    strftime(as_of, '%Y-%m-%d 23:59:59') AS end_date, 'DAY' AS group_by,
    http_status, body, coalesce(verdict, 'http_error') AS verdict, request = final AS is_last
FROM requests r LEFT JOIN verdicts v ON v.run_date = r.run_date AND v.plate = r.plate AND v.attempt = request"""

TELEMETRY_COVERAGE = f"""
WITH {CLASSIFIED_LOG}, answered AS (
    SELECT run_date, plate, record_date, bool_or({HAS_ACTIVITY}) AS moving FROM accepted_records GROUP BY ALL
), asked AS (
    SELECT *, unnest(generate_series(date_trunc('month', as_of), as_of, INTERVAL 1 DAY))::DATE AS record_date
    FROM ({RUN_FLEET}) LEFT JOIN accepted USING (run_date, plate)
        LEFT JOIN (SELECT run_date, plate, count(*) AS days FROM answered GROUP BY ALL) USING (run_date, plate)
)
SELECT plate, vehicle_group, coalesce(verdict, 'failed') AS outcome,
    count(*) FILTER (moving)::INT AS moving_days, count(*) FILTER (NOT moving)::INT AS idle_days,
    count(*) FILTER (moving IS NULL)::INT AS missing_days,
    min(record_date) FILTER (moving IS NULL) AS first_missing, max(record_date) FILTER (moving IS NULL) AS last_missing,
    (coalesce(max(days), 0) - count(moving))::INT AS outside_days
FROM asked LEFT JOIN answered USING (run_date, plate, record_date) GROUP BY ALL"""

_EXPECTED_RUNS = """
SELECT run_date FROM api_responses UNION
SELECT day FROM (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day FROM api_responses
) WHERE dayofmonth(day) = 1"""
_EXPECTED_RUN_FLEETS = f"SELECT *, as_of + 1 AS run_date FROM ({fleet_as_of_sql(f'SELECT run_date - 1 AS as_of FROM ({_EXPECTED_RUNS})')})"

UNSYNCED_DAYS = f"""
WITH {CLASSIFIED_LOG}, runs AS (
    SELECT run_date, date_trunc('month', run_date - 1)::DATE AS month_start,
        max(run_date) OVER (PARTITION BY month_start) AS last_run,
        date_trunc('month', max(run_date) OVER ()) > month_start AS is_final,
        run_date IN (SELECT run_date FROM api_responses) AS was_run
    FROM ({_EXPECTED_RUNS})
)
SELECT plate, coalesce(max(run_date) FILTER (verdict IS NOT NULL), month_start) AS first_day, last_run - 1 AS last_day,
    CASE WHEN max(run_date) < last_run THEN 'left_fleet' WHEN arg_max(was_run, run_date) THEN 'requests_failed'
        ELSE 'run_missed' END AS reason, is_final
FROM ({_EXPECTED_RUN_FLEETS}) JOIN runs USING (run_date) LEFT JOIN accepted USING (run_date, plate)
GROUP BY plate, month_start, last_run, is_final HAVING first_day < last_run"""

WASTED_REQUESTS = f"""
WITH {CLASSIFIED_LOG}
SELECT run_date, CASE WHEN fleet IS NULL THEN 'not_in_fleet' WHEN v.attempt NOT IN (1, 2, 3) THEN 'over_limit'
        WHEN v.attempt > a.attempt THEN 'after_settled' ELSE 'needed' END AS finding,
    count(*) AS requests, count(DISTINCT plate) AS plates, coalesce(sum(elapsed_ms), 0)::BIGINT AS elapsed_ms
FROM verdicts v LEFT JOIN accepted a USING (run_date, plate) LEFT JOIN ({_ALL_FLEETS}) USING (run_date, plate)
GROUP BY ALL"""
