"""Approximate aggregates must stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from haulbook.plans.fleet_sql import ACTIVE_FLEET
from haulbook.plans.readings import approx_speed_percentiles
from haulbook.plans.readings_sql import VALID_READINGS
from haulbook.plans.usage import approx_reporting_vehicles
from haulbook.plans.usage_sql import EXACT_REPORTING_VEHICLES
from tests.support import query_tables, values


def test_approx_vehicle_counts_are_within_five_percent(spark, tables):
    columns = ("source", "grain", "period_start", "vehicle_days", "vehicles")
    approx_rows = values(approx_reporting_vehicles(spark, tables), *columns)
    exact_rows = values(query_tables(tables, EXACT_REPORTING_VEHICLES), *columns)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert all(
        abs(approx[-1] - exact[-1]) <= max(2, 0.05 * exact[-1])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_approx_percentiles_are_observed_speeds_within_half_percent_rank_error(
    spark, tables
):
    speeds_sql = f"""
        SELECT vehicle_group, reading_ts::DATE AS record_date, list(speed_kmh ORDER BY speed_kmh) AS speeds
        FROM ({VALID_READINGS}) JOIN ({ACTIVE_FLEET}) USING (plate)
        WHERE isfinite(speed_kmh) AND speed_kmh > 0 GROUP BY ALL"""
    exact_rows = values(
        query_tables(tables, speeds_sql), "vehicle_group", "record_date", "speeds"
    )
    approx_df = approx_speed_percentiles(spark, tables)
    approx_rows = values(
        approx_df, "vehicle_group", "record_date", "readings", "p50", "p90", "p99"
    )
    assert [row[:3] for row in approx_rows] == [
        (group, day, len(speeds)) for group, day, speeds in exact_rows
    ]
    for (*_, speeds), row in zip(exact_rows, approx_rows):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in speeds
            assert bisect_left(speeds, estimate) <= (quantile + 0.005) * len(speeds) + 1
            assert (
                bisect_right(speeds, estimate) >= (quantile - 0.005) * len(speeds) - 1
            )
