"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from haulbook.operators.skew import BROADCAST_BYTES
from haulbook.plans import (
    fleet,
    history,
    readings,
    responses,
    status,
    steps,
    sync,
    usage,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scan(table_name, physical_plan):
    (line,) = (
        line for line in physical_plan.splitlines() if f"{table_name}.parquet" in line
    )
    return line


def count_hash_shuffles(physical_plan):
    return physical_plan.count("Exchange hashpartitioning")


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Disable Spark's automatic size-based broadcast joins to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


EXPECTED_SHUFFLES = {
    responses.validate_responses: 1,
    responses.normalize_records: 1,
    responses.fetch_outcomes: 1,
    responses.recover_rejected_records: 1,
    responses.restated_days: 2,
    fleet.active_fleet: 3,
    fleet.fleet_exclusion_reasons: 3,
    status.status_intervals: 1,
    status.monthly_time_in_status: 1,
    status.driving_while_not_active: 2,
    status.usage_between_workshop_visits: 2,
    steps.upsert: 2,
    history.history_quality_profile: 1,
    history.odometer_daily_fill: 1,
    usage.monthly_vehicle_summary: 1,
    usage.rolling_vehicle_metrics: 1,
    usage.fuel_outlier_days: 1,
    readings.daily_rollup: 1,
    readings.odometer_glitch_filter: 1,
}


@pytest.mark.parametrize("plan", EXPECTED_SHUFFLES, ids=lambda plan: plan.__name__)
def test_plan_runs_in_jvm_with_expected_shuffle_count(spark, sample, plan):
    physical_plan = get_physical_plan(plan(spark, sample))
    assert count_hash_shuffles(physical_plan) == EXPECTED_SHUFFLES[plan]
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas|SinglePartition", physical_plan
    )


@pytest.mark.parametrize(
    "plan",
    [
        responses.normalize_records,
        responses.restated_days,
        steps.drop_undated,
        sync.telemetry_coverage,
    ],
)
def test_response_body_is_parsed_once(spark, sample, plan):
    assert get_physical_plan(plan(spark, sample)).count("parseJson") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    physical_plan = get_physical_plan(sync.telemetry_coverage(spark, sample))
    assert "LessThanOrEqual(status_ts,2024-01-20T23:59:59)" in find_table_scan(
        "status_history", physical_plan
    )
    assert "EqualTo(modality,FROTA)" in find_table_scan(
        "vehicle_modality", physical_plan
    )
    assert "EqualTo(run_date,2024-01-21)" in find_table_scan(
        "api_responses", physical_plan
    )
    assert "fetched_at" not in find_table_scan("api_responses", physical_plan)


def test_lookups_are_broadcast_only_below_size_threshold(spark, sample, settings):
    assert (
        get_physical_plan(fleet.active_fleet(spark, sample)).count("BroadcastExchange")
        == 5
    )
    settings({BROADCAST_BYTES[0]: "0"})
    assert "Broadcast" not in get_physical_plan(fleet.active_fleet(spark, sample))
