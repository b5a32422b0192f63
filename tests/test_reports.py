"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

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
from tests.crafted import (
    LOOKUP_TABLES,
    make_response_body,
    make_fact,
    registry,
    make_response,
)
from tests.support import (
    INF,
    NAN,
    as_dicts,
    assert_same_rows,
    at,
    day,
    values,
    write_tables,
)

ACTIVE = 1
INACTIVE = 3
SOLD = 4
UNLABELLED = 5
WORKSHOP = 6
UNKNOWN = 99


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a plan on the given tables and compares the named columns with expected rows."""

    def assert_plan_output(plan, columns, expected, **tables):
        actual_df = plan(
            spark, write_tables(tmp_path, **LOOKUP_TABLES | tables)
        ).select(*columns.split())
        assert_same_rows(
            actual_df,
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
        )

    return assert_plan_output


def jan(day_number):
    return day("2024-01-01") + timedelta(day_number - 1)


def make_status_log(*entries):
    """Build status history rows from (plate, status, timestamp) tuples, with sequence numbers in input order."""
    return [
        (seq, plate, status_id, ts and at(ts))
        for seq, (plate, status_id, ts) in enumerate(entries)
    ]


def make_reading(
    reading_id, reading_ts, odometer_m, fuel_ml=None, speed_kmh=None, plate="A"
):
    return (
        reading_id,
        plate,
        reading_ts and at(reading_ts),
        at("2024-01-09"),
        odometer_m,
        fuel_ml,
        speed_kmh,
    )


def test_daily_rollup_splits_at_midnight_and_breaks_ties_by_id(check):
    rows = [
        make_reading(2, "2024-01-05 00:00", 2000, None, 40.0),
        *[make_reading(1, "2024-01-05 00:00", 1000, 500, 80.0)] * 2,
        make_reading(3, "2024-01-05 12:00", 400, 2500, NAN),
        make_reading(4, "2024-01-05 23:59:59.999999", None, None, 0.0),
        make_reading(5, "2024-01-06 00:00", 9000, None, -1.0),
        make_reading(6, None, 1),
        make_reading(7, "2024-01-05 10:00", 1, plate="  "),
    ]
    expected = [(jan(5), 4, -0.6, 2.0, 60.0, 0.4), (jan(6), 1, 0.0, None, None, 9.0)]
    columns = "record_date readings distance_km fuel_total avg_speed odometer"
    check(readings.daily_rollup, columns, expected, tracker_readings=rows)


def test_tracker_health_counts_faults_once_for_redelivered_readings(check):
    rows = [
        make_reading(1, "2024-01-09", 1, 1, 0.0),
        *[make_reading(2, "2024-01-10", 0, 1, NAN)] * 3,
        make_reading(3, "2000-01-01", 1, None, 255.0),
        make_reading(4, None, None, 1, 50.0),
    ]
    columns = "readings redelivered undated future late no_odometer no_fuel bad_speed"
    check(
        readings.tracker_health,
        columns,
        [(4, 2, 1, 1, 1, 2, 1, 2)],
        tracker_readings=rows,
    )


STATUS_CHANGE_LOG = make_status_log(
    ("A", ACTIVE, "2023-12-31 12:00"),
    ("A", SOLD, "2024-01-01"),
    ("A", ACTIVE, "2024-01-01"),
    ("A", UNKNOWN, "2024-01-01 06:00"),
    ("A", WORKSHOP, "2024-01-02"),
    ("A", ACTIVE, "2024-01-03 12:00"),
    ("A", WORKSHOP, "2024-01-06"),
    ("A", UNLABELLED, "2024-01-31 23:59:59.5"),
    ("A", SOLD, None),
    (" ", SOLD, "2024-01-01"),
)


def test_intervals_merge_repeated_statuses_and_break_ties_by_seq(check):
    timestamps = [
        "2023-12-31 12:00",
        "2024-01-02",
        "2024-01-03 12:00",
        "2024-01-06",
        "2024-01-31 23:59:59.5",
    ]
    start_times = list(map(at, timestamps))
    statuses = [ACTIVE, WORKSHOP, ACTIVE, WORKSHOP, UNLABELLED]
    expected = zip(
        start_times,
        [*start_times[1:], None],
        statuses,
        [True, False, True, False, False],
    )
    check(
        status.status_intervals,
        "valid_from valid_to status_id reads_active",
        expected,
        status_history=STATUS_CHANGE_LOG,
    )


def test_transitions_report_duration_of_preceding_interval(check):
    last_visit_hours = 26 * 24 - 0.5 / 3600
    expected = [
        (ACTIVE, WORKSHOP, 2, 1, 1.0, 48.0, 48.0),
        (WORKSHOP, ACTIVE, 1, 1, 0.5, 36.0, 36.0),
        (WORKSHOP, UNLABELLED, 1, 1, 0.5, last_visit_hours, last_visit_hours),
    ]
    columns = (
        "from_status_id to_status_id transitions plates share mean_hours median_hours"
    )
    check(
        status.status_transitions, columns, expected, status_history=STATUS_CHANGE_LOG
    )


def test_time_in_status_is_split_at_month_boundary(check):
    expected = [
        (day("2023-12-01"), ACTIVE, 12.0, 1),
        (jan(1), ACTIVE, 84.0, 2),
        (jan(1), WORKSHOP, 660.0, 2),
    ]
    check(
        status.monthly_time_in_status,
        "month_start status_id hours spells",
        expected,
        status_history=STATUS_CHANGE_LOG[:7],
    )


def test_usage_includes_workshop_release_date_and_excludes_next_visit_date(check):
    facts = [
        *(make_fact("A", jan(n)) for n in (2, 3, 5, 6, 31)),
        make_fact("A", jan(4), distance_km=2000.5),
    ]
    expected = [(at("2024-01-06"), 2, 200.0), (None, 1, 100.0)]
    columns = "next_visit_at driven_days distance_km"
    check(
        status.usage_between_workshop_visits,
        columns,
        expected,
        status_history=STATUS_CHANGE_LOG,
        telemetry_history=facts,
    )


def test_driving_while_not_active_uses_status_as_of_last_whole_second_of_day(check):
    entries = make_status_log(
        ("A", ACTIVE, "2024-01-01 23:59:59.5"),
        ("A", INACTIVE, "2024-01-03 23:59:59"),
        ("A", UNLABELLED, "2024-01-04"),
    )
    expected = [
        (jan(1), "no_status"),
        (jan(3), "inactive_label"),
        (jan(4), "not_active"),
    ]
    facts = [
        *(make_fact("A", jan(n)) for n in range(1, 5)),
        make_fact("A", jan(5), distance_km=INF),
    ]
    tables = {"status_history": entries, "telemetry_history": facts}
    check(status.driving_while_not_active, "record_date finding", expected, **tables)


def test_sort_history_puts_latest_entry_first_per_plate(spark, tmp_path):
    entries = make_status_log(
        ("B", 1, "2024-01-02"),
        ("A", 1, "2024-01-03"),
        ("A", 1, "2024-01-01"),
        ("A", 4, "2024-01-03"),
    )
    sorted_df = steps.sort_history(
        spark, write_tables(tmp_path, status_history=entries, **LOOKUP_TABLES)
    )
    assert [row["seq"] for row in as_dicts(sorted_df)] == [3, 1, 2, 0]


def test_restatements_are_limited_to_previous_run_window_in_same_month(check):
    api_responses = [
        make_response(
            "A",
            make_response_body(d1=10, d2=20, d3=30, d4="NaN", d11=1),
            run_date="2024-01-11",
        ),
        make_response("A", "<html>", run_date="2024-01-15"),
        make_response(
            "A", make_response_body(d1=99, d01=10, d2=25, d4="NaN", d10=0, d11=2)
        ),
        make_response("A", make_response_body(d1=1), run_date="2024-02-02"),
    ]
    expected = [
        (jan(2), "corrected", 20.0, 25.0),
        (jan(3), "withdrawn", 30.0, None),
        (jan(10), "late", None, 0.0),
    ]
    columns = "previous_run record_date change_type old_distance_km new_distance_km"
    check(
        responses.restated_days,
        columns,
        [(jan(11), *row) for row in expected],
        api_responses=api_responses,
    )


def test_stale_rows_are_determined_by_latest_successful_run_covering_date(check):
    stored_rows = [
        *(make_fact("A", jan(n), source="PROVIDER_A") for n in (1, 2, 20, 21)),
        make_fact("A", jan(3)),
    ]
    api_responses = [
        make_response("A", make_response_body(d2=5), run_date="2024-01-11"),
        make_response("A", make_response_body(d1=5, d2=0)),
    ]
    expected = [(jan(2), "zeroed"), (jan(20), "absent")]
    check(
        responses.stale_history_rows,
        "record_date reason",
        expected,
        telemetry_history=stored_rows,
        api_responses=api_responses,
    )


def test_change_feed_reports_net_change_per_load(check):
    writes = [
        (10, make_fact("A", jan(5), distance_km=1.0)),
        (10, make_fact("A", jan(5), score=NAN, vehicle_group="KEPT ANYWAY")),
        (10, make_fact("B", jan(5))),
        (13, make_fact("A", jan(5), score=NAN, brand=None, distance_km=7.0)),
        (13, make_fact("B", jan(5), distance_km=0.0, fuel_total=NAN)),
    ]
    pending_rows = [
        row | {"write_seq": seq, "load_date": jan(load_day)}
        for seq, (load_day, row) in enumerate(writes)
    ]
    expected = [
        (jan(10), "A", 2, "unchanged", "", 100.0, 100.0),
        (jan(10), "B", 1, "insert", None, None, 100.0),
        (jan(13), "A", 1, "update", "brand,distance_km", 100.0, 7.0),
    ]
    columns = "load_date plate writes change_type changed_columns old_distance_km new_distance_km"
    stored_rows = [make_fact("A", jan(5), score=NAN)]
    check(
        history.history_change_feed,
        columns,
        expected,
        pending_facts=pending_rows,
        telemetry_history=stored_rows,
    )


def test_odometer_continuity_has_five_km_tolerance(check):
    odometers = [1000.0, 1105.0, 0.0, 1210.001, 1305.0, 1304.0]
    facts = [
        make_fact("A", jan(n), odometer=odometer)
        for n, odometer in enumerate(odometers, 1)
    ]
    expected = [
        (jan(4), jan(2), "unrecorded_distance"),
        (jan(5), jan(4), "distance_too_high"),
        (jan(6), jan(5), "rollback"),
    ]
    check(
        history.odometer_continuity,
        "record_date previous_date finding",
        expected,
        telemetry_history=facts,
    )


def test_idle_period_requires_three_days_and_may_be_ongoing(check):
    facts = [
        *(make_fact("A", jan(n)) for n in (-1, 3, 6)),
        make_fact("B", jan(9), distance_km=NAN, fuel_total=0.0),
    ]
    expected = [(jan(0), jan(2), 3, False), (jan(7), jan(9), 3, True)]
    check(
        usage.idle_spells,
        "first_day last_day idle_days ongoing",
        expected,
        telemetry_history=facts,
    )


def test_rolling_windows_use_calendar_days(check):
    facts = [make_fact("A", jan(n)) for n in (1, 7, 8, 30, 31)]
    expected = [
        (jan(1), 1, 1),
        (jan(7), 2, 2),
        (jan(8), 2, 3),
        (jan(30), 1, 4),
        (jan(31), 2, 4),
    ]
    check(
        usage.rolling_vehicle_metrics,
        "record_date days_7 days_30",
        expected,
        telemetry_history=facts,
    )


def test_month_to_date_is_compared_with_same_days_of_previous_month(check):
    facts = [
        make_fact("A", date_str)
        for date_str in (
            "2023-12-09",
            "2023-12-10",
            "2024-01-01",
            "2024-01-09",
            "2024-01-10",
        )
    ]
    expected = [("A", 2, 1, 2.0, 1.0), ("B", 1, 0, None, None)]
    columns = "plate current_days previous_days km_ratio efficiency_ratio"
    check(
        usage.month_to_date_comparison,
        columns,
        expected,
        telemetry_history=[*facts, make_fact("B", jan(2))],
    )


def test_equally_efficient_vehicles_share_a_rank(check):
    facts = [
        make_fact(plate, jan(5), fuel_total=litres)
        for plate, litres in zip("ABC", (25.0, 25.0, 50.0))
    ]
    expected = [("A", 1, 3.0), ("B", 1, 3.0), ("C", 3, 3.0)]
    check(
        usage.fuel_efficiency_ranking,
        "plate efficiency_rank group_km_per_litre",
        expected,
        telemetry_history=facts,
    )


SOLD_ON_THE_15TH = registry("A", "B") | {
    "status_history": make_status_log(
        ("A", ACTIVE, "2023-12-01"),
        ("B", ACTIVE, "2023-12-01"),
        ("B", SOLD, "2024-01-15"),
    )
}
UNSYNCED_COLUMNS = "plate first_day last_day reason is_final"


def test_vehicle_sold_mid_month_leaves_fleet_with_incomplete_month(check):
    api_responses = [
        make_response("A", {}, run_date=run_date)
        for run_date in ("2024-01-11", "2024-01-21")
    ]
    columns = "run_date plate change_type month_cut_short"
    expected = [(jan(21), "B", "left", True)]
    check(
        fleet.fleet_changes_between_runs,
        columns,
        expected,
        api_responses=api_responses,
        **SOLD_ON_THE_15TH,
    )


def test_missed_closing_run_leaves_rest_of_month_unsynced(check):
    api_responses = [
        make_response(plate, {}, run_date=run_date)
        for plate in "AB"
        for run_date in ("2024-01-11", "2024-01-21")
    ]
    api_responses.append(make_response("A", "<html>", run_date="2024-02-02"))
    expected = [
        ("A", jan(21), jan(31), "run_missed", True),
        ("A", jan(32), jan(32), "requests_failed", False),
        ("B", jan(11), jan(31), "left_fleet", True),
    ]
    check(
        sync.unsynced_days,
        UNSYNCED_COLUMNS,
        expected,
        api_responses=api_responses,
        **SOLD_ON_THE_15TH,
    )


def test_month_without_runs_is_entirely_unsynced(check):
    api_responses = [
        make_response("A", {}, run_date=run_date)
        for run_date in ("2024-01-01", "2024-02-02")
    ]
    expected = [("A", jan(1), jan(31), "run_missed", True)]
    check(
        sync.unsynced_days,
        UNSYNCED_COLUMNS,
        expected,
        api_responses=api_responses,
        **registry("A"),
    )


def test_wasted_requests_flags_non_fleet_already_resolved_and_over_limit(check):
    api_responses = [
        make_response("A", None),
        *(make_response("A", {}, attempt) for attempt in (2, 2, 3, 4)),
        make_response("X", {}),
    ]
    expected = [
        ("needed", 2),
        ("after_settled", 1),
        ("over_limit", 1),
        ("not_in_fleet", 1),
    ]
    check(
        sync.wasted_requests,
        "finding requests",
        expected,
        api_responses=api_responses,
        **registry("A"),
    )


def test_retry_effectiveness_counts_only_failures_with_attempts_remaining(check):
    failed_responses = [
        make_response(plate, None, n, http_status=500)
        for plate, n in zip("AABBB", (1, 2, 1, 2, 3))
    ]
    columns = "failure failures settled_next settled_eventually"
    expected = [("status 500", 4, 1, 2)]
    check(
        responses.retry_effectiveness,
        columns,
        expected,
        api_responses=[*failed_responses, make_response("A", {}, 3)],
    )


def test_utilisation_counts_only_days_in_fleet(check):
    tables = registry("A") | {
        "status_history": make_status_log(
            ("A", ACTIVE, "2024-01-02"), ("A", SOLD, "2024-01-06")
        )
    }
    facts = [make_fact("A", jan(n)) for n in (1, 2, 6)]
    columns = "available_days working_days utilisation"
    check(
        fleet.fleet_utilisation,
        columns,
        [(4, 1, 0.25)],
        telemetry_history=facts,
        **tables,
    )


def test_misspelt_plates_match_only_case_or_whitespace_variants_across_tables(check):
    api_responses = [
        make_response(plate, {}) for plate in ("A1", "a1", "a1", "A-1", "B1")
    ]
    expected = [
        ("api_responses", "a1", 2, "A1"),
        ("telemetry_history", " A\t1", 1, "A1"),
    ]
    tables = registry("A1") | {
        "api_responses": api_responses,
        "telemetry_history": [make_fact(" A\t1", jan(5))],
    }
    check(
        fleet.misspelt_plates,
        "table_name plate lost_rows registered_as",
        expected,
        **tables,
    )


def test_dates_are_formatted_as_iso_and_day_month_year(check):
    api_responses = [make_response("A", {"records": [{"date": "2024-1-5"}]})]
    expected = [(2024, 1, "2024-01-05", "05/01/2024")]
    check(
        steps.date_parts,
        "year month iso_text day_month_year",
        expected,
        api_responses=api_responses,
    )


def test_backfill_returns_inserted_rows_and_reads_only_affected_partitions(
    spark, tmp_path
):
    reading_rows = [
        make_reading(n * 100 + hour, f"2024-01-0{n} {hour}:00", hour * 1000, hour)
        for n in (5, 6)
        for hour in (10, 19)
    ]
    stored_rows = [make_fact("A", jan(5)), make_fact("A", "2023-06-01")]
    tables_dir = write_tables(
        tmp_path / "tables",
        tracker_readings=reading_rows,
        telemetry_history=stored_rows,
        **registry("A"),
    )
    backfilled_df = history.backfill_from_readings(
        spark, tables_dir, output=str(tmp_path)
    )
    assert values(backfilled_df, "record_date", "source", "distance_km") == [
        (jan(6), "TRACKER", 9.0)
    ]

    for file in tmp_path.glob("history/year=2023/month=6/*.parquet"):
        file.write_text("would fail if it were read")
    assert history.backfill_from_readings(
        spark, tables_dir, output=str(tmp_path)
    ).isEmpty()
