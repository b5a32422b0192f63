"""Compare the parallel glitch filter with a sequential reference implementation over each plate's readings."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from haulbook.operators.odometer import filter_glitches
from haulbook.plans.inputs import read_readings
from haulbook.plans.readings import odometer_glitch_filter
from haulbook.plans.readings_sql import VALID_READINGS
from tests.support import (
    FORCE_SKEW_SPLIT_CONFIG,
    assert_same_rows,
    at,
    make_df,
    query_tables,
    values,
    write_tables,
)


def filter_readings_sequentially(tables_dir):
    readings_sql = f"FROM ({VALID_READINGS}) WHERE odometer_m IS NOT NULL ORDER BY reading_ts, reading_id"
    anchors = {}
    consecutive_rejections = Counter()
    daily_totals = defaultdict(Counter)
    for reading in query_tables(tables_dir, readings_sql).to_pylist():
        plate = reading["plate"]
        totals = daily_totals[plate, reading["reading_ts"].date()]
        anchor = anchors.get(plate, reading)
        delta_m = reading["odometer_m"] - anchor["odometer_m"]
        if (
            0
            <= delta_m
            <= 100
            + 50
            * ((reading["reading_ts"] - anchor["reading_ts"]) // timedelta(seconds=1))
        ):
            totals.update(accepted=1, metres=delta_m)
        elif consecutive_rejections[plate] == 2:
            totals.update(resets=1)
        else:
            totals.update(rejected=1)
            consecutive_rejections[plate] += 1
            continue
        anchors[plate], consecutive_rejections[plate] = reading, 0
    return [
        {
            "plate": plate,
            "record_date": record_date,
            "distance_km": totals["metres"] / 1000,
        }
        | {name: totals[name] for name in ("accepted", "rejected", "resets")}
        for (plate, record_date), totals in daily_totals.items()
    ]


def test_rejects_spike_and_detects_odometer_reset(spark):
    odometer_values = [5000, 6000, 9_000_000, 7000, 10, 500, 1000, 1500]
    start = at("2024-01-05 10:00")
    rows = [
        (n, "A", start + timedelta(minutes=n), start, value, None, None)
        for n, value in enumerate(odometer_values)
    ]
    daily_df = filter_glitches(make_df(spark, "tracker_readings", rows))
    assert values(daily_df, "accepted", "rejected", "resets", "distance_km") == [
        (4, 3, 1, 2.5)
    ]


def test_matches_sequential_reference(spark, tables):
    assert_same_rows(
        odometer_glitch_filter(spark, tables), filter_readings_sequentially(tables)
    )


@pytest.mark.parametrize("fault_rate", [0.1, 0.9])
def test_state_carries_across_blocks_slices_and_days(
    spark, settings, tmp_path, fault_rate
):
    rng, start = random.Random(3), at("2023-03-11")
    rows = []
    for plate, interval_minutes in {
        "dense": 2,
        "sparse": 1000,
        **{f"short {n}": 700 for n in range(20)},
    }.items():
        for n in range(8 if plate.startswith("short") else 1500):
            odometer_m = rng.randrange(10**9) if rng.random() < fault_rate else 900 * n
            rows.append(
                (
                    len(rows),
                    plate,
                    start + timedelta(minutes=interval_minutes * n),
                    start,
                    odometer_m,
                    None,
                    None,
                )
            )
    tables_dir = write_tables(tmp_path, tracker_readings=rows + rows[::5])
    settings(FORCE_SKEW_SPLIT_CONFIG)
    assert_same_rows(
        filter_glitches(read_readings(spark, tables_dir), block_size=7),
        filter_readings_sequentially(tables_dir),
    )
