"""Compute daily distance from raw odometer readings, handling spikes and resets.

Each reading is validated against the *anchor*, the last accepted reading. It is accepted if the odometer advanced no
faster than a vehicle can drive. The third consecutive failure is treated as a counter reset and becomes the anchor.

This is a sequential state machine, but its only state is the consecutive failure count: 0, 1 or 2, with the anchor
that many readings before the previous one. Any segment of readings can therefore be evaluated for all three initial
states, and the results merged in order. Readings are merged into blocks and blocks into days, in parallel and with
exact results, even when the feed is heavily skewed towards one tracker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    row_number,
)

from haulbook.operators.ordered import SLICE, OrderedGroups
from haulbook.operators.readings import READING_ORDER, filter_valid_readings
from haulbook.schemas import HISTORY_KEY

TOLERANCE_METRES = 100
MAX_METRES_PER_SECOND = 50
FAILURES_TO_RESET = 3

_STATES = range(FAILURES_TO_RESET)
_COUNTER_FIELDS = ("accepted", "rejected", "resets", "metres")


def _segment_result_sql(state: int, **counters: int | str) -> str:
    """Build SQL for a segment's result: its final state and counter increments."""
    return f"struct({state} AS state, {', '.join(f'bigint({counters.get(name, 0)}) AS {name}' for name in _COUNTER_FIELDS)})"


def _distance_delta_sql(reading_lag: int, anchor_lag: int) -> str:
    """Build SQL for the metres from an anchor to a reading at the given lags; null if the reading is not accepted."""
    delta_sql = f"try_subtract(metres_{reading_lag}, metres_{anchor_lag})"
    max_delta_sql = f"{TOLERANCE_METRES} + {MAX_METRES_PER_SECOND} * bigint(time_{reading_lag} - time_{anchor_lag})"
    return f"CASE WHEN metres_{anchor_lag} IS NULL THEN 0 WHEN {delta_sql} BETWEEN 0 AND {max_delta_sql} THEN {delta_sql} END"


def _build_segments(readings: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Group each partition of a plate's readings into segments, with a ``start`` and an outcome per initial state.

    Most readings are flagged ``plain``: the previous reading ends in state 0 regardless of its anchor, and they are
    accepted against it. They do not change the state, so a day's ``plain`` readings are summed into one segment.
    """
    previous_accepted = (
        f"{_distance_delta_sql(1, state + 2)} IS NOT NULL" for state in _STATES[:-1]
    )
    is_plain_sql = " AND ".join(
        [f"{_distance_delta_sql(0, 1)} IS NOT NULL", *previous_accepted]
    )
    position = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*READING_ORDER)
    )
    distance_sums = (
        expr(
            f"sum(if(plain, {_distance_delta_sql(0, 1)}, {_distance_delta_sql(0, state + 1)})) AS advance_{state}"
        )
        for state in _STATES
    )
    failure_outcomes = [
        *(_segment_result_sql(state, rejected=1) for state in _STATES[1:]),
        _segment_result_sql(0, resets=1),
    ]
    outcomes = (
        f"if(advance_{state} IS NULL, {failure_outcomes[state]}, {_segment_result_sql(0, accepted='readings', metres=f'advance_{state}')})"
        for state in _STATES
    )
    return (
        readings.withColumns({"position": position, "plain": expr(is_plain_sql)})
        .groupBy(
            *partition_keys, "record_date", expr("if(plain, 0, position) AS stretch")
        )
        .agg(
            count("*").alias("readings"),
            F.max("position").alias("start"),
            *distance_sums,
        )
        .withColumn("outcomes", expr(f"array({', '.join(outcomes)})"))
    )


def _merge_segments(segments: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge each key's consecutive segments into one."""
    counters_sql = ", ".join(
        f"done.{name} + next.outcomes[done.state].{name} AS {name}"
        for name in _COUNTER_FIELDS
    )
    merge_sql = f"(done, next) -> struct(next.outcomes[done.state].state AS state, {counters_sql})"
    outcomes_sql = ", ".join(
        f"aggregate(parts, {_segment_result_sql(state)}, {merge_sql})"
        for state in _STATES
    )
    grouped = segments.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(start, outcomes))) AS parts")
    )
    return grouped.selectExpr(
        "*", "parts[0].start AS start", f"array({outcomes_sql}) AS outcomes"
    ).drop("parts")


def _with_initial_state(days: DataFrame) -> DataFrame:
    """Add each day's initial ``state``.

    Nearly every day's final state is independent of its initial state, so the lookback stops at the last such day.
    """
    vehicle_window = Window.partitionBy("plate").orderBy("record_date")
    run_window = Window.partitionBy("plate", "run").orderBy("record_date")
    runs = (
        days.withColumn("exits_before", lag("outcomes.state").over(vehicle_window))
        .withColumn(
            "run",
            count_if(expr("array_min(exits_before) = array_max(exits_before)")).over(
                vehicle_window
            ),
        )
        .withColumn("path", collect_list("exits_before").over(run_window))
    )
    return runs.withColumn(
        "state", expr("aggregate(path, 0, (state, exits) -> exits[state])")
    )


def filter_glitches(readings: DataFrame, block_size: int = 2048) -> DataFrame:
    """Return the accepted, rejected and reset reading counts and the accepted distance per plate and day.

    Segments are collected in blocks of at most ``block_size``.
    """

    def aggregate_partition(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        blocks = _merge_segments(
            _build_segments(df, partition_keys),
            *partition_keys,
            "record_date",
            expr(f"start DIV {block_size} AS block"),
        )
        return _merge_segments(blocks, *partition_keys, "record_date").withColumn(
            "start", col(SLICE) if SLICE in partition_keys else lit(0)
        )

    valid_readings = filter_valid_readings(readings, "odometer_m").where(
        "odometer_m IS NOT NULL"
    )
    # Convert timestamps to intervals so they can be subtracted like plain numbers.
    numeric_readings = valid_readings.selectExpr(
        *HISTORY_KEY,
        *READING_ORDER,
        "odometer_m AS metres_0",
        "reading_ts - TIMESTAMP_NTZ '2000-01-01' AS time_0",
    )
    lag_columns = {
        f"{name}_{state + 1}": (f"{name}_0", -state - 1)
        for name in ("metres", "time")
        for state in _STATES
    }
    groups = OrderedGroups.of(numeric_readings, ["plate"], READING_ORDER, distinct=True)
    partial_results = groups.with_neighbours(**lag_columns).per_piece(
        aggregate_partition
    )
    days = _with_initial_state(_merge_segments(partial_results, "plate", "record_date"))
    return days.selectExpr("plate", "record_date", "outcomes[state] AS day").selectExpr(
        "plate",
        "record_date",
        "day.accepted",
        "day.rejected",
        "day.resets",
        "day.metres / 1000 AS distance_km",
    )
