"""Fleet-wide metrics from fixed-size sketches, which can be merged without rescanning the source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from haulbook.functions.values import has_plate, is_positive
from haulbook.operators.readings import filter_valid_readings
from haulbook.operators.skew import broadcast_join_by_day, join_skewed
from haulbook.schemas import DATE, INT, LONG, MONTH_COLUMNS, STRING, struct

DAILY_SKETCH_SCHEMA = struct(
    source=STRING,
    year=INT,
    month=INT,
    record_date=DATE,
    vehicle_days=LONG,
    plates=BinaryType(),
)
# 2^14 buckets: at most 16 kB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_SPEED_PERCENTILES = (50, 90, 99)


def build_daily_plate_sketches(history: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the plates for each source and day."""
    # Hash the plates first, because the sketch would otherwise ignore empty strings.
    plate_sketch = hll_sketch_agg(xxhash64("plate"), _SKETCH_BITS).alias("plates")
    return history.groupBy("source", *MONTH_COLUMNS, "record_date").agg(
        count("*").alias("vehicle_days"), plate_sketch
    )


def estimate_reporting_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per source by day, week, month and overall, from `build_daily_plate_sketches`."""
    periods_sql = """stack(4, 'day', record_date, 'week', trunc(record_date, 'week'), 'month', trunc(record_date, 'month'),
        'all', NULL) AS (grain, period)"""
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("source", "grain", "period")
        .agg(
            coalesce("period", F.min("record_date")).alias("period_start"),
            F.sum("vehicle_days").alias("vehicle_days"),
            hll_sketch_estimate(hll_union_agg("plates")).alias("vehicles"),
        )
        .drop("period")
    )


def estimate_speed_percentiles(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Estimate moving-speed percentiles per vehicle group and day. Values are observed speeds, not interpolated."""
    moving_readings = (
        filter_valid_readings(readings, "speed_kmh")
        .where(is_positive("speed_kmh"))
        .distinct()
    )
    percentiles = percentile_approx(
        "speed_kmh", [pct / 100 for pct in _SPEED_PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        join_skewed(
            moving_readings,
            fleet.select("plate", "vehicle_group"),
            ["plate"],
            sized_by=readings,
        )
        .groupBy("vehicle_group", "record_date")
        .agg(count("*").alias("readings"), percentiles.alias("speeds"))
        .selectExpr(
            "*",
            *(
                f"speeds[{index}] AS p{pct}"
                for index, pct in enumerate(_SPEED_PERCENTILES)
            ),
        )
        .drop("speeds")
    )


def find_high_volume_trackers(readings: DataFrame, share: float = 0.02) -> DataFrame:
    """Return the plates that sent more than ``share`` of a day's rows, including redelivered duplicates.

    Partial aggregation within each task makes exact counts only slightly more expensive than a sketch.
    """
    plate_counts = (
        readings.where(has_plate())
        .selectExpr("date(received_at) AS received_date", "plate")
        .where("received_date IS NOT NULL")
        .groupBy("received_date", "plate")
        .agg(count("*").alias("estimated_rows"))
    )
    daily_totals = plate_counts.groupBy("received_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    return (
        broadcast_join_by_day(plate_counts, daily_totals, "received_date")
        .where(col("estimated_rows") > col("day_rows") * share)
        .select("received_date", "plate", "day_rows", "estimated_rows")
    )
