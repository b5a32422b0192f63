"""Reports on the raw tracker readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators import odometer, readings, sketches
from haulbook.plans.defaults import AS_OF
from haulbook.plans.fleet import active_fleet
from haulbook.plans.inputs import read_readings


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings to one row per vehicle and day, matching the grain of the history table."""
    return readings.compute_daily_rollup(read_readings(spark, folder))


def odometer_glitch_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily distance, filtering spikes and resets by comparing each reading with the last accepted one."""
    return odometer.filter_glitches(read_readings(spark, folder))


def approx_speed_percentiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median and upper percentiles of the active fleet's speed, per vehicle group and day."""
    return sketches.estimate_speed_percentiles(
        read_readings(spark, folder), active_fleet(spark, folder, as_of)
    )


def approx_flooding_trackers(
    spark: SparkSession, folder: str, share: float = 0.02
) -> DataFrame:
    """Find the trackers whose estimated fraction of each day's readings exceeds ``share``."""
    return sketches.find_high_volume_trackers(read_readings(spark, folder), share)


def tracker_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count redeliveries, clock faults and missing or invalid values per tracker, to identify those needing repair."""
    return readings.count_tracker_faults(read_readings(spark, folder))
