"""Daily and per-trip aggregations of raw tracker readings.

A summary is a mergeable aggregate of counts, sums and the first and last value of each counter. This allows map-side
aggregation for high-volume trackers, and lets streaming jobs merge late readings into their stored summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, when, window

from haulbook.functions.values import has_plate, positive_or_null
from haulbook.operators.skew import deduplicate_within_groups
from haulbook.schemas import DOUBLE, HISTORY_KEY, LOCAL_TIME, LONG, struct

READING_ORDER = ("reading_ts", "reading_id")
MEASUREMENT_COLUMNS = ("odometer_m", "fuel_ml", "speed_kmh")
TRIP_GAP = "30 MINUTES"
CLOCK_TOLERANCE = "5 MINUTES"
LATE_ARRIVAL_THRESHOLD = "24 HOURS"
MAX_SPEED_KMH = 180

_COUNTER_SCHEMA = struct(reading_ts=LOCAL_TIME, reading_id=LONG, value=LONG)
SUMMARY_SCHEMA = struct(
    readings=LONG,
    started_at=LOCAL_TIME,
    ended_at=LOCAL_TIME,
    first_odometer_m=_COUNTER_SCHEMA,
    last_odometer_m=_COUNTER_SCHEMA,
    first_fuel_ml=_COUNTER_SCHEMA,
    last_fuel_ml=_COUNTER_SCHEMA,
    speed_sum=DOUBLE,
    speed_count=LONG,
)


def classify_reading() -> Column:
    """Return a reading's ingestion status: 'accepted' or the rejection reason. It depends only on the row itself."""
    return (
        when(~has_plate(), "no_plate")
        .when(isnull("reading_ts"), "no_time")
        .when(expr(f"reading_ts > received_at + INTERVAL {CLOCK_TOLERANCE}"), "future")
        .when(
            expr(f"received_at > reading_ts + INTERVAL {LATE_ARRIVAL_THRESHOLD}"),
            "late",
        )
        .otherwise("accepted")
    )


def filter_valid_readings(readings: DataFrame, *measurement_columns: str) -> DataFrame:
    """Return readings that have a plate and a timestamp, with a derived ``record_date`` and ``measurement_columns``.

    Redelivered readings are not deduplicated; they remain as exact duplicate rows.
    """
    valid_readings = readings.where(has_plate()).where("reading_ts IS NOT NULL")
    return valid_readings.selectExpr(
        "plate", "date(reading_ts) AS record_date", *READING_ORDER, *measurement_columns
    )


def summarise(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate already deduplicated ``readings`` into one `SUMMARY_SCHEMA` row per key."""
    counter_aggs = [
        expr(
            f"""{agg_func}(if({name} IS NULL, NULL, struct(reading_ts, reading_id, {name} AS value))) AS {prefix}_{name}"""
        )
        for name in ("odometer_m", "fuel_ml")
        for prefix, agg_func in (("first", "min"), ("last", "max"))
    ]
    speed = positive_or_null("speed_kmh")
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        F.min("reading_ts").alias("started_at"),
        F.max("reading_ts").alias("ended_at"),
        *counter_aggs,
        F.sum(speed).alias("speed_sum"),
        count(speed).alias("speed_count"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries of disjoint sets of readings into one `SUMMARY_SCHEMA` row per key."""
    columns_by_agg = {
        "min": ("started_at", "first_odometer_m", "first_fuel_ml"),
        "max": ("ended_at", "last_odometer_m", "last_fuel_ml"),
        "sum": ("readings", "speed_sum", "speed_count"),
    }
    return summaries.groupBy(*keys).agg(
        *(
            expr(f"{agg_func}({name}) AS {name}")
            for agg_func, names in columns_by_agg.items()
            for name in names
        )
    )


def _counter_delta_sql(counter: str) -> str:
    """Return SQL for a counter's last value minus its first, divided by 1000. A faulty counter can make it negative."""
    return f"(double(last_{counter}.value) - first_{counter}.value) / 1000"


def compute_daily_metrics(summaries: DataFrame, *keys: str) -> DataFrame:
    """Convert summaries to history metrics: distance in km, fuel in litres, mean moving speed and closing odometer."""
    return summaries.selectExpr(
        *keys,
        "readings",
        f"{_counter_delta_sql('odometer_m')} AS distance_km",
        f"{_counter_delta_sql('fuel_ml')} AS fuel_total",
        "try_divide(speed_sum, speed_count) AS avg_speed",
        "last_odometer_m.value / 1000 AS odometer",
    )


def compute_daily_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per plate and day by event time, regardless of when they arrived."""
    deduplicated = deduplicate_within_groups(
        filter_valid_readings(readings, *MEASUREMENT_COLUMNS), ["plate"]
    )
    return compute_daily_metrics(summarise(deduplicated, *HISTORY_KEY), *HISTORY_KEY)


def build_trip_segments(readings: DataFrame) -> DataFrame:
    """Summarise already deduplicated readings per plate and tumbling window.

    Each window is `TRIP_GAP` long, so its readings all belong to the same trip.
    """
    return summarise(readings, "plate", window("reading_ts", TRIP_GAP)).drop("window")


def sessionize_trips(segments: DataFrame) -> DataFrame:
    """Merge a plate's segments or existing trips that are at most `TRIP_GAP` apart.

    The window processes at most 48 segments per plate and day, regardless of the number of underlying readings.
    """
    plate_window = Window.partitionBy("plate").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        plate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_trip_start = expr(f"started_at > heard_until + INTERVAL {TRIP_GAP}")
    with_trip_ids = segments.withColumn("heard_until", max_previous_end).withColumn(
        "trip", count_if(is_trip_start).over(plate_window)
    )
    return merge_summaries(with_trip_ids, "plate", "trip").drop("trip")


def compute_trip_metrics(trips: DataFrame) -> DataFrame:
    """Convert trip summaries to start and end times, distance in km and fuel in litres."""
    return trips.selectExpr(
        "plate",
        "started_at AS trip_start",
        "ended_at AS trip_end",
        "readings",
        f"{_counter_delta_sql('odometer_m')} AS distance_km",
        f"{_counter_delta_sql('fuel_ml')} AS fuel_total",
    )


def count_tracker_faults(readings: DataFrame) -> DataFrame:
    """Count each plate's distinct readings, redelivered duplicates and readings with each type of fault."""
    fault_conditions = {
        "undated": classify_reading() == "no_time",
        "future": classify_reading() == "future",
        "late": classify_reading() == "late",
        "no_odometer": expr("coalesce(odometer_m <= 0, true)"),
        "no_fuel": isnull("fuel_ml"),
        "bad_speed": expr(
            f"coalesce(speed_kmh NOT BETWEEN 0 AND {MAX_SPEED_KMH}, true)"
        ),
    }
    duplicate_counts = (
        readings.where(has_plate())
        .withColumns(fault_conditions)
        .groupBy("plate", "reading_id", "received_at", *fault_conditions)
        .agg((count("*") - 1).alias("surplus"))
    )
    return duplicate_counts.groupBy("plate").agg(
        count("*").alias("readings"),
        F.sum("surplus").alias("redelivered"),
        *(count_if(name).alias(name) for name in fault_conditions),
        F.max("received_at").alias("last_heard_at"),
    )
