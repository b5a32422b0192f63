"""Vehicle usage metrics: monthly totals, rolling windows and idle periods.

The history has one row per plate and day, so each per-plate window partition is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    grouping_id,
    lead,
    lit,
    max_by,
    unix_date,
    when,
)

from haulbook.functions.periods import get_sync_window
from haulbook.functions.values import (
    finite_or_null,
    has_activity,
    is_driven_day,
    is_positive,
    positive_or_null,
    sum_or_zero,
)
from haulbook.schemas import (
    DOUBLE,
    HISTORY_KEY,
    INT,
    LONG,
    MONTH_COLUMNS,
    STRING,
    struct,
)

MONTHLY_SUMMARY_SCHEMA = struct(
    plate=STRING,
    year=INT,
    month=INT,
    stored_days=LONG,
    distance_km=DOUBLE,
    fuel_total=DOUBLE,
    km_per_litre=DOUBLE,
    mean_score=DOUBLE,
    last_odometer=DOUBLE,
)
ROLLUP_COLUMNS = ("vehicle_group", "brand", "model")


def monthly_summary(history: DataFrame) -> DataFrame:
    """Aggregate usage per vehicle and month. Non-finite metrics and a score or odometer of 0 are treated as missing."""
    has_distance_and_fuel = is_positive("distance_km") & is_positive("fuel_total")
    km, litres = (
        F.sum(when(has_distance_and_fuel, col(name)))
        for name in ("distance_km", "fuel_total")
    )
    return history.groupBy("plate", *MONTH_COLUMNS).agg(
        count("*").alias("stored_days"),
        sum_or_zero(finite_or_null("distance_km")).alias("distance_km"),
        sum_or_zero(finite_or_null("fuel_total")).alias("fuel_total"),
        (km / litres).alias("km_per_litre"),
        avg(positive_or_null("score")).alias("mean_score"),
        max_by("odometer", when(is_positive("odometer"), col("record_date"))).alias(
            "last_odometer"
        ),
    )


def compute_subtotals(history: DataFrame) -> DataFrame:
    """Roll up monthly totals at ``depth`` 0 (all), 1 (group), 2 (group and brand) and 3 (group, brand and model).

    Daily rows are pre-aggregated, so only one row per vehicle and month is replicated for the four grouping sets.
    """
    vehicle_totals = (
        history.where(is_driven_day())
        .groupBy(*MONTH_COLUMNS, *ROLLUP_COLUMNS, "plate")
        .agg(
            count("*").alias("days"),
            F.sum("distance_km").alias("km"),
            F.sum("fuel_total").alias("litres"),
        )
    )
    grouping_sets = [
        [*MONTH_COLUMNS, *ROLLUP_COLUMNS[:depth]]
        for depth in range(len(ROLLUP_COLUMNS) + 1)
    ]
    totals = vehicle_totals.groupingSets(
        grouping_sets, *MONTH_COLUMNS, *ROLLUP_COLUMNS
    ).agg(
        (len(ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        count_distinct("plate").alias("vehicles"),
        F.sum("days").alias("vehicle_days"),
        F.sum("km").alias("distance_km"),
        F.sum("litres").alias("fuel_total"),
    )
    metrics = (
        "vehicles",
        "vehicle_days",
        "distance_km",
        "fuel_total",
        "distance_km / fuel_total AS km_per_litre",
    )
    return totals.selectExpr(*MONTH_COLUMNS, "depth", *ROLLUP_COLUMNS, *metrics)


def compute_rolling_metrics(
    history: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute rolling day count, distance and efficiency for each driven day. ``window_sizes`` are in calendar days."""
    plate_window = Window.partitionBy("plate").orderBy("day_number")
    metrics = []
    for days in window_sizes:
        rolling_window = plate_window.rangeBetween(1 - days, 0)
        distance = F.sum("distance_km").over(rolling_window)
        metrics += [
            count("*").over(rolling_window).alias(f"days_{days}"),
            distance.alias(f"distance_{days}"),
            (distance / F.sum("fuel_total").over(rolling_window)).alias(
                f"km_per_litre_{days}"
            ),
        ]
    driven_days = history.where(is_driven_day()).withColumn(
        "day_number", unix_date("record_date")
    )
    return driven_days.select(*HISTORY_KEY, *metrics)


def compare_month_to_date(history: DataFrame, run_date: date) -> DataFrame:
    """Compare each vehicle's usage in the sync window of ``run_date`` with the same days of the previous month."""
    first_day, last_day = (lit(day) for day in get_sync_window(run_date))
    period_filters = {
        "current": col("record_date").between(first_day, last_day),
        "previous": col("record_date").between(
            add_months(first_day, -1), add_months(last_day, -1)
        ),
    }
    metrics = []
    for period, in_period in period_filters.items():
        metrics += [
            count_if(in_period).alias(f"{period}_days"),
            sum_or_zero(when(in_period, col("distance_km"))).alias(f"{period}_km"),
            sum_or_zero(when(in_period, col("fuel_total"))).alias(f"{period}_fuel"),
        ]
    totals = (
        history.where(
            is_driven_day() & (period_filters["current"] | period_filters["previous"])
        )
        .groupBy("plate")
        .agg(*metrics)
    )
    return totals.selectExpr(
        "*",
        "try_divide(current_km, previous_km) AS km_ratio",
        "try_divide(try_divide(current_km, current_fuel), try_divide(previous_km, previous_fuel)) AS efficiency_ratio",
    )


def find_idle_periods(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find idle periods of at least ``min_days`` between a plate's first working day and the table's latest date."""
    latest_date = history.agg(F.max("record_date")).scalar()
    next_working_day = lead("record_date").over(
        Window.partitionBy("plate").orderBy("record_date")
    )
    return (
        history.where(has_activity())
        .withColumn("next_working_day", next_working_day)
        .withColumn("last_day", coalesce(date_sub("next_working_day", 1), latest_date))
        .selectExpr(
            "plate",
            "date_add(record_date, 1) AS first_day",
            "last_day",
            "datediff(last_day, record_date) AS idle_days",
            "next_working_day IS NULL AS ongoing",
        )
        .where(col("idle_days") >= min_days)
    )
