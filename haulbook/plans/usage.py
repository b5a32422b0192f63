"""Vehicle usage and fuel efficiency reports built from the history table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators import efficiency, sketches, usage
from haulbook.plans.defaults import HISTORY_RUN_DATE
from haulbook.plans.inputs import resolve_output_folder, read_history
from haulbook.schemas import MONTH_COLUMNS
from haulbook.sources.storage import SnapshotTable


def monthly_vehicle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise recorded days, distance, fuel, efficiency, driving score and last odometer per vehicle and month."""
    return usage.monthly_summary(read_history(spark, folder))


def fleet_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly distance, fuel and efficiency by vehicle group, brand and model, with subtotals per level."""
    return usage.compute_subtotals(read_history(spark, folder))


def rolling_vehicle_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vehicle's distance and fuel efficiency over the trailing 7 and 30 calendar days."""
    return usage.compute_rolling_metrics(read_history(spark, folder))


def month_to_date_comparison(
    spark: SparkSession, folder: str, run_date: date = HISTORY_RUN_DATE
) -> DataFrame:
    """Compare each vehicle's month-to-date usage with the same period of the previous month."""
    return usage.compare_month_to_date(read_history(spark, folder), run_date)


def idle_spells(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive days in which a vehicle had no distance or fuel use."""
    return usage.find_idle_periods(read_history(spark, folder), min_days)


def fuel_efficiency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank vehicles by km per litre within each group and month, with expected fuel use at the group's rate."""
    return efficiency.rank_by_efficiency(read_history(spark, folder))


def fuel_outlier_days(
    spark: SparkSession, folder: str, threshold: float = 5.0
) -> DataFrame:
    """Find days when a vehicle's fuel use per km was far above its median, which may indicate leaks or theft."""
    return efficiency.find_fuel_outliers(read_history(spark, folder), threshold)


def score_efficiency_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, correlate driving score with efficiency and compute the ratio of on-board to actual efficiency."""
    return efficiency.correlate_score_with_efficiency(read_history(spark, folder))


def approx_reporting_vehicles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per source and day, then estimate distinct vehicles per day, week, month and overall."""
    sketch_table = SnapshotTable(
        spark,
        f"{resolve_output_folder(spark, output)}/daily_sketches",
        sketches.DAILY_SKETCH_SCHEMA,
        MONTH_COLUMNS,
    )
    sketch_table.replace(
        sketch_table.clustered(
            sketches.build_daily_plate_sketches(read_history(spark, folder))
        )
    )
    return sketches.estimate_reporting_vehicles(sketch_table.read())
