"""Data quality checks and repairs for the history table.

The history has one row per plate and day, so a window partitioned by plate is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    inline,
    input_file_name,
    isnull,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from haulbook.functions.periods import day_start, year_month_columns
from haulbook.functions.values import (
    MAX_DAILY_KM,
    finite_or_null,
    is_driven_day,
    is_finite,
    is_positive,
    positive_or_null,
    sum_or_zero,
)
from haulbook.operators.readings import compute_daily_rollup, filter_valid_readings
from haulbook.rules import DEFAULT_RESPONSE_RULES, ResponseRules
from haulbook.schemas import HISTORY, HISTORY_KEY, METRIC_COLUMNS, MONTH_COLUMNS

# Maximum difference at which two distances for the same day still match.
TOLERANCE_KM = 5


def _exceeds_tolerance_sql(left_km: str, right_km: str) -> str:
    """Return a SQL predicate for two distances differing by more than the tolerance, to the nearest metre.

    Rounding is slow, so it only runs when the unrounded difference exceeds the tolerance.
    """
    abs_diff = f"abs({left_km} - {right_km})"
    return f"{abs_diff} > {TOLERANCE_KM} AND round({abs_diff}, 3) > {TOLERANCE_KM}"


def compute_monthly_control_totals(history: DataFrame) -> DataFrame:
    """Compute control totals per month. ``history`` must be read directly from its files."""
    return (
        history.withColumn("file", input_file_name())
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("plate").alias("plates"),
            F.min("record_date").alias("first_day"),
            F.max("record_date").alias("last_day"),
            sum_or_zero(finite_or_null("distance_km")).alias("distance_km"),
            sum_or_zero(finite_or_null("fuel_total")).alias("fuel_total"),
            count_distinct("file").alias("data_files"),
        )
    )


def profile_metrics(history: DataFrame) -> DataFrame:
    """Profile the null, non-finite, negative, zero and positive values per source, month and metric.

    All metrics are aggregated in one pass, and only the small result is unpivoted into rows.
    """

    def profile_sql(metric: str) -> str:
        return f"""struct(
            '{metric}' AS metric,
            count(*) - count({metric}) AS null_values,
            count({metric}) - count(finite_{metric}) AS nonfinite_values,
            count_if(finite_{metric} < 0) AS negative_values,
            count_if(finite_{metric} = 0) AS zero_values,
            count(positive_{metric}) AS positive_values,
            min(positive_{metric}) AS min_positive,
            avg(positive_{metric}) AS mean_positive,
            max(positive_{metric}) AS max_positive)"""

    return (
        history.withColumns(
            {f"finite_{metric}": finite_or_null(metric) for metric in METRIC_COLUMNS}
        )
        .withColumns(
            {
                f"positive_{metric}": positive_or_null(metric)
                for metric in METRIC_COLUMNS
            }
        )
        .groupBy("source", *MONTH_COLUMNS)
        .agg(expr(f"array({', '.join(map(profile_sql, METRIC_COLUMNS))}) AS profiles"))
        .select("source", *MONTH_COLUMNS, inline("profiles"))
    )


def find_odometer_discontinuities(history: DataFrame) -> DataFrame:
    """Find days whose distance does not match the odometer delta since the plate's previous recorded day."""
    plate_window = Window.partitionBy("plate").orderBy("record_date")
    finding_sql = f"""CASE WHEN odometer_step < 0 THEN 'rollback'
        WHEN {_exceeds_tolerance_sql("odometer_step", "distance_km")}
            THEN if(odometer_step > distance_km, 'unrecorded_distance', 'distance_too_high') END"""
    return (
        history.where(is_positive("odometer") & is_finite("distance_km"))
        .select(
            *HISTORY_KEY,
            lag("record_date").over(plate_window).alias("previous_date"),
            (col("odometer") - lag("odometer").over(plate_window)).alias(
                "odometer_step"
            ),
            "distance_km",
        )
        .withColumn("finding", expr(finding_sql))
        .where("finding IS NOT NULL")
    )


def forward_fill_odometer(history: DataFrame) -> DataFrame:
    """Forward-fill the odometer for every day from a plate's first observation to its last."""
    next_observed_date = lead("record_date").over(
        Window.partitionBy("plate").orderBy("record_date")
    )
    return (
        history.where(is_positive("odometer"))
        .withColumn(
            "valid_until", coalesce(date_sub(next_observed_date, 1), "record_date")
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(valid_until, record_date))) AS age_days"
        )
        .selectExpr(
            "plate",
            "date_add(record_date, age_days) AS calendar_date",
            "odometer",
            "record_date AS observed_on",
            "age_days",
        )
    )


def _may_be_metres(rules: ResponseRules) -> Column:
    return expr(f"distance_km > {MAX_DAILY_KM}") & (
        col("distance_km") <= rules.metres_above
    )


def _with_unit_check(history: DataFrame, rules: ResponseRules) -> DataFrame:
    return history.withColumns(
        {
            "rescaled_km": col("distance_km") / rules.metres_per_km,
            "expected_km": positive_or_null("fuel_total")
            * positive_or_null("onboard_avg"),
        }
    ).selectExpr(
        "*",
        "coalesce(rescaled_km BETWEEN expected_km / 2 AND expected_km * 2, false) AS confirmed",
    )


def find_suspect_distances(
    history: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Find distances that exceed the daily maximum but not the threshold for conversion from metres.

    These are probably short distances reported in metres. A row is ``confirmed`` if its rescaled distance is within a
    factor of two of the distance expected from the day's fuel consumption.
    """
    suspects = _with_unit_check(history.where(_may_be_metres(rules)), rules)
    return suspects.select(
        *HISTORY_KEY, "distance_km", "rescaled_km", "expected_km", "confirmed"
    )


def repair_distances(
    history: DataFrame, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Rescale the distances confirmed by `find_suspect_distances`, leaving all other values unchanged."""
    repaired_km = when(
        _may_be_metres(rules) & col("confirmed"), col("rescaled_km")
    ).otherwise(col("distance_km"))
    return (
        _with_unit_check(history, rules)
        .withColumn("distance_km", repaired_km)
        .select(*history.columns)
    )


def _rollup_between(readings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Run `compute_daily_rollup` for a date range, filtering on the raw timestamp so the scan can skip files."""
    reading_ts = col("reading_ts")
    return compute_daily_rollup(
        readings.where(
            (reading_ts >= day_start(first_day))
            & (reading_ts < day_start(last_day + timedelta(1)))
        )
    )


def reconcile_with_readings(
    history: DataFrame, readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compare stored distances with those from raw readings, for every plate whose tracker has ever reported."""
    measured = _rollup_between(readings, first_day, last_day).selectExpr(
        *HISTORY_KEY, "distance_km AS readings_km", "true AS in_readings"
    )
    stored = (
        history.where(col("record_date").between(first_day, last_day))
        .join(filter_valid_readings(readings).select("plate").distinct(), "plate")
        .selectExpr(*HISTORY_KEY, "distance_km AS history_km", "true AS in_history")
    )
    verdict = (
        when(isnull("in_history"), "only_readings")
        .when(isnull("in_readings"), "only_history")
        .when(
            finite_or_null("readings_km").isNull()
            | finite_or_null("history_km").isNull(),
            "unknown",
        )
        .when(expr(_exceeds_tolerance_sql("readings_km", "history_km")), "mismatch")
        .otherwise("match")
    )
    joined = measured.join(stored, list(HISTORY_KEY), "full_outer")
    return joined.select(
        *HISTORY_KEY, "readings_km", "history_km", verdict.alias("verdict")
    )


def build_backfill_rows(
    history: DataFrame,
    readings: DataFrame,
    fleet: DataFrame,
    first_day: date,
    last_day: date,
    source_tag: str,
) -> DataFrame:
    """Build history rows for the fleet's missing days on which tracker readings show plausible driving.

    Trackers report no score or on-board average, so both default to 0, like any other missing metric.
    """
    stored = history.where(col("record_date").between(first_day, last_day))
    constants = {"source": lit(source_tag), "score": lit(0.0), "onboard_avg": lit(0.0)}
    return (
        _rollup_between(readings, first_day, last_day)
        .where(is_driven_day())
        .join(fleet, "plate")
        .join(stored, list(HISTORY_KEY), "left_anti")
        .withColumns(
            {
                "avg_speed": zeroifnull("avg_speed"),
                **constants,
                **year_month_columns("record_date"),
            }
        )
        .select(*HISTORY.names)
    )
