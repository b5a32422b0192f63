"""Forecast each vehicle's daily distance for the coming week.

The base estimate is the probability that the vehicle drives on that day of the week times its mean distance per driven
day, both over its full history. A regression trained on forecasts for all earlier weeks combines this with features
for recent changes in driving frequency, inactivity and route length.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, first, greatest, lit

from haulbook.functions.values import MAX_DAILY_KM, clamp, has_plausible_distance
from haulbook.models.common import fit_linear
from haulbook.sources.scratch import materialize

BASELINE_DAYS = 28
# Monday to Friday are similar, so each day's rate is shrunk towards their pooled rate, weighted as this many weeks.
_POOLED_WEEKS = 12
_FEATURES = {
    "habit_km": "chance * mean_km",
    "pace_km": f"chance * mean_km * (recent_days / least(span, {BASELINE_DAYS}) - days / span)",
    "route_km": f"chance * (baseline_km * {BASELINE_DAYS} / recent_days - mean_km)",
    "silence_km": "chance * mean_km * least(greatest(silent_days - 3, 0), 7) / 7",
}


def _build_weekly_features(history: DataFrame, start_date: date) -> DataFrame:
    """Return features from all prior history and the actual daily distances for each plate and ``week``.

    Week 0 begins on ``start_date``. A plate has a row only if it drove in the preceding 28 days, and other weeks do
    not count towards its ``span``.
    """
    daily = (
        history.where(
            has_plausible_distance()
            & (col("record_date") < start_date + timedelta(weeks=1))
        )
        .selectExpr(
            "plate",
            "record_date",
            "distance_km",
            f"datediff(record_date, DATE '{start_date}') AS number",
        )
        .repartition("plate")
        .selectExpr(
            "*",
            "pmod(number, 7) AS day",
            f"explode(sequence(0, {BASELINE_DAYS // 7})) AS age",
        )
        .selectExpr("*", "int(floor(number / 7)) + age AS week")
    )
    weekly_aggs = {
        "actual": f"array({', '.join(f'sum(if(age = 0 AND day = {n}, distance_km, 0))' for n in range(7))})",
        "baseline_km": f"sum(if(age > 0, distance_km, 0)) / {BASELINE_DAYS}",
        "recent_days": "count_if(age > 0)",
        "silent_days": "min(if(age > 0, 7 * age - day - 1, NULL))",
        "began": "min(if(age = 1, day, NULL))",
    }
    # Aggregated over the previous week, then converted to running totals.
    cumulative_aggs = {
        "days": "count_if(age = 1)",
        "workdays": "count_if(age = 1 AND weekday(record_date) < 5)",
        "total_km": "sum(if(age = 1, distance_km, 0))",
        **{f"on_day_{n}": f"count_if(age = 1 AND day = {n})" for n in range(7)},
    }
    window = (
        Window.partitionBy("plate")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily.groupBy("plate", "week")
        .agg(
            *(
                F.expr(expr).alias(name)
                for name, expr in (weekly_aggs | cumulative_aggs).items()
            )
        )
        .where("recent_days > 0")
        .withColumns({name: F.sum(name).over(window) for name in cumulative_aggs})
        .withColumn(
            "span",
            greatest(7 * count("*").over(window) - first("began").over(window), lit(7)),
        )
        .withColumn("same_weekday", array(*(f"on_day_{n}" for n in range(7))))
        .withColumn("mean_km", col("total_km") / col("days"))
    )


def forecast_distance(history: DataFrame, start_date: date) -> DataFrame:
    """Return actual, baseline and forecast km for each day of the week beginning on ``start_date``.

    Only plates that drove in the preceding 28 days are included, and the baseline is the daily mean over that period.
    Forecasts use all history before ``start_date`` and no data from that date onwards.
    """
    prior_weeks = f"if(weekday(forecast_date) < 5, {_POOLED_WEEKS}, 0)"
    probability = f"least((same_weekday[day] + {prior_weeks} * workdays / (5 * weeks)) / (weeks + {prior_weeks}), 1)"
    features_df = (
        materialize(_build_weekly_features(history, start_date), "vehicle-weeks")
        .selectExpr("*", "span / 7 AS weeks", "posexplode(actual) AS (day, actual_km)")
        .selectExpr(
            "*", f"date_add(DATE '{start_date}', 7 * week + day) AS forecast_date"
        )
        .selectExpr("*", f"{probability} AS chance")
        .withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
    )
    forecast = fit_linear(
        features_df.where("week < 0"), "actual_km", list(_FEATURES), col("habit_km")
    )
    return features_df.where("week = 0").select(
        "plate",
        "forecast_date",
        "actual_km",
        "baseline_km",
        F.round(clamp(forecast, 0.0, MAX_DAILY_KM), 2).alias("forecast_km"),
    )
