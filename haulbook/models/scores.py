"""Impute driving scores for days on which the service reported none.

A day's score correlates with its efficiency relative to the vehicle's median. A single fleet-wide regression models
that relationship, and each vehicle with known scores adds its mean residual as an offset.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    log,
    median,
    when,
    zeroifnull,
)

from haulbook.functions.values import clamp, has_plausible_distance, positive_or_null
from haulbook.models.common import (
    MAX_EFFICIENCY_GAP,
    MAX_SCORE,
    get_driven_days,
    fit_linear,
    reported_score,
)
from haulbook.operators.readings import compute_daily_rollup
from haulbook.schemas import HISTORY_KEY
from haulbook.sources.scratch import materialize

# Shrink each vehicle's offset towards 0 with a prior equivalent to this many days of zero residual.
_OFFSET_PRIOR_DAYS = 0.5


def _with_predicted_score(days: DataFrame, is_training: Column) -> DataFrame:
    """Add ``predicted_score`` to driven days, training only on the scores of rows that match ``is_training``."""
    vehicle_window = Window.partitionBy("plate")

    def deviation_from_median(value: Column) -> Column:
        return value - median(when(is_training, value)).over(vehicle_window)

    features = days.withColumns(
        {
            "efficiency_gap": deviation_from_median(col("log_efficiency")),
            "speed_gap": deviation_from_median(log(positive_or_null("avg_speed"))),
            "known_score": when(is_training, reported_score()),
        }
    ).withColumn(
        "efficiency_gap",
        expr(f"if(abs(efficiency_gap) < {MAX_EFFICIENCY_GAP}, efficiency_gap, NULL)"),
    )
    examples = features.where("known_score IS NOT NULL")
    fleet_prediction = fit_linear(
        examples, "known_score", ["efficiency_gap", "speed_gap"], lit(MAX_SCORE / 2)
    )
    residual = col("known_score") - fleet_prediction
    offset = zeroifnull(F.sum(residual).over(vehicle_window)) / (
        count(residual).over(vehicle_window) + _OFFSET_PRIOR_DAYS
    )
    return features.withColumn(
        "predicted_score", F.round(clamp(fleet_prediction + offset, 0.0, MAX_SCORE), 2)
    )


def predict_missing_scores(history: DataFrame, train_before: date) -> DataFrame:
    """Predict scores for unscored driven days ('missing') and for scored days held out for validation ('holdout')."""
    predictions = _with_predicted_score(
        get_driven_days(history), col("record_date") < train_before
    )
    return (
        predictions.where("known_score IS NULL")
        .withColumn("score", positive_or_null("score"))
        .selectExpr(
            *HISTORY_KEY,
            "if(score IS NULL, 'missing', 'holdout') AS row_kind",
            "score",
            "predicted_score",
        )
    )


def scores_from_readings(
    readings: DataFrame, history: DataFrame, train_before: date
) -> DataFrame:
    """Estimate the service's score and on-board average for every day with a plausible tracker distance.

    The on-board average is the tracker's km per litre times the overestimation factor of the vehicle's computer,
    falling back to the fleet average. Both estimates are trained on stored days before ``train_before``. ``row_kind``
    is 'training' for those, 'holdout' for later stored days, and 'missing' for days absent from the history. A day
    without fuel data is scored from its speed and its vehicle's offset, and has no on-board average.
    """
    stored = history.selectExpr(
        *HISTORY_KEY, "score", "onboard_avg", "true AS is_stored"
    )
    log_efficiency = log("distance_km") - log(positive_or_null("fuel_total"))
    driven_days = (
        compute_daily_rollup(readings)
        .where(has_plausible_distance())
        .withColumn("log_efficiency", log_efficiency)
    )
    days = materialize(
        driven_days.join(stored, list(HISTORY_KEY), "left"), "tracked-days"
    )
    is_training = col("record_date") < train_before
    log_bias = when(
        is_training, log(positive_or_null("onboard_avg")) - col("log_efficiency")
    )
    fleet_log_bias = (
        days.where(F.abs(log_bias) < MAX_EFFICIENCY_GAP).agg(avg(log_bias)).scalar()
    )
    calibrated = days.withColumn(
        "overstated", median(log_bias).over(Window.partitionBy("plate"))
    )
    onboard_estimate = exp(
        col("log_efficiency") + coalesce("overstated", fleet_log_bias, lit(0.0))
    )
    return _with_predicted_score(calibrated, is_training).select(
        *HISTORY_KEY,
        when(isnull("is_stored"), "missing")
        .when(is_training, "training")
        .otherwise("holdout")
        .alias("row_kind"),
        "distance_km",
        "fuel_total",
        positive_or_null("score").alias("score"),
        "predicted_score",
        positive_or_null("onboard_avg").alias("onboard_avg"),
        F.round(onboard_estimate, 3).alias("predicted_onboard_avg"),
    )
