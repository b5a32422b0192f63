"""Plans that fit statistical models on the input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.models import (
    anomalies,
    change_points,
    clusters,
    effects,
    forecast,
    fuel,
    scores,
    status_mix,
    workshop,
)
from haulbook.plans.defaults import (
    AS_OF,
    CALIBRATION_END,
    FORECAST_START,
    HOLDOUT_START,
)
from haulbook.plans.inputs import read_history, read_readings
from haulbook.sources.tables import read_table


def _read_status_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "status_history"), read_table(
        spark, folder, "vehicle_status"
    )


def vehicle_day_efficiency_effects(
    spark: SparkSession, folder: str, sweeps: int = 10
) -> DataFrame:
    """Estimate each vehicle's fuel efficiency, controlling for fleet-wide day effects such as weather."""
    return effects.estimate_vehicle_effects(read_history(spark, folder), sweeps)


def status_mix_projection(
    spark: SparkSession, folder: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Project the expected vehicle count per status and day from observed daily transition probabilities."""
    return status_mix.project_status_mix(
        *_read_status_tables(spark, folder), as_of, days
    )


def fuel_use_model(
    spark: SparkSession, folder: str, train_before: date = HOLDOUT_START
) -> DataFrame:
    """Fit a daily fuel consumption model and predict fuel use for the days after the training period."""
    return fuel.predict_fuel(read_history(spark, folder), train_before)


def missing_score_model(
    spark: SparkSession, folder: str, train_before: date = HOLDOUT_START
) -> DataFrame:
    """Impute the driving score for days on which the service did not return one."""
    return scores.predict_missing_scores(read_history(spark, folder), train_before)


def driving_score_from_readings(
    spark: SparkSession, folder: str, train_before: date = CALIBRATION_END
) -> DataFrame:
    """Estimate the daily score and on-board average from raw readings, to backfill days whose requests failed."""
    return scores.scores_from_readings(
        read_readings(spark, folder), read_history(spark, folder), train_before
    )


def vehicle_usage_clusters(
    spark: SparkSession, folder: str, profiles: int = 4
) -> DataFrame:
    """Cluster vehicles into usage profiles by distance, driving frequency, weekend share and fuel efficiency."""
    return clusters.usage_clusters(read_history(spark, folder), profiles)


def distance_forecast(
    spark: SparkSession, folder: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast each vehicle's daily distance for the week starting on ``first_day``."""
    return forecast.forecast_distance(read_history(spark, folder), first_day)


def workshop_risk_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = HOLDOUT_START,
    training_cutoffs: int = workshop.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the probability that each vehicle enters the workshop within two weeks."""
    tables = read_history(spark, folder), *_read_status_tables(spark, folder)
    return workshop.predict_workshop_risk(
        *tables, cutoff, training_cutoffs=training_cutoffs
    )


def unusual_day_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate anomaly score from the six metrics of each history row."""
    return anomalies.score_daily_anomalies(read_history(spark, folder))


def efficiency_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dates of lasting shifts in each vehicle's fuel efficiency, e.g. from wear, a repair or a new route."""
    return change_points.detect_efficiency_changes(read_history(spark, folder))
