"""Predict daily fuel consumption.

Efficiency depends mostly on the vehicle, so the model starts from the vehicle's median, falling back to the group rate
for new vehicles. A regression then adjusts for the driving score's deviation from the vehicle's median score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    median,
    struct,
    when,
)

from haulbook.functions.values import clamp
from haulbook.models.common import (
    MAX_EFFICIENCY_GAP,
    get_driven_days,
    fit_linear,
    reported_score,
)
from haulbook.operators.skew import join_lookup
from haulbook.schemas import HISTORY_KEY
from haulbook.sources.scratch import materialize

# Fallback used only when there is no training data.
_DEFAULT_LITRES_PER_KM = 0.33
# Weight of the group-rate prior, as a pseudo-count of the vehicle's training days.
_GROUP_WEIGHT = 0.25


def _with_group_rate(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``group_rate``: the group's litres per km in ``train_df``, or the overall rate for an unseen group."""
    group_key = struct("vehicle_group").alias("group")
    totals = train_df.groupBy(group_key).agg(
        F.sum("fuel_total").alias("litres"), F.sum("distance_km").alias("km")
    )
    overall_rate = totals.selectExpr("sum(litres) / sum(km)").scalar()
    rates = totals.selectExpr("group", "litres / km AS group_rate")
    joined = join_lookup(df.select("*", group_key), rates, "group", "left")
    return joined.withColumn("group_rate", coalesce("group_rate", overall_rate))


def predict_fuel(history: DataFrame, train_before: date) -> DataFrame:
    """Train on days before ``train_before``; return actual, baseline and predicted fuel for the other driven days."""
    is_training = col("record_date") < train_before
    by_plate = Window.partitionBy("plate")
    features_df = get_driven_days(history).select(
        *HISTORY_KEY,
        "vehicle_group",
        "distance_km",
        "fuel_total",
        "log_efficiency",
        count_if(is_training).over(by_plate).alias("known_days"),
        median(when(is_training, col("log_efficiency"))).over(by_plate).alias("usual"),
        (
            reported_score()
            - median(when(is_training, reported_score())).over(by_plate)
        ).alias("score_gap"),
    )
    driven_days = materialize(features_df, "fuel-features")
    deviation = col("log_efficiency") - col("usual")
    train_df = driven_days.where(is_training & (F.abs(deviation) < MAX_EFFICIENCY_GAP))
    driving_effect = fit_linear(train_df, deviation, ["score_gap"], lit(0.0))

    prior = f"-coalesce(ln(nanvl(group_rate, NULL)), ln({_DEFAULT_LITRES_PER_KM}))"
    posterior = expr(
        f"(known_days * zeroifnull(usual) + {_GROUP_WEIGHT} * {prior}) / (known_days + {_GROUP_WEIGHT})"
    )
    predicted = col("distance_km") / exp(clamp(posterior + driving_effect, -20.0, 20.0))
    return _with_group_rate(
        driven_days.where(~is_training), driven_days.where(is_training)
    ).select(
        *HISTORY_KEY,
        "fuel_total",
        expr("distance_km * group_rate AS baseline_fuel"),
        F.round(predicted, 3).alias("predicted_fuel"),
    )
