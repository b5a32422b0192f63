"""Each vehicle's own efficiency, freed of what the days it drove on did to the whole fleet.

Log efficiency is fitted as a vehicle effect plus a day effect, by alternating between the two. The history is shuffled
once, into one row per vehicle. After that only the day effects move, which are one number per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    exp,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    unix_date,
)

from haulbook.models.common import array_literal, get_driven_days
from haulbook.operators.skew import broadcast_join_by_day
from haulbook.sources.scratch import materialize


def _vehicle_series(history: DataFrame) -> DataFrame:
    """Per plate, its ``mean`` log efficiency and its ``days``, numbered by their place among all driven days."""
    driven = get_driven_days(history).withColumn("epoch_day", unix_date("record_date"))
    calendar = array_literal(
        sorted(day for (day,) in driven.select("epoch_day").distinct().collect()),
        "array<int>",
    )
    numbered = history.sparkSession.range(1).select(
        posexplode(calendar).alias("day", "epoch_day")
    )
    return (
        broadcast_join_by_day(driven, numbered, "epoch_day")
        .groupBy("plate")
        .agg(
            avg("log_efficiency").alias("mean"),
            collect_list(struct("day", "log_efficiency")).alias("days"),
        )
    )


def _estimate_day_effects(vehicles: DataFrame, vehicle_effect: Column) -> list[float]:
    """The effect of each day in turn, given the vehicles'."""
    # As the output of a generator, the effect is worked out once per vehicle rather than once for each of its days.
    with_effect = vehicles.select(
        "days", explode(array(vehicle_effect)).alias("effect")
    )
    effects = (
        with_effect.select("effect", inline("days"))
        .groupBy("day")
        .agg(expr("avg(log_efficiency - effect)"))
    )
    return [effect for _, effect in sorted(effects.collect())]


def _estimate_vehicle_effect(day_effects: list[float]) -> Column:
    """A vehicle's effect, given the days'."""
    effect_of = array_literal(day_effects, "array<double>")
    return col("mean") - aggregate(
        "days.day", lit(0.0), lambda sum_, day: sum_ + effect_of[day]
    ) / size("days")


def estimate_vehicle_effects(history: DataFrame, sweeps: int = 10) -> DataFrame:
    """Each plate's raw and adjusted km per litre after ``sweeps`` alternations, starting from day effects of 0."""
    vehicles = materialize(_vehicle_series(history), "vehicle-series")
    effect = col("mean")
    for _ in range(sweeps - 1):
        effect = _estimate_vehicle_effect(_estimate_day_effects(vehicles, effect))
    return vehicles.select(
        "plate",
        size("days").cast("long").alias("driven_days"),
        exp("mean").alias("raw_km_per_litre"),
        exp(effect).alias("adjusted_km_per_litre"),
    )
