"""Fuel efficiency reports over the driven days in the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    expr,
    median,
    struct,
    try_divide,
    var_pop,
)

from haulbook.functions.values import is_driven_day, is_positive
from haulbook.operators.ordered import OrderedGroups
from haulbook.operators.skew import join_lookup
from haulbook.operators.usage import ROLLUP_COLUMNS
from haulbook.schemas import HISTORY_KEY, MONTH_COLUMNS
from haulbook.sources.scratch import materialize

_RANK_DECIMALS = 9
# Below this median absolute deviation, a vehicle's rate is effectively constant and deviations cannot be normalized.
_MIN_DEVIATION = 1e-6


def rank_by_efficiency(history: DataFrame) -> DataFrame:
    """Rank vehicles by km per litre within their group and month; ``expected_fuel`` is their use at the group's rate.

    One group can contain most of the fleet, so skewed groups are ranked in slices.
    """
    vehicle_months = materialize(
        history.where(is_driven_day())
        .groupBy(*MONTH_COLUMNS, "vehicle_group", "plate")
        .agg(
            F.sum("distance_km").alias("distance_km"),
            F.sum("fuel_total").alias("fuel_total"),
        )
        .selectExpr("*", "distance_km / fuel_total AS km_per_litre")
        .withColumn("rounded", F.round("km_per_litre", _RANK_DECIMALS)),
        "vehicle-months",
    )
    group_keys = [*MONTH_COLUMNS, "vehicle_group"]
    group_rates = (
        vehicle_months.groupBy(*group_keys)
        .agg(expr("sum(distance_km) / sum(fuel_total) AS group_km_per_litre"))
        .select(struct(*group_keys).alias("peers"), "group_km_per_litre")
    )
    order = [desc("rounded"), "plate"]
    ranked = (
        OrderedGroups.of(vehicle_months, group_keys, order)
        .with_rank("rank", shared_by="rounded")
        .rows()
    )
    return join_lookup(
        ranked.withColumn("peers", struct(*group_keys)), group_rates, "peers"
    ).selectExpr(
        *group_keys,
        "plate",
        "km_per_litre",
        "group_km_per_litre",
        "fuel_total",
        "try_divide(distance_km, group_km_per_litre) AS expected_fuel",
        "int(rank) AS efficiency_rank",
    )


def find_fuel_outliers(
    history: DataFrame, threshold: float = 5.0, min_days: int = 10
) -> DataFrame:
    """Find days with litres per km more than ``threshold`` median absolute deviations above the vehicle's median."""
    vehicle_window = Window.partitionBy("plate")
    return (
        history.where(is_driven_day())
        .selectExpr(*HISTORY_KEY, "fuel_total / distance_km AS litres_per_km")
        .withColumns(
            {
                "days": count("*").over(vehicle_window),
                "median_rate": median("litres_per_km").over(vehicle_window),
            }
        )
        .where(col("days") >= min_days)
        .withColumn(
            "median_deviation",
            median(expr("abs(litres_per_km - median_rate)")).over(vehicle_window),
        )
        .withColumn(
            "deviations",
            expr("try_divide(litres_per_km - median_rate, median_deviation)"),
        )
        .where(
            (col("median_deviation") >= _MIN_DEVIATION)
            & (col("deviations") > threshold)
        )
        .drop("days")
    )


def correlate_score_with_efficiency(
    history: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the score-efficiency correlation and the on-board computer's overestimation factor per vehicle model."""
    model_stats = (
        history.where(
            is_driven_day() & is_positive("score") & is_positive("onboard_avg")
        )
        .selectExpr("*", "distance_km / fuel_total AS efficiency")
        .groupBy(*ROLLUP_COLUMNS)
        .agg(
            count("*").alias("vehicle_days"),
            count_distinct("plate").alias("vehicles"),
            expr(
                "min(score) < max(score) AND min(efficiency) < max(efficiency) AS varies"
            ),
            covar_pop("score", "efficiency").alias("covariance"),
            var_pop("score").alias("score_variance"),
            var_pop("efficiency").alias("efficiency_variance"),
            avg(try_divide("onboard_avg", "efficiency")).alias("onboard_ratio"),
        )
    )
    return model_stats.where(col("vehicle_days") >= min_days).selectExpr(
        *ROLLUP_COLUMNS,
        "vehicle_days",
        "vehicles",
        "if(varies, try_divide(covariance, sqrt(score_variance * efficiency_variance)), NULL) AS correlation",
        "if(varies, try_divide(covariance, score_variance), NULL) AS km_per_litre_per_point",
        "onboard_ratio",
    )
