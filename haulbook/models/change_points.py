"""Change point detection for sustained level shifts in each vehicle's fuel efficiency.

Fleet-wide day effects are removed first, and a median filter suppresses single-day outliers. Each driven day is then
tested as a change point by comparing the window before it with the window starting on it. A change point is reported
if the shift is large, significant relative to the vehicle's day-to-day noise, sustained, and a local maximum.
"""

from __future__ import annotations

from math import log1p, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    median,
    sort_array,
    struct,
)

from haulbook.models.common import MAX_EFFICIENCY_GAP, get_driven_days
from haulbook.operators.skew import broadcast_join_by_day
from haulbook.schemas import HISTORY_KEY

# For Gaussian noise, the median absolute difference between consecutive days is this many standard deviations.
_MEDIAN_STEP = 0.954
_MIN_NOISE = 0.005
# A shift is sustained if every day differs from the opposite window's mean by at least this fraction of the shift.
_MIN_SEPARATION = 0.25


def _adjusted_log_efficiency(history: DataFrame) -> DataFrame:
    """Return ``level`` for each driven day: log efficiency minus the fleet's mean deviation on that date."""
    vehicle_median = median("log_efficiency").over(Window.partitionBy("plate"))
    driven_days = get_driven_days(history).withColumn(
        "gap", col("log_efficiency") - vehicle_median
    )
    # Shrink towards zero so that one vehicle's shift is not mistaken for a day effect when few vehicles were driven.
    day_effects = (
        driven_days.where(f"abs(gap) < {MAX_EFFICIENCY_GAP}")
        .groupBy("record_date")
        .agg(expr("round(sum(gap) / (count(*) + 20), 9) AS day_effect"))
    )
    adjusted = broadcast_join_by_day(driven_days, day_effects, "record_date", "left")
    return adjusted.selectExpr(
        *HISTORY_KEY, "log_efficiency - zeroifnull(day_effect) AS level"
    )


def detect_efficiency_changes(
    history: DataFrame,
    span: int = 10,
    min_change: float = 0.08,
    min_strength: float = 5.0,
) -> DataFrame:
    """Return one row per change point, with the first driven day at the new level and km per litre before and after.

    Means are computed over windows of ``span`` driven days on either side. They must differ by at least the fraction
    ``min_change`` and by ``min_strength`` standard errors, and no day may be close to the opposite window's mean.
    """
    by_plate = Window.partitionBy("plate")
    by_day = by_plate.orderBy("record_date")

    def get_level_at(offset: int) -> Column:
        """Return the level ``offset`` rows ahead, or twice as far in the opposite direction at a series boundary."""
        return coalesce(
            lead("level", offset).over(by_day),
            lead("level", -2 * offset).over(by_day),
            "level",
        )

    smoothed = _adjusted_log_efficiency(history).withColumns(
        {
            "smooth": sort_array(array(get_level_at(-1), "level", get_level_at(1)))[1],
            "step": F.abs(col("level") - lag("level").over(by_day)),
        }
    )
    trailing = by_day.rowsBetween(1 - span, 0)
    stats = struct(
        *(
            expr(f"{agg}(smooth)").over(trailing).alias(agg)
            for agg in ("count", "min", "avg", "max")
        )
    )
    noise = greatest(median("step").over(by_plate) / _MEDIAN_STEP, lit(_MIN_NOISE))
    separation = """if(shift > 0,
        least(after.min - before.avg, after.avg - before.max), least(before.min - after.avg, before.avg - after.max))"""
    rank_key = expr("struct(abs(shift) AS size, record_date)")
    return (
        smoothed.withColumns({"side": stats, "noise": noise})
        .withColumns(
            {
                "before": lag("side").over(by_day),
                "after": lead("side", span - 1).over(by_day),
            }
        )
        .where(f"before.count = {span} AND after IS NOT NULL")
        .selectExpr("*", "after.avg - before.avg AS shift")
        .selectExpr("*", f"abs(shift) / (noise * {sqrt(2 / span)}) AS strength")
        .withColumn(
            "is_best",
            rank_key == F.max(rank_key).over(by_day.rowsBetween(1 - span, span - 1)),
        )
        .where(
            f"is_best AND abs(shift) >= {log1p(min_change)} AND strength >= {min_strength}"
        )
        .where(f"{separation} >= abs(shift) * {_MIN_SEPARATION}")
        .selectExpr(
            "plate",
            "record_date AS change_date",
            "if(shift > 0, 'improved', 'worsened') AS direction",
            "exp(before.avg) AS km_per_litre_before",
            "exp(after.avg) AS km_per_litre_after",
            "expm1(shift) AS relative_change",
            "strength",
        )
    )
