"""Predict the probability that a vehicle enters the workshop within two weeks.

Efficiency and driving score decline in the weeks before a visit and recover after it. The model is a logistic
regression on their decline since the last visit and on the vehicle's visit history. It is trained on examples from
earlier cutoffs, with point-in-time features that use only the data available at each cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, when

from haulbook.functions.values import clamp, is_driven_day
from haulbook.models.common import MAX_SCORE, fit_logistic, reported_score
from haulbook.operators.skew import join_lookup
from haulbook.rules import WORKSHOP_LABEL
from haulbook.sources.scratch import materialize

HORIZON_WEEKS = 2
TRAINING_CUTOFFS = 8
_DECLINE_FEATURES = {
    "week_sag": ("efficiency", 1),
    "fortnight_sag": ("efficiency", 2),
    "score_sag": ("score", 2),
}
# Values outside this range indicate bad data rather than vehicle wear.
_DECLINE_RANGE = (-0.05, 0.2)
_FEATURES = (*_DECLINE_FEATURES, "log_visits", "just_serviced", "silent_week")


def _explode_by_cutoff(
    df: DataFrame, cutoffs: list[int], lookahead_weeks: int
) -> DataFrame:
    """Repeat each ``week`` for every cutoff whose history or lookahead includes it.

    Adds ``age`` in weeks, where 1 is the week before the cutoff.
    """
    return (
        df.withColumn("cutoff", explode(lit(cutoffs)))
        .selectExpr("*", "cutoff - week AS age")
        .where(f"age > {-lookahead_weeks}")
    )


def _with_week_index(
    df: DataFrame, date_sql: str, cutoff: date, lookahead_weeks: int
) -> DataFrame:
    """Keep rows up to ``lookahead_weeks`` after the cutoff and add a ``week`` index. Week 0 starts at the cutoff."""
    filtered = df.where(
        f"{date_sql} < DATE '{cutoff + timedelta(weeks=lookahead_weeks)}'"
    )
    return filtered.selectExpr(
        "*", f"floor(datediff({date_sql}, DATE '{cutoff}') / 7) AS week"
    )


def _summarize_visits(
    entries: DataFrame, cutoff: date, cutoffs: list[int]
) -> DataFrame:
    """Summarize all prior workshop visits per plate and cutoff, and flag whether one followed within the horizon."""
    visit_weeks = _with_week_index(
        entries, "date(status_ts)", cutoff, HORIZON_WEEKS
    ).select("plate", "week")
    return (
        _explode_by_cutoff(visit_weeks.distinct(), cutoffs, HORIZON_WEEKS)
        .groupBy("plate", "cutoff")
        .agg(
            expr("bool_or(age <= 0) AS entered_workshop"),
            expr("count_if(age > 0) AS visits"),
            expr("min(if(age > 0, age, NULL)) AS visit_age"),
        )
    )


def _weekly_averages(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute the mean log efficiency and mean score per plate and week.

    The efficiency mean excludes the week's worst day, which may reflect a fuel leak.
    """
    days = _with_week_index(history, "record_date", cutoff, 0).withColumn(
        "level", when(is_driven_day(), expr("ln(distance_km) - ln(fuel_total)"))
    )
    return days.groupBy("plate", "week").agg(
        expr(
            "coalesce(try_divide(sum(level) - min(level), count(level) - 1), min(level)) AS efficiency"
        ),
        (avg(reported_score()) / MAX_SCORE).alias("score"),
    )


def _build_examples(
    weekly_metrics: DataFrame, visits: DataFrame, cutoffs: list[int]
) -> DataFrame:
    """Build the features and label for each cutoff and each plate that reported in the two weeks before it."""

    def compute_decline(metric: str, weeks: int) -> Column:
        """Return how far the recent average, since the last visit, falls below the vehicle's baseline."""
        is_recent_sql = f"age <= {weeks} AND (visit_age IS NULL OR age < visit_age)"
        baseline_sql = f"avg({metric}) + stddev_pop({metric}) / 2"
        return clamp(
            expr(f"{baseline_sql} - avg(if({is_recent_sql}, {metric}, NULL))"),
            *_DECLINE_RANGE,
        )

    return (
        _explode_by_cutoff(weekly_metrics, cutoffs, 0)
        .join(visits, ["plate", "cutoff"], "left")
        .groupBy("plate", "cutoff")
        .agg(
            expr("coalesce(bool_or(entered_workshop), false) AS entered_workshop"),
            *(
                compute_decline(*definition).alias(name)
                for name, definition in _DECLINE_FEATURES.items()
            ),
            expr("log1p(max(visits)) AS log_visits"),
            expr(f"int(min(visit_age) <= {HORIZON_WEEKS}) AS just_serviced"),
            expr("min(age) - 1 AS silent_week"),
        )
        .where(f"silent_week < {HORIZON_WEEKS}")
    )


def predict_workshop_risk(
    history: DataFrame,
    status_history: DataFrame,
    vehicle_status: DataFrame,
    cutoff: date,
    label: str = WORKSHOP_LABEL,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each reporting plate's ``risk`` for the two weeks from ``cutoff``, alongside the actual outcome.

    The classifier is fitted on one example per plate for each of the last ``training_cutoffs`` weeks whose outcome is
    fully observed by the cutoff. Each example's features use all earlier rows of both tables.
    """
    cutoffs = [0, *range(-HORIZON_WEEKS, -HORIZON_WEEKS - training_cutoffs, -1)]
    workshop_entries = join_lookup(
        status_history, vehicle_status.where(col("status") == label), "status_id"
    )
    visits = _summarize_visits(workshop_entries, cutoff, cutoffs)
    examples = materialize(
        _build_examples(_weekly_averages(history, cutoff), visits, cutoffs), "examples"
    )
    risk = fit_logistic(examples.where("cutoff < 0"), "entered_workshop", _FEATURES)
    return examples.where("cutoff = 0").select(
        "plate", "entered_workshop", F.round(risk, 6).alias("risk")
    )
