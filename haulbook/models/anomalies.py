"""Multivariate anomaly scores over the six metrics of each daily record.

Each metric is converted to a deviation from the vehicle's baseline. The covariance of the deviations is estimated from
the fleet's inliers, and each record is scored by its Mahalanobis distance over its available metrics. A record can
therefore be anomalous when its fuel and on-board average are inconsistent, even if neither is an outlier on its own.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag, log, log1p, median, zeroifnull

from haulbook.functions.values import MAX_DAILY_KM, clamp, positive_or_null
from haulbook.models.common import array_literal
from haulbook.operators.quality import TOLERANCE_KM
from haulbook.schemas import HISTORY_KEY, METRIC_COLUMNS
from haulbook.sources.scratch import materialize

# Wide prior estimate of each deviation's scale. Determines the inliers used for the first covariance estimate.
_INITIAL_SCALES = dict(
    score=0.1,
    distance_km=1.0,
    avg_speed=0.2,
    fuel_total=0.1,
    onboard_avg=0.1,
    odometer=1.0,
)
# Lower bound on each deviation's scale, as a fraction of its prior.
_SCALE_FLOOR = 0.1
# Weight of the prior as a pseudo-count of days, so its influence decreases gradually as the history grows.
_PRIOR_DAYS = 12
_REFITS = 2
# 99.9th percentile of the squared distance for normal records with all six metrics.
_INLIER_THRESHOLD = 22.46
# Added to the squared distance for each NaN, infinite or negative metric; equivalent to six standard deviations.
_INVALID_PENALTY = 36
_METRIC_PAIRS = list(combinations_with_replacement(range(len(METRIC_COLUMNS)), 2))
_DEVIATION_COLUMNS = [f"{metric}_gap" for metric in METRIC_COLUMNS]


def _with_deviations(history: DataFrame) -> DataFrame:
    """Compute each metric's daily deviation from the vehicle's baseline, or null if it is missing or invalid."""
    by_plate = Window.partitionBy("plate")
    by_day = by_plate.orderBy("record_date")
    log_metrics = {metric: log(positive_or_null(metric)) for metric in METRIC_COLUMNS}
    features = {
        "score": clamp(positive_or_null("score") / 100, 0.0, 10.0),
        "distance_km": log_metrics["distance_km"],
        "avg_speed": log_metrics["avg_speed"],
        "fuel_total": log_metrics["fuel_total"] - log_metrics["distance_km"],
        "onboard_avg": log_metrics["onboard_avg"],
    }
    deviations = {
        f"{metric}_gap": feature - median(feature).over(by_plate)
        for metric, feature in features.items()
    }
    deltas = {
        "surplus": positive_or_null("odometer")
        - lag(positive_or_null("odometer")).over(by_day)
        - positive_or_null("distance_km"),
        "unstored_days": datediff("record_date", lag("record_date").over(by_day)) - 1,
    }
    # Missing days can explain an odometer reading that is higher than expected, but not one that is lower.
    residual_km = expr(
        f"surplus - least(greatest(surplus, 0), unstored_days * {MAX_DAILY_KM})"
    )
    num_invalid = " + ".join(
        f"int(coalesce({m} < 0 OR {m} >= double('inf'), false))" for m in METRIC_COLUMNS
    )
    return (
        history.withColumns(deviations | deltas)
        .withColumn(
            "odometer_gap",
            clamp(log1p(F.abs(residual_km) / TOLERANCE_KM) / 4, 0.0, 10.0),
        )
        .selectExpr(
            *HISTORY_KEY, *_DEVIATION_COLUMNS, f"{num_invalid} AS invalid_metrics"
        )
    )


def _weights(covariance: np.ndarray, observed: list[int]) -> list[float]:
    """Return each metric pair's coefficient in the squared Mahalanobis distance over the ``observed`` metrics."""
    precision = np.zeros_like(covariance)
    precision[np.ix_(observed, observed)] = np.linalg.inv(
        covariance[np.ix_(observed, observed)]
    )
    return [float(precision[i, j]) * (1 if i == j else 2) for i, j in _METRIC_PAIRS]


def _with_squared_distance(deviations: DataFrame, covariance: np.ndarray) -> DataFrame:
    """Add the ``squared`` Mahalanobis distance, looking up one of 64 weight vectors by the row's null bitmask."""
    patterns = [
        [i for i in range(len(METRIC_COLUMNS)) if bits >> i & 1]
        for bits in range(2 ** len(METRIC_COLUMNS))
    ]
    weight_lookup = array_literal(
        [_weights(covariance, observed) for observed in patterns],
        "array<array<double>>",
    )
    bitmask = expr(
        " + ".join(
            f"if({name} IS NULL, 0, {1 << i})"
            for i, name in enumerate(_DEVIATION_COLUMNS)
        )
    )
    terms = (
        f"zeroifnull(get(weights, {n})) * gap_{i} * gap_{j}"
        for n, (i, j) in enumerate(_METRIC_PAIRS)
    )
    zero_if_missing = {
        f"gap_{i}": zeroifnull(name) for i, name in enumerate(_DEVIATION_COLUMNS)
    }
    filled = deviations.withColumns(
        {"weights": weight_lookup[bitmask], **zero_if_missing}
    )
    return filled.selectExpr("*", f"{' + '.join(terms)} AS squared")


def _estimate_robust_covariance(deviations: DataFrame) -> np.ndarray:
    """Estimate the deviations' covariance from complete rows. Each refit excludes the previous estimate's outliers."""
    prior_covariance = np.diag(
        [_INITIAL_SCALES[metric] ** 2 for metric in METRIC_COLUMNS]
    )
    covariance = prior_covariance
    for _ in range(_REFITS):
        complete_rows = _with_squared_distance(
            deviations.dropna(subset=_DEVIATION_COLUMNS), covariance
        )
        # Flag inliers instead of filtering: predicate pushdown would inline the whole expression into the scan loop,
        # making the generated code too large for the JVM to compile.
        flagged = complete_rows.selectExpr(
            "*", f"double(squared < {_INLIER_THRESHOLD}) AS ordinary"
        )
        products = (
            f"zeroifnull(sum(ordinary * gap_{i} * gap_{j}))" for i, j in _METRIC_PAIRS
        )
        count, *sums = flagged.selectExpr(
            "zeroifnull(sum(ordinary))", *products
        ).first()
        upper = np.zeros_like(covariance)
        upper[np.triu_indices(len(METRIC_COLUMNS))] = np.round(
            np.divide(sums, count + _PRIOR_DAYS), 9
        )
        prior_weight = _PRIOR_DAYS / (count + _PRIOR_DAYS) + _SCALE_FLOOR**2
        covariance = upper + np.triu(upper, 1).T + prior_weight * prior_covariance
    return covariance


def _most_anomalous_metric(covariance: np.ndarray) -> Column:
    """Return the name of the metric with the largest absolute z-score."""
    z_scores = {
        m: f"abs({m}_gap) / {stddev}D"
        for m, stddev in zip(METRIC_COLUMNS, covariance.diagonal() ** 0.5)
    }
    # The fuel and odometer deviations are derived from distance, so an implausibly high distance takes precedence.
    is_distance_outlier = (
        f"distance_km_gap > 0 AND {z_scores['distance_km']} > {_INLIER_THRESHOLD**0.5}"
    )
    candidates = (
        f"struct({z_scores[m]} AS size, if({m}_gap IS NULL, NULL, '{m}') AS metric)"
        for m in METRIC_COLUMNS
    )
    return expr(
        f"if({is_distance_outlier}, 'distance_km', greatest({', '.join(candidates)}).metric)"
    )


def score_daily_anomalies(history: DataFrame) -> DataFrame:
    """Compute ``unusual_score`` for each daily record: about 0 is normal, and above 5 is a likely anomaly.

    The score is on a standard normal scale regardless of how many metrics were used. ``leading_metric`` is the metric
    that deviates most from the vehicle's baseline, and ``invalid_metrics`` counts NaN, infinite or negative metrics.
    """
    deviations = materialize(_with_deviations(history), "metric-gaps")
    covariance = _estimate_robust_covariance(deviations)
    num_observed = " + ".join(f"int({name} IS NOT NULL)" for name in _DEVIATION_COLUMNS)
    # The Wilson-Hilferty transformation of a chi-squared value with k degrees of freedom.
    z_score = f"(cbrt((squared + {_INVALID_PENALTY} * invalid_metrics) / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k))"
    return (
        _with_squared_distance(deviations, covariance)
        .withColumns(
            {
                "metrics_used": expr(num_observed),
                "leading_metric": _most_anomalous_metric(covariance),
            }
        )
        .selectExpr("*", "nullif(metrics_used + invalid_metrics, 0) AS k")
        .selectExpr(
            *HISTORY_KEY,
            f"round(zeroifnull({z_score}), 3) AS unusual_score",
            "leading_metric",
            "metrics_used",
            "invalid_metrics",
        )
    )
