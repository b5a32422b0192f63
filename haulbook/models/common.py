"""Shared helpers for preparing model inputs and converting fitted MLlib models to column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, from_json, lit, zeroifnull

from haulbook.functions.values import clamp, is_driven_day, positive_or_null
from haulbook.sources.scratch import cached

MAX_SCORE = 100.0
# Larger deviations from a vehicle's typical log efficiency indicate a fuel leak or a fault, not driving behaviour.
MAX_EFFICIENCY_GAP = 0.35
# L2 regularisation keeps the fit solvable when features are constant or collinear.
_RIDGE = 1e-3
# Distributed floating-point sums depend on summation order. Rounding the weights makes predictions reproducible.
_WEIGHT_DECIMALS = 6


def get_driven_days(history: DataFrame) -> DataFrame:
    """Filter to driven days and add ``log_efficiency``, the natural logarithm of km per litre."""
    return history.where(is_driven_day()).selectExpr(
        "*", "ln(distance_km) - ln(fuel_total) AS log_efficiency"
    )


def reported_score() -> Column:
    """Return the daily driving score capped at ``MAX_SCORE``, or null if the service did not report one."""
    return clamp(positive_or_null("score"), 0.0, MAX_SCORE)


def array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a possibly nested list of numbers, avoiding the per-element JVM call of ``lit``."""
    return from_json(lit(json.dumps(values)), data_type)


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the columns into an MLlib vector. Features are assumed to be centred, so nulls are imputed as 0."""
    return array_to_vector(array(*map(zeroifnull, features)).cast("array<double>"))


def fit_linear(
    train_df: DataFrame, label: Column | str, features: Sequence[str], fallback: Column
) -> Column:
    """Fit a linear regression and return its prediction of ``label``, or ``fallback`` if ``train_df`` is empty."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE),
        train_df,
        label,
        features,
        fallback,
    )


def fit_logistic(train_df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, or 0.5 if ``train_df`` is empty."""
    estimator = LogisticRegression(regParam=_RIDGE, family="binomial", tol=1e-5)
    log_odds = _fit(estimator, train_df, label, features, lit(0.0))
    return 1 / (1 + exp(-log_odds))


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    label: Column | str,
    features: Sequence[str],
    fallback: Column,
) -> Column:
    labelled = train_df.select(label, feature_vector(features)).toDF(
        "label", "features"
    )
    with cached(labelled.selectExpr("double(label) AS label", "features")) as cached_df:
        if not cached_df.count():
            return fallback
        model = estimator.fit(cached_df)
    weights = {"1": model.intercept} | {
        f"zeroifnull({name})": w for name, w in zip(features, model.coefficients)
    }
    return expr(
        " + ".join(
            f"double('{weight:.{_WEIGHT_DECIMALS}f}') * {term}"
            for term, weight in weights.items()
        )
    )
