"""Predicates and helper expressions for plates, status labels and metrics.

Spark orders NaN above every number, so ``x > 0`` alone is true for NaN. These predicates exclude it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    upper,
    when,
    zeroifnull,
)

from haulbook.rules import DEFAULT_FLEET_RULES, FleetRules

# Maximum plausible daily distance; larger stored values are unit errors.
MAX_DAILY_KM = 2000

_ACTIVITY_PREDICATE = (
    "nanvl({day}distance_km, 0D) > 0 OR nanvl({day}fuel_total, 0D) > 0"
)


def has_plate() -> Column:
    """Check that the plate is not null, empty or only spaces. The plate value itself is never trimmed."""
    return expr("plate IS NOT NULL AND trim(plate) <> ''")


def is_finite(col_name: str) -> Column:
    """Check that the column is neither NaN nor infinite. Nulls propagate."""
    return expr(f"abs(`{col_name}`) < double('inf')")


def is_positive(col_name: str) -> Column:
    """Check that the column is finite and greater than 0. Nulls propagate."""
    return expr(f"`{col_name}` > 0 AND `{col_name}` < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(is_finite(col_name), col(col_name))


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null. A stored 0 means a missing value."""
    return when(is_positive(col_name), col(col_name))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(column))


def has_activity() -> Column:
    """Check that the daily record has positive distance or fuel use. Only these records are written to the history."""
    return expr(_ACTIVITY_PREDICATE.format(day=""))


def active_records() -> Column:
    """Filter the ``records`` array to the elements that satisfy `has_activity`."""
    return expr(f"filter(records, item -> {_ACTIVITY_PREDICATE.format(day='item.')})")


def has_plausible_distance() -> Column:
    """Check that the daily distance is positive and at most `MAX_DAILY_KM`."""
    return expr(f"distance_km > 0 AND distance_km <= {MAX_DAILY_KM}")


def is_driven_day() -> Column:
    """Check that the daily record has a plausible distance and positive fuel use, as needed for fuel efficiency."""
    return has_plausible_distance() & is_positive("fuel_total")


def is_active_status(rules: FleetRules = DEFAULT_FLEET_RULES) -> Column:
    """Check whether ``status`` matches the active label. A null status gives false."""
    label = upper("status")
    matches = (
        label == rules.active_label
        if rules.exact_status
        else label.contains(rules.active_label)
    )
    return coalesce(matches, lit(False))


def clamp(column: Column | str, low: float, high: float) -> Column:
    """Clamp ``column`` to the range ``[low, high]``. Nulls propagate."""
    return when(isnotnull(column), least(greatest(column, lit(low)), lit(high)))
