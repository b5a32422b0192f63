"""Registry audits: fleet exclusion reasons, integrity checks and mismatches with the history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from haulbook.functions.values import has_plate, is_active_status
from haulbook.operators.fleet import get_own_fleet_plates, get_status_entries
from haulbook.operators.skew import join_lookup
from haulbook.operators.status import get_status_as_of
from haulbook.rules import DEFAULT_FLEET_RULES, FleetRules
from haulbook.sources.tables import Registry

# Check name -> (checked rows, failing rows), as SQL over the per-plate counts. A null plate matches nothing.
_PLATE_CHECKS = {
    "blank_plate": ("vehicles", "if(plate IS NULL OR trim(plate) = '', vehicles, 0)"),
    "repeated_plate": (
        "vehicles",
        "if(plate IS NOT NULL AND vehicles > 1, vehicles, 0)",
    ),
    "unknown_brand": ("vehicles", "unknown_brands"),
    "unknown_model": ("vehicles", "unknown_models"),
    "unknown_body_type": ("vehicles", "unknown_body_types"),
    "no_modality": ("vehicles", "if(plate IS NULL OR modalities IS NULL, vehicles, 0)"),
    "no_history": ("vehicles", "if(plate IS NULL OR entries IS NULL, vehicles, 0)"),
    "modality_conflict": (
        "modalities",
        "if(plate IS NOT NULL AND distinct_modalities > 1, modalities, 0)",
    ),
    "modality_unregistered": (
        "modalities",
        "if(plate IS NULL OR vehicles IS NULL, modalities, 0)",
    ),
    "history_unregistered": (
        "entries",
        "if(plate IS NULL OR vehicles IS NULL, entries, 0)",
    ),
    "unknown_status": ("entries", "unknown_statuses"),
    "null_time": ("entries", "undated_entries"),
    "tied_time": ("entries", "tied_entries"),
}
_COMPARED_LABELS = ("brand", "model", "fleet", "vehicle_group")


def _left_join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join a lookup table and add ``<join_key>_found``, which is null for unmatched rows."""
    return join_lookup(
        df, lookup.selectExpr("*", f"true AS {join_key}_found"), join_key, "left"
    )


def _join_vehicle_dimensions(registry: Registry) -> DataFrame:
    vehicles = _left_join_lookup(registry.vehicle, registry.vehicle_brand, "brand_id")
    vehicles = _left_join_lookup(vehicles, registry.vehicle_model, "model_id")
    return _left_join_lookup(vehicles, registry.body_type, "body_type_id")


def get_exclusion_reasons(
    registry: Registry, as_of: date, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Return the first fleet eligibility check that each registered plate fails, or 'active' if it passes all.

    A plate with several registry rows is evaluated on the row that passes the most checks before failing.
    """
    exclusion_conditions = {
        "unknown_brand": isnull("brand_id_found"),
        "unknown_model": isnull("model_id_found"),
        "unknown_body_type": isnull("body_type_id_found"),
        "unknown_group": isnull("group_id_found"),
        "unnamed_group": isnull("description"),
        "trailer": col("description").contains(rules.trailer_marker),
    }
    tests_passed = (
        array_position(array(*exclusion_conditions.values(), lit(True)), True).cast(
            "int"
        )
        - 1
    )
    plates = (
        _left_join_lookup(
            _join_vehicle_dimensions(registry), registry.vehicle_group, "group_id"
        )
        .where("plate IS NOT NULL")
        .groupBy("plate")
        .agg(
            F.max(tests_passed).alias("tests_passed"), count("*").alias("registry_rows")
        )
    )
    reason = (
        when(~has_plate(), "blank_plate")
        .when(isnull("fleet"), "not_own_fleet")
        .when(
            col("tests_passed") < len(exclusion_conditions),
            get(lit(list(exclusion_conditions)), "tests_passed"),
        )
        .when(isnull("status_ts"), "no_status")
        .when(~is_active_status(rules), "status_not_active")
        .otherwise("active")
    )
    return (
        plates.join(get_own_fleet_plates(registry, rules), "plate", "left")
        .join(get_status_as_of(get_status_entries(registry), as_of), "plate", "left")
        .select("plate", reason.alias("reason"), "registry_rows")
    )


def _counts_per_plate(registry: Registry) -> DataFrame:
    """Return per-plate counts from the vehicle, modality and status tables; null where a table lacks the plate."""
    vehicles = _join_vehicle_dimensions(registry).selectExpr(
        "plate",
        "1L AS vehicles",
        "bigint(brand_id_found IS NULL) AS unknown_brands",
        "bigint(model_id_found IS NULL) AS unknown_models",
        "bigint(body_type_id_found IS NULL) AS unknown_body_types",
    )
    modalities = (
        registry.vehicle_modality.groupBy("plate", "modality")
        .count()
        .selectExpr(
            "plate",
            "count AS modalities",
            "bigint(modality IS NOT NULL) AS distinct_modalities",
        )
    )
    status_entries = (
        _left_join_lookup(registry.status_history, registry.vehicle_status, "status_id")
        .groupBy("plate", "status_ts")
        .agg(
            count("*").alias("entries"),
            count_if(isnull("status_id_found")).alias("unknown_statuses"),
        )
        .selectExpr(
            "plate",
            "entries",
            "unknown_statuses",
            "if(status_ts IS NULL, entries, 0) AS undated_entries",
            "if(plate IS NOT NULL AND status_ts IS NOT NULL AND entries > 1, entries, 0) AS tied_entries",
        )
    )
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [vehicles, modalities, status_entries],
    )
    return counts.groupBy("plate").agg(
        *(F.sum(name).alias(name) for name in counts.columns if name != "plate")
    )


def audit_integrity(registry: Registry) -> DataFrame:
    """Check for blank keys, duplicates, conflicts and broken references.

    Returns one row per check. Each table is scanned once.
    """
    results_sql = ", ".join(
        f"""named_struct(
            'check_name', '{name}', 'checked_rows', zeroifnull(sum({checked_sql})), 'bad_rows', zeroifnull(sum({bad_sql})))"""
        for name, (checked_sql, bad_sql) in _PLATE_CHECKS.items()
    )
    plate_checks = (
        _counts_per_plate(registry)
        .selectExpr(f"array({results_sql}) AS checks")
        .selectExpr("inline(checks)")
    )
    group_check = _left_join_lookup(
        registry.body_type, registry.vehicle_group, "group_id"
    ).selectExpr(
        "'unknown_group' AS check_name",
        "count(*) AS checked_rows",
        "count_if(group_id_found IS NULL) AS bad_rows",
    )
    return plate_checks.unionByName(group_check)


def find_attribute_drift(history: DataFrame, fleet: DataFrame) -> DataFrame:
    """Find stored attributes of fleet vehicles that differ from the registry, with their day count and date range."""
    stored = history.groupBy("plate", *_COMPARED_LABELS).agg(
        count("*").alias("days"),
        F.min("record_date").alias("first_day"),
        F.max("record_date").alias("last_day"),
    )
    current = fleet.select("plate", struct(*_COMPARED_LABELS).alias("registry"))
    stack_args = ", ".join(
        f"'{name}', {name}, registry.{name}" for name in _COMPARED_LABELS
    )
    return (
        stored.join(current, "plate")
        .selectExpr(
            "*",
            f"stack({len(_COMPARED_LABELS)}, {stack_args}) AS (attribute, stored_value, registry_value)",
        )
        .where("stored_value IS DISTINCT FROM registry_value")
        .groupBy("plate", "attribute", "stored_value", "registry_value")
        .agg(
            F.sum("days").alias("stored_days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def find_misspelt_plates(
    vehicle: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find plates in ``tables`` that match a registered plate only after normalising case and whitespace.

    All other joins match plates exactly, so these rows join to no vehicle. ``registered_as`` is the likely match.
    """
    normalised_plate = upper(regexp_replace("plate", r"[\t-\r\p{Z}]", ""))
    registered = vehicle.select("plate").distinct()
    plate_lookup = (
        registered.groupBy(normalised_plate.alias("bare"))
        .agg(F.min("plate").alias("registered_as"))
        .where("bare <> ''")
    )
    plate_refs = reduce(
        DataFrame.union, (df.select(lit(name), "plate") for name, df in tables.items())
    )
    counts = (
        plate_refs.toDF("table_name", "plate")
        .groupBy("table_name", "plate")
        .agg(count("*").alias("lost_rows"))
    )
    misspelt = counts.join(registered, "plate", "left_anti").join(
        plate_lookup, normalised_plate == col("bare")
    )
    return misspelt.select("table_name", "plate", "lost_rows", "registered_as")
