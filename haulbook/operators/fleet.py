"""Fleet membership over time.

Every table keyed by plate is deduplicated to one row per plate before it is joined, so duplicate registry rows cause
neither join fan-out nor skew. Plates match exactly and are never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    trunc,
    try_element_at,
)

from haulbook.functions.periods import date_array, get_sync_window, window_first_day
from haulbook.functions.values import has_activity, has_plate, is_active_status
from haulbook.operators.ordered import first_per_key
from haulbook.operators.skew import join_lookup
from haulbook.operators.status import (
    get_valid_entries,
    get_status_as_of,
    build_status_spans,
)
from haulbook.rules import DEFAULT_FLEET_RULES, FleetRules
from haulbook.sources.tables import Registry

VEHICLE_COLUMNS = ("plate", "brand", "model", "fleet", "vehicle_group")


def get_status_entries(registry: Registry) -> DataFrame:
    """Return the registry's valid status entries; see `get_valid_entries`."""
    return get_valid_entries(registry.status_history, registry.vehicle_status)


def get_own_fleet_plates(
    registry: Registry, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Return the distinct plates that have an own-fleet modality row, with that modality as ``fleet``."""
    own_fleet = registry.vehicle_modality.where(col("modality") == rules.own_modality)
    return (
        own_fleet.select("plate")
        .distinct()
        .withColumn("fleet", lit(rules.own_modality))
    )


def with_brand_and_model(vehicles: DataFrame, registry: Registry) -> DataFrame:
    """Add ``brand`` and ``model``, dropping vehicles with unmatched ids."""
    return join_lookup(
        join_lookup(vehicles, registry.vehicle_brand, "brand_id"),
        registry.vehicle_model,
        "model_id",
    )


def with_vehicle_group(vehicles: DataFrame, registry: Registry) -> DataFrame:
    """Add ``vehicle_group`` by joining through the body type, dropping vehicles with unmatched ids."""
    groups = registry.vehicle_group.withColumnRenamed("description", "vehicle_group")
    return join_lookup(
        join_lookup(vehicles, registry.body_type, "body_type_id"), groups, "group_id"
    )


def without_trailers(
    vehicles: DataFrame, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Drop trailers, which have no engine data, and vehicles with a null group name."""
    return vehicles.where(~col("vehicle_group").contains(rules.trailer_marker))


def get_eligible_vehicles(
    registry: Registry, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Return own-fleet, non-trailer vehicles with their labels.

    Deduplicates by plate, keeping the qualifying row with the lowest ids.
    """
    enriched = with_vehicle_group(
        with_brand_and_model(registry.vehicle.where(has_plate()), registry), registry
    )
    vehicles = first_per_key(
        without_trailers(enriched, rules),
        ["plate"],
        ["brand_id", "model_id", "body_type_id"],
    )
    return vehicles.join(get_own_fleet_plates(registry, rules), "plate").select(
        *VEHICLE_COLUMNS
    )


def get_vehicles_with_status(
    registry: Registry, as_of: date, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Return the eligible vehicles with any known status at the end of ``as_of``."""
    statuses = get_status_as_of(get_status_entries(registry), as_of)
    return (
        get_eligible_vehicles(registry, rules)
        .join(statuses, "plate")
        .select(*VEHICLE_COLUMNS, "status", "status_ts")
    )


def filter_active(
    vehicles: DataFrame, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Keep vehicles with an active status and add a placeholder ``traction``, which the registry does not record."""
    return vehicles.where(is_active_status(rules)).withColumn(
        "traction", lit(rules.traction_placeholder)
    )


def active_fleet(
    registry: Registry, as_of: date, rules: FleetRules = DEFAULT_FLEET_RULES
) -> DataFrame:
    """Return the active fleet at the end of ``as_of``.

    Only the latest status is checked, so a sold vehicle cannot qualify through an earlier active status.
    """
    return filter_active(get_vehicles_with_status(registry, as_of, rules), rules)


def _get_vehicles_by_run(
    registry: Registry, run_dates: Sequence[date], rules: FleetRules
) -> DataFrame:
    """Return the result of `get_vehicles_with_status` at each run's cutoff, in a single pass over the status log."""
    runs = sorted(set(run_dates))
    cutoffs = [get_sync_window(run)[1] for run in runs]
    if len(runs) < 2:
        # With no runs the result is empty, so an arbitrary date is enough to get the schema.
        vehicles = get_vehicles_with_status(
            registry, cutoffs[0] if runs else date(2000, 1, 1), rules
        )
        return vehicles.withColumn("run_date", explode(date_array(runs)))
    spans = build_status_spans(get_status_entries(registry), cutoffs[0], cutoffs[-1])
    runs_in_span = F.filter(
        date_array(runs),
        lambda run: date_sub(run, 1).between(col("from_day"), col("to_day")),
    )
    return (
        get_eligible_vehicles(registry, rules)
        .join(spans, "plate")
        .select(
            *VEHICLE_COLUMNS,
            "status",
            "status_ts",
            explode(runs_in_span).alias("run_date"),
        )
    )


def get_fleet_by_run(
    registry: Registry,
    run_dates: Sequence[date],
    rules: FleetRules = DEFAULT_FLEET_RULES,
) -> DataFrame:
    """Return the result of `active_fleet` for each ``run_date``, as of the end of the previous day."""
    return filter_active(_get_vehicles_by_run(registry, run_dates, rules), rules)


def get_fleet_changes(
    registry: Registry,
    run_dates: Sequence[date],
    rules: FleetRules = DEFAULT_FLEET_RULES,
) -> DataFrame:
    """Return the vehicles that joined or left the fleet between consecutive runs.

    ``month_cut_short`` flags those that left mid-month: their earlier days of that month are not fetched again.
    """
    runs = sorted(set(run_dates))
    previous_run = try_element_at(
        map_from_arrays(date_array(runs[1:]), date_array(runs[:-1])), "run_date"
    )
    # A plate has a row in every run from its first status onwards, so lag() returns the previous run's value.
    was_active = lag(is_active_status(rules), 1, False).over(
        Window.partitionBy("plate").orderBy("run_date")
    )
    return (
        _get_vehicles_by_run(registry, runs, rules)
        .withColumns({"was_active": was_active, "previous_run": previous_run})
        .where(
            isnotnull("previous_run") & (col("was_active") != is_active_status(rules))
        )
        .select(
            "run_date",
            "plate",
            "previous_run",
            expr("if(was_active, 'left', 'joined') AS change_type"),
            "status",
            "status_ts",
            (
                col("was_active")
                & (window_first_day() == window_first_day("previous_run"))
            ).alias("month_cut_short"),
        )
    )


def compute_daily_fleet_size(
    registry: Registry,
    first_day: date,
    last_day: date,
    rules: FleetRules = DEFAULT_FLEET_RULES,
) -> DataFrame:
    """Count the active vehicles per group at the end of each day, and how many match the active label exactly.

    Each active span contributes +1 on its first day and -1 on the day after its last. Only the running totals per
    group are exploded into days, not the individual vehicles.
    """
    active_spans = build_status_spans(
        get_status_entries(registry), first_day, last_day
    ).where(is_active_status(rules))
    deltas = (
        active_spans.where("from_day <= to_day")
        .join(get_eligible_vehicles(registry, rules), "plate")
        .withColumn("strict", is_active_status(replace(rules, exact_status=True)))
        .selectExpr(
            "vehicle_group",
            "strict",
            "stack(2, from_day, 1, date_add(to_day, 1), -1) AS (day, step)",
        )
        .groupBy("vehicle_group", "day")
        .agg(
            F.sum("step").alias("step"), expr("sum(if(strict, step, 0)) AS strict_step")
        )
    )
    group_window = Window.partitionBy("vehicle_group").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "vehicles": F.sum("step").over(group_window),
            "strictly_active": F.sum("strict_step").over(group_window),
            "next_step": lead("day").over(group_window),
        }
    )
    return running_totals.where("vehicles > 0").selectExpr(
        "explode(sequence(day, date_sub(next_step, 1))) AS as_of_date",
        "vehicle_group",
        "vehicles",
        "strictly_active",
    )


def compute_utilisation(
    registry: Registry,
    history: DataFrame,
    first_day: date,
    last_day: date,
    rules: FleetRules = DEFAULT_FLEET_RULES,
) -> DataFrame:
    """Count each vehicle's available days per month of a period, and how many of them had activity.

    A day is available if the vehicle is in the fleet at the end of it. Each month's days are encoded as a bitmask to
    avoid exploding spans into days.
    """
    working_days = history.where(
        has_activity() & col("record_date").between(first_day, last_day)
    )
    activity_masks = working_days.groupBy(
        "plate", trunc("record_date", "month").alias("month_start")
    ).agg(expr("bit_or(shiftleft(1L, day(record_date))) AS worked"))
    availability_masks = (
        build_status_spans(get_status_entries(registry), first_day, last_day)
        .where(is_active_status(rules) & expr("from_day <= to_day"))
        .selectExpr(
            "*",
            "explode(sequence(trunc(from_day, 'month'), to_day, INTERVAL 1 MONTH)) AS month_start",
        )
        .selectExpr(
            "*",
            "greatest(from_day, month_start) AS first",
            "least(to_day, last_day(month_start)) AS last",
        )
        .groupBy("plate", "month_start")
        .agg(
            expr(
                "bit_or(shiftleft(2L, day(last)) - shiftleft(1L, day(first))) AS available"
            )
        )
    )
    return (
        availability_masks.join(get_eligible_vehicles(registry, rules), "plate")
        .join(activity_masks, ["plate", "month_start"], "left")
        .selectExpr(
            "plate",
            "month_start",
            "vehicle_group",
            "bit_count(available) AS available_days",
            "bit_count(available & zeroifnull(worked)) AS working_days",
        )
        .selectExpr("*", "working_days / available_days AS utilisation")
    )
