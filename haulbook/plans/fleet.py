"""Reports on the fleet and the vehicle registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators import fleet, registry_audit
from haulbook.operators.responses import get_logged_run_dates
from haulbook.plans.defaults import (
    AS_OF,
    HISTORY_END,
    HISTORY_START,
    MONTH_END,
    REGISTRY_START,
)
from haulbook.plans.inputs import read_history, read_response_log
from haulbook.rules import FleetRules
from haulbook.schemas import PLATE_TABLES
from haulbook.sources.tables import read_registry, read_table


def active_fleet(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return own-fleet, non-trailer vehicles whose latest status at the end of ``as_of`` contains the active label."""
    return fleet.active_fleet(read_registry(spark, folder), as_of)


def active_fleet_exact_status(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the active fleet using an exact status match, which excludes substring matches such as "INATIVO"."""
    return fleet.active_fleet(
        read_registry(spark, folder), as_of, FleetRules(exact_status=True)
    )


def fleet_exclusion_reasons(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the reason each registered plate is included in or excluded from the active fleet."""
    return registry_audit.get_exclusion_reasons(read_registry(spark, folder), as_of)


def registry_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the blank keys, duplicates, conflicts and broken references that drop vehicles from the sync."""
    return registry_audit.audit_integrity(read_registry(spark, folder))


def daily_fleet_size(
    spark: SparkSession,
    folder: str,
    first_day: date = REGISTRY_START,
    last_day: date = MONTH_END,
) -> DataFrame:
    """Return the active fleet size by vehicle group at the end of each day in the date range."""
    return fleet.compute_daily_fleet_size(
        read_registry(spark, folder), first_day, last_day
    )


def fleet_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicles that joined or left the active fleet between logged runs."""
    return fleet.get_fleet_changes(
        read_registry(spark, folder),
        get_logged_run_dates(read_response_log(spark, folder)),
    )


def history_attribute_drift(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find stored attributes of active vehicles that no longer match the registry."""
    return registry_audit.find_attribute_drift(
        read_history(spark, folder), active_fleet(spark, folder, as_of)
    )


def misspelt_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that match no vehicle because their plate differs from a registered one only in case or spacing."""
    tables = {name: read_table(spark, folder, name) for name in PLATE_TABLES}
    return registry_audit.find_misspelt_plates(
        read_table(spark, folder, "vehicle"), tables
    )


def fleet_utilisation(
    spark: SparkSession,
    folder: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Return the ratio of working days to days in the active fleet for each vehicle and month."""
    return fleet.compute_utilisation(
        read_registry(spark, folder), read_history(spark, folder), first_day, last_day
    )
