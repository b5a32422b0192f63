"""Tests for active fleet selection and sync window bounds."""

import pytest

from haulbook.functions.periods import window_bounds, get_sync_window
from haulbook.operators.fleet import active_fleet, get_fleet_by_run
from haulbook.operators.registry_audit import get_exclusion_reasons
from haulbook.rules import FleetRules
from haulbook.sources.tables import read_registry
from tests.crafted import LOOKUP_TABLES
from tests.support import assert_same_rows, at, day, values, write_tables

AS_OF = day("2024-01-20")
ACTIVE = 1
MIXED_CASE = 2
INACTIVE = 3
SOLD = 4
UNLABELLED = 5
DEACTIVATED = 7
UNKNOWN = 99
ACTIVE_SINCE_DECEMBER = (ACTIVE, "2023-12-01")

# Plate -> (expected inclusion or exclusion reason, overrides). The default is a long-active own-fleet truck.
CASES = {
    "plain": ("active", {}),
    " padded ": ("active", {}),
    "\t": ("active", {}),
    "  ": ("blank_plate", {}),
    "mixed case": ("active", {"log": [(MIXED_CASE, "2023-12-01")]}),
    "inactive": ("active", {"log": [ACTIVE_SINCE_DECEMBER, (INACTIVE, "2024-01-10")]}),
    "deactivated": ("status_not_active", {"log": [(DEACTIVATED, "2023-12-01")]}),
    "sold": (
        "status_not_active",
        {"log": [ACTIVE_SINCE_DECEMBER, (SOLD, "2024-01-10")]},
    ),
    "sold at the cutoff": (
        "status_not_active",
        {"log": [ACTIVE_SINCE_DECEMBER, (SOLD, "2024-01-20 23:59:59")]},
    ),
    "sold just after": (
        "active",
        {"log": [ACTIVE_SINCE_DECEMBER, (SOLD, "2024-01-20 23:59:59.5")]},
    ),
    "tied": ("active", {"log": [(SOLD, "2024-01-10"), (ACTIVE, "2024-01-10")]}),
    "back-dated sale": (
        "active",
        {"log": [ACTIVE_SINCE_DECEMBER, (SOLD, "2023-01-01")]},
    ),
    "unknown status": (
        "active",
        {"log": [ACTIVE_SINCE_DECEMBER, (UNKNOWN, "2024-01-10")]},
    ),
    "unlabelled status": (
        "status_not_active",
        {"log": [ACTIVE_SINCE_DECEMBER, (UNLABELLED, "2024-01-10")]},
    ),
    "no entries": ("no_status", {"log": []}),
    "hired": ("not_own_fleet", {"modalities": ["AGREGADO", "frota"]}),
    "owned twice": ("active", {"modalities": ["FROTA", "FROTA", "AGREGADO"]}),
    "trailer": ("trailer", {"ids": [(1, 1, 2)]}),
    "lower-case trailer": ("active", {"ids": [(1, 1, 3)]}),
    "unnamed group": ("unnamed_group", {"ids": [(1, 1, 4)]}),
    "lost group": ("unknown_group", {"ids": [(1, 1, 6)]}),
    "lost body type": ("unknown_body_type", {"ids": [(1, 1, None)]}),
    "lost model": ("unknown_model", {"ids": [(1, 9, 1), (9, 1, 1)]}),
    "lost brand": ("unknown_brand", {"ids": [(9, 9, 9)]}),
    "listed thrice": ("active", {"ids": [(3, 1, 1), (2, 2, 5), (1, 1, 2)]}),
}


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    overrides = {plate: case[1] for plate, case in CASES.items()}
    status_log = [
        (plate, status, at(time))
        for plate in CASES
        for status, time in overrides[plate].get("log", [ACTIVE_SINCE_DECEMBER])
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("registry"),
        vehicle=[
            (plate, *ids)
            for plate in CASES
            for ids in overrides[plate].get("ids", [(1, 1, 1)])
        ],
        vehicle_modality=[
            (plate, modality)
            for plate in CASES
            for modality in overrides[plate].get("modalities", ["FROTA"])
        ],
        status_history=[(seq, *entry) for seq, entry in enumerate(status_log)],
        **LOOKUP_TABLES,
    )
    return read_registry(spark, folder)


def expected_fleet():
    return sorted(plate for plate, (reason, _) in CASES.items() if reason == "active")


def test_fleet_has_each_qualifying_plate_once(registry):
    assert values(active_fleet(registry, AS_OF), "plate") == expected_fleet()


def test_exclusion_reasons_match_expected_for_every_plate(registry):
    reasons = dict(values(get_exclusion_reasons(registry, AS_OF), "plate", "reason"))
    assert reasons == {plate: reason for plate, (reason, _) in CASES.items()}


def test_exact_status_excludes_inactive_vehicles(registry):
    plates = values(
        active_fleet(registry, AS_OF, FleetRules(exact_status=True)), "plate"
    )
    assert plates == [plate for plate in expected_fleet() if plate != "inactive"]


def test_duplicate_plate_uses_labels_from_lowest_qualifying_ids(registry):
    vehicle = active_fleet(registry, AS_OF).where("plate = 'listed thrice'")
    assert values(vehicle, "brand", "model", "vehicle_group", "traction") == [
        ("Alfa ", None, "TOCO", "NÃO INFORMADO")
    ]


def test_each_run_uses_fleet_as_of_previous_day(registry):
    run_dates = [
        day(text)
        for text in (
            "2023-12-01",
            "2024-01-10",
            "2024-01-11",
            "2024-01-21",
            "2024-01-22",
        )
    ]
    fleets = get_fleet_by_run(registry, run_dates)
    for run_date in run_dates:
        actual = fleets.where(fleets.run_date == run_date).drop("run_date")
        assert_same_rows(
            actual,
            active_fleet(registry, get_sync_window(run_date)[1]),
            may_be_empty=run_date == run_dates[0],
        )


@pytest.mark.parametrize(
    ("run_date", "first_day", "last_day"),
    [
        ("2024-01-21", "2024-01-01", "2024-01-20"),
        ("2024-01-02", "2024-01-01", "2024-01-01"),
        ("2024-01-01", "2023-12-01", "2023-12-31"),
        ("2024-03-01", "2024-02-01", "2024-02-29"),
    ],
)
def test_sync_window_is_month_to_date_as_of_previous_day(
    spark, run_date, first_day, last_day
):
    bounds = spark.sql(f"SELECT DATE '{run_date}' AS run_date").withColumns(
        window_bounds()
    )
    assert values(bounds, "window_start", "window_end") == [
        (at(first_day), at(f"{last_day} 23:59:59"))
    ]
    assert get_sync_window(day(run_date)) == (day(first_day), day(last_day))
