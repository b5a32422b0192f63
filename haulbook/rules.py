"""Business rules that can be configured per deployment, and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Registry labels that get special handling in reports.
WORKSHOP_LABEL = "EM MANUTENÇÃO"
INACTIVE_LABEL = "INATIVO"

# JSON keys the service may use for each field, in priority order.
# Fields are listed in validation order.
FIELD_ALIASES = (
    ("record_date", ("date", "startDate", "period", "data")),
    ("distance_km", ("totalMileage", "mileage", "distance", "kmTotal")),
    ("fuel_total", ("totalConsumption", "consumption", "fuelConsumption")),
    ("score", ("generalScore", "score")),
    ("avg_speed", ("averageSpeed", "avgSpeed")),
    ("onboard_avg", ("boardComputerAverage", "averageConsumption")),
    ("odometer", ("odometer", "endOdometer")),
)


@dataclass(frozen=True)
class FleetRules:
    """Rules for selecting which registered vehicles to sync.

    A status is treated as active when its upper-cased label *contains* ``active_label``, so "INATIVO" also matches.
    This is the default for compatibility with existing histories; set ``exact_status`` to require an exact match.
    """

    own_modality: str = "FROTA"
    trailer_marker: str = "REBOQUE"
    active_label: str = "ATIVO"
    exact_status: bool = False
    traction_placeholder: str = "NÃO INFORMADO"


@dataclass(frozen=True)
class ResponseRules:
    """Rules for parsing telemetry service responses.

    A distance above ``metres_above`` is assumed to be in metres and is divided by ``metres_per_km`` only once.
    ``accept_bare_array`` treats a top-level JSON array as the record list instead of rejecting it.
    """

    list_names: tuple[str, ...] = ("records", "data")
    member_names: tuple[tuple[str, tuple[str, ...]], ...] = FIELD_ALIASES
    metres_above: float = 100_000.0
    metres_per_km: float = 1000.0
    accept_bare_array: bool = False
    max_attempts: int = 3

    @property
    def known_members(self) -> list[str]:
        """The distinct JSON keys across all field aliases."""
        return list(
            dict.fromkeys(
                alias for _, aliases in self.member_names for alias in aliases
            )
        )


DEFAULT_FLEET_RULES = FleetRules()
DEFAULT_RESPONSE_RULES = ResponseRules()
