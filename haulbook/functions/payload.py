"""Spark SQL expressions for parsing the service's loosely typed JSON.

The service uses different aliases for a field from vehicle to vehicle, and leaves unused aliases null, zero or
empty. A field's value therefore comes from its first *truthy* member: anything but missing, null, false, numeric
zero, or an empty string, array or object. The string "0" is truthy, so the JSON type matters, which is why bodies
are parsed to VARIANT rather than with ``from_json``.

The functions take and return SQL strings. The final expression has several hundred nodes, and passing it to Spark
as SQL is much faster than building it from ``Column`` calls. Malformed input evaluates to null instead of raising
an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from haulbook.rules import ResponseRules
from haulbook.schemas import METRIC_COLUMNS

# Falsy values as Spark serializes them to JSON.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
# Needed because Spark's cast also accepts Java numeric literals, such as 12d and 0x1p3.
_DECIMAL_PATTERN = r"(?i)^\s*[+-]?([\d.]+(e[+-]?\d+)?|nan|inf|infinity)\s*\z"


def struct_type(field_types: Mapping[str, str]) -> str:
    """Return the DDL for a struct type with the given fields."""
    return f"STRUCT<{', '.join(f'`{name}`: {data_type}' for name, data_type in field_types.items())}>"


def struct_expr(field_exprs: Mapping[str, str]) -> str:
    """Build a struct expression with the given fields."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())})"


def parse_json_with_checksum(body: str) -> str:
    """Parse ``body`` into a VARIANT array of the form ``[body, checksum]``.

    ``try_parse_json`` stops after the first value and ignores trailing content. The checksum lets `shape` verify
    that the body was exactly one JSON value.
    """
    return f"try_parse_json(concat('[', {body}, ',', xxhash64({body}), ']'))"


def extract_member(
    document: str, member: str | None = None, kind: str = "VARIANT"
) -> str:
    """Extract the body, or one of its members, from a `parse_json_with_checksum` result.

    The value is cast to the SQL type ``kind``, and is null if the cast fails.
    """
    return f"try_variant_get({document}, '{_json_path(member)}', '{kind}')"


def _json_path(member: str | None) -> str:
    return "$[0]" if member is None else f'$[0]["{member}"]'


def shape(document: str, body: str) -> str:
    """Classify a body parsed by `parse_json_with_checksum` as 'object', 'array' or 'scalar'; null if invalid JSON."""
    return f"""CASE WHEN try_variant_get({document}, '$[1]', 'BIGINT') IS DISTINCT FROM xxhash64({body}) THEN NULL
        WHEN {extract_member(document, kind="STRUCT<_: VARIANT>")} IS NOT NULL THEN 'object'
        WHEN {extract_member(document, kind="ARRAY<VARIANT>")} IS NOT NULL THEN 'array' ELSE 'scalar' END"""


def first_truthy_member_name(document: str, member_names: Sequence[str]) -> str:
    """Return the first of ``member_names`` that is truthy in the body. Non-empty arrays skip serialization."""
    branches = (
        f"""WHEN try_variant_get({document}, '{_json_path(name)}[0]', 'VARIANT') IS NOT NULL
            OR {json_is_truthy(json_text(extract_member(document, name)))} THEN '{name}'"""
        for name in member_names
    )
    return f"CASE {' '.join(branches)} END"


def json_text(variant: str) -> str:
    """Serialize a VARIANT element or member to a compact JSON string."""
    return f"coalesce(to_json({variant}), 'null')"


def json_is_truthy(json_expr: str) -> str:
    """Check whether a compact JSON string represents a truthy value."""
    return f"{json_expr} NOT IN {_FALSY}"


def json_type(json_expr: str) -> str:
    """Return the type name of the value in a compact JSON string."""
    return f"""CASE left({json_expr}, 1)
        WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def raw_record_type(rules: ResponseRules) -> str:
    """Return the struct type of a raw record, with every known member as VARIANT."""
    return struct_type(dict.fromkeys(rules.known_members, "VARIANT"))


def coerced_record_type(rules: ResponseRules) -> str:
    """Return the struct type of a coerced record, with dates as STRING and metrics as DOUBLE.

    For metrics, numeric strings are parsed and true becomes 1. Other non-numeric values become null.
    """
    field_types = {
        name: "DOUBLE" if field in METRIC_COLUMNS else "STRING"
        for field, names in rules.member_names
        for name in names
    }
    return struct_type(field_types)


def first_truthy(
    field: str, member_exprs: Mapping[str, str], default: str = "NULL"
) -> str:
    """Select the expression in ``member_exprs`` for a record's first truthy member, or ``default`` if there is none.

    The record must be in scope as both ``sent`` (raw) and ``coerced``. The coerced value is enough to check most
    members; only potentially falsy ones, such as 0 and "0", are serialized to JSON to distinguish them.
    """
    truthy_fast_path = (
        "{} <> 0"
        if field in METRIC_COLUMNS
        else f"octet_length({{}}) > {max(map(len, _FALSY))}"
    )
    branches = (f"""WHEN sent.`{name}` IS NOT NULL
            AND ({truthy_fast_path.format(f"coerced.`{name}`")} OR {json_is_truthy(json_text(f"sent.`{name}`"))})
            THEN {expr}""" for name, expr in member_exprs.items())
    return f"CASE {' '.join(branches)} ELSE {default} END"


def field_value(field: str, member_names: Sequence[str]) -> str:
    """Return the coerced value of a field's `first_truthy` member. Metrics default to 0 and the date to null."""
    if field not in METRIC_COLUMNS:
        return first_truthy(field, {name: f"coerced.`{name}`" for name in member_names})
    return first_truthy(
        field, {name: _numeric_member(name) for name in member_names}, "0D"
    )


def _numeric_member(name: str) -> str:
    """Return a member's coerced value, or null if the raw value is a non-decimal string.

    Only strings can be cast to BINARY, so the check avoids converting numbers to text.
    """
    return f"if(string(try_cast(sent.`{name}` AS BINARY)) NOT RLIKE r'{_DECIMAL_PATTERN}', NULL, coerced.`{name}`)"


def record_date(text: str) -> str:
    """Parse the first ten characters as year-month-day. Any time or offset is dropped without time zone conversion."""
    return f"if(left({text}, 10) RLIKE r'{_DATE_PATTERN}', try_cast(left({text}, 10) AS DATE), NULL)"


def distance_in_km(distance: str, rules: ResponseRules) -> str:
    """Normalize a distance to kilometres, treating values above ``rules.metres_above`` as metres."""
    return f"if({distance} > {rules.metres_above!r}D, {distance} / {rules.metres_per_km!r}D, {distance})"
