"""Sync windows and arithmetic on timezone-naive local timestamps.

A run covers the first day of yesterday's month through the end of yesterday, so a run on the 1st covers the whole
previous month. Nothing here depends on the system clock or the session time zone: every day has 24 hours.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    date_sub,
    expr,
    lit,
    month,
    reverse,
    split,
    trunc,
    year,
)


class SyncWindow(NamedTuple):
    """Inclusive date range covered by a run. ``str()`` shows it in both ISO and day/month/year formats."""

    first_day: date
    last_day: date

    def __str__(self) -> str:
        return f"{self.first_day} to {self.last_day} ({self.first_day:%d/%m/%Y} to {self.last_day:%d/%m/%Y})"


def get_sync_window(run_date: date) -> SyncWindow:
    """Return the first and last day covered by a run."""
    last_day = run_date - timedelta(days=1)
    return SyncWindow(last_day.replace(day=1), last_day)


def window_last_day(run_date: Column | str = "run_date") -> Column:
    """Return the last day of a run's sync window."""
    return date_sub(run_date, 1)


def window_first_day(run_date: Column | str = "run_date") -> Column:
    """Return the first day of a run's sync window."""
    return trunc(window_last_day(run_date), "month")


def window_bounds(run_date: Column | str = "run_date") -> dict[str, Column]:
    """Return ``window_start`` and ``window_end``, the inclusive sync window bounds as local timestamps."""
    return {
        "window_start": day_start(window_first_day(run_date)),
        "window_end": day_end(window_last_day(run_date)),
    }


def day_start(day: Column | date) -> Column:
    """Return 00:00:00 on ``day``."""
    return lit(day).cast("timestamp_ntz")


def day_end(day: Column | date) -> Column:
    """Return 23:59:59 on ``day``, the inclusive cutoff for statuses. 23:59:59.5 falls after the cutoff."""
    return day_start(day) + expr("INTERVAL '23:59:59' HOUR TO SECOND")


def first_effective_day(col_name: str) -> Column:
    """Return the first day whose 23:59:59 cutoff is at or after the column's timestamp."""
    return expr(f"CAST(`{col_name}` + INTERVAL '0.999999' SECOND AS DATE)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


def year_month_columns(date_col: Column | str) -> dict[str, Column]:
    """Derive ``year`` and ``month`` columns from a date column."""
    return {"year": year(date_col), "month": month(date_col)}


def formatted_date_columns(date_col: str) -> dict[str, Column]:
    """Format a date column as ``iso_text`` (2024-01-05) and ``day_month_year`` (05/01/2024)."""
    iso_date = col(date_col).cast("string")
    return {
        "iso_text": iso_date,
        "day_month_year": array_join(reverse(split(iso_date, "-")), "/"),
    }


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Check whether the column is in ``dates``, which may be empty. The predicate can be pushed down to skip files."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{col_name}` IN ({date_literals})" if date_literals else "false")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from ``dates``, which may be empty."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")
