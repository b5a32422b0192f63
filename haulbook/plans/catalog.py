"""Plan lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from haulbook.plans import (
    database,
    fleet,
    history,
    models,
    readings,
    responses,
    status,
    steps,
    streams,
    sync,
    usage,
)

_MODULES = (
    sync,
    database,
    responses,
    fleet,
    status,
    history,
    usage,
    readings,
    streams,
    models,
    steps,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
