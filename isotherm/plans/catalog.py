"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from isotherm.plans import (
    climate,
    extracts,
    forecasts,
    ingest,
    kernels,
    models,
    network,
    quality,
    reports,
    stations,
    storage,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        reports,
        forecasts,
        climate,
        quality,
        network,
        models,
        ingest,
        storage,
        stations,
        extracts,
        kernels,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
