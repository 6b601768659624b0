"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from railtide.plans import (
    dashboard,
    diagnostics,
    features,
    forecasts,
    ingest,
    metrics,
    quality,
    streams,
    trees,
)

JOB_MODULES = (
    ingest,
    quality,
    metrics,
    streams,
    features,
    diagnostics,
    forecasts,
    trees,
    dashboard,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name. Defaults to the ``railtide.plans`` modules."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
