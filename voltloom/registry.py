"""The named queries: every function that runs on a session and a folder of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from voltloom.exports import queries as exports
from voltloom.models import queries as models
from voltloom.plans.ageing import queries as ageing
from voltloom.plans.catalog import queries as catalog
from voltloom.plans.cycles import queries as cycles
from voltloom.plans.frame import queries as frame
from voltloom.plans.quality import queries as quality
from voltloom.plans.signals import queries as signals


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of all `queries` modules by name, subject by subject."""
    return {
        name: member
        for module in (
            catalog,
            signals,
            frame,
            cycles,
            ageing,
            quality,
            exports,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
