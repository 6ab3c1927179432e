"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelpace.queries import (
    changes,
    dashboards,
    experience,
    places,
    preparation,
    statistics,
    steps,
    supply,
    timeline,
)
from parcelpace.sources.raw import SourceDir

Query = Callable[[SparkSession, SourceDir], DataFrame]

_MODULES = (
    preparation,
    steps,
    dashboards,
    timeline,
    places,
    supply,
    experience,
    statistics,
    changes,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
