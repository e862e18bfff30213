"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlake.queries import (
    customers,
    datasets,
    drift,
    lakehouse,
    profiling,
    registry,
    releases,
    scoring,
    streams,
    telemetry,
    training,
)

_MODULES = (
    lakehouse,
    customers,
    profiling,
    datasets,
    training,
    registry,
    scoring,
    releases,
    drift,
    telemetry,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
