"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from annals.queries import (
    audits,
    deliveries,
    estimates,
    feed,
    learning,
    maintenance,
    merges,
    reviews,
    runs,
    snapshots,
    streams,
    timeline,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    merges,
    deliveries,
    snapshots,
    maintenance,
    audits,
    timeline,
    reviews,
    feed,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
