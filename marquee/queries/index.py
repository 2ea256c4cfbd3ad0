"""Discovery of predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from marquee.queries import (
    catalog,
    dashboard,
    recommendations,
    streams,
    training,
    warehouse,
    writes,
)

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in all query modules, keyed by name."""
    return {
        name: function
        for module in (
            warehouse,
            catalog,
            dashboard,
            writes,
            training,
            recommendations,
            streams,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
