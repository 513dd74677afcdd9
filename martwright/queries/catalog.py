"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.queries import (
    ads,
    marketing,
    models,
    monitoring,
    orders,
    payment_reports,
    revenue,
    streams,
    touches,
    upkeep,
    users,
)

_MODULES = (
    ads,
    orders,
    payment_reports,
    users,
    touches,
    monitoring,
    upkeep,
    revenue,
    marketing,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
