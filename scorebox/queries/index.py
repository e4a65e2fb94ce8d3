"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebox.queries import (
    audits,
    estimates,
    files,
    learned,
    live,
    matches,
    medallion,
    outliers,
    players,
    ratings,
    seasons,
    upkeep,
)

_MODULES = (
    files,
    live,
    medallion,
    upkeep,
    audits,
    matches,
    seasons,
    players,
    outliers,
    estimates,
    ratings,
    learned,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
