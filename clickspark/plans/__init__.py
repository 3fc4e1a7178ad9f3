"""Named queries that each run one job or report on a captured dataset and return the result.

A query is a function with the signature `(spark, data_dir)`; see `clickspark.sources.captures` for the
input tables. Queries that write output use a new directory under `spark.checkpoint.dir` and return the
data read back from it. If a query has a plain SQL equivalent, it is defined alongside as `<NAME>_SQL`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
