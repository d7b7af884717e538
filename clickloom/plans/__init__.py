"""Ready-to-run queries over a directory of shop tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be expressed in
SQL, a constant named after the function holds the DuckDB reference query, written for clarity rather than scale.
The tests compare each query's output with its reference SQL.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def available_plans() -> dict[str, Plan]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
