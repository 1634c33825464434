"""Entry points for every analysis and job: ``query(spark, source_dir) -> DataFrame``.

Each query reads the source tables and builds its own dependencies. Queries that persist output accept a
``warehouse``, which defaults to a new temporary warehouse so that calls share no state.

Each topic package also contains reference SQL for its results (see ``definitions``), which the tests run
in DuckDB as an independent check.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all topic packages, keyed by name."""
    packages = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
