"""Predefined queries over the company's export, each a function of ``(spark, folder)``.

Queries only select inputs and settings; the logic lives in the other packages. Queries that write
use a new folder under ``spark.checkpoint.dir`` and never modify their input. The ``*_sql`` modules
provide equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lakeferry.queries import catalog, integrity, ledger, migration, quality, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (migration, catalog, quality, ledger, integrity, streams)


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
