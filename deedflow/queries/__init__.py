"""Predefined queries over a data folder. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Queries whose jobs write tables use a temporary folder under ``spark.checkpoint.dir`` and report on the stored
output. To keep the output, call the job in ``deedflow.plans`` or ``deedflow.streaming`` with your own folder.
Where a query can be expressed in plain SQL, ``sql/NAME.sql`` holds the equivalent in DuckDB's dialect.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from deedflow.queries import (
    curation,
    extraction,
    geometry,
    market,
    quality,
    replies,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            extraction,
            replies,
            curation,
            quality,
            geometry,
            market,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the equivalent SQL statements, keyed by query name. They read views named after the data folder's tables."""
    files = resources.files(__name__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
