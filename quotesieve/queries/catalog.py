"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotesieve.queries import (
    directory,
    fetching,
    history,
    ingest,
    models,
    reports,
    screens,
    streams,
    watchlists,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in the query modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            history,
            screens,
            watchlists,
            reports,
            directory,
            fetching,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
