"""Predefined queries. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

Queries that write files also take an `output` directory, which defaults to a new directory
under `spark.checkpoint.dir`. The `sql` directory contains plain SQL equivalents of the queries.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    accuracy,
    features,
    forecasts,
    lead_times,
    orders,
    panel,
    profiles,
    streams,
    updates,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in (
            accuracy,
            features,
            forecasts,
            lead_times,
            orders,
            panel,
            profiles,
            streams,
            updates,
        )
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
