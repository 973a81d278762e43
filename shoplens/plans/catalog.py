"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    ads,
    ingest,
    marketing,
    orders,
    pages,
    security,
    shoppers,
    traffic,
    trending,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            ingest,
            trending,
            pages,
            traffic,
            shoppers,
            marketing,
            ads,
            security,
            orders,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
