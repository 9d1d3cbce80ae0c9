"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kitchenwatch.queries import (
    estimates,
    features,
    feed,
    models,
    names,
    outcomes,
    preparation,
    records,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        feed,
        records,
        features,
        outcomes,
        names,
        preparation,
        models,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
