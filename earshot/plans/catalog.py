"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import (
    crawls,
    dashboard,
    feed,
    models,
    networks,
    products,
    service,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        service,
        crawls,
        dashboard,
        feed,
        products,
        networks,
        streams,
        models,
        steps,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
