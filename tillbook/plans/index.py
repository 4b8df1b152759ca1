"""Registry of all named queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    demand,
    geography,
    loads,
    matching,
    pricing,
    quality,
    sales,
    warehouse,
)

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sales,
        geography,
        quality,
        loads,
        warehouse,
        pricing,
        matching,
        demand,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
