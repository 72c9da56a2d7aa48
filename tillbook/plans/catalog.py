"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    estimates,
    feed,
    orders,
    quality,
    refunds,
    reports,
    summaries,
    tax,
    vat,
)

Query = Callable[..., DataFrame]

TOPICS = (reports, summaries, orders, refunds, vat, tax, quality, feed, estimates)

QUERIES: dict[str, Query] = {
    name: query
    for module in TOPICS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
