"""Registry of all plans by name, used by the CLI and the tests."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from heliovane.plans import (
    calls,
    learning,
    loads,
    places,
    reports,
    series,
    streams,
    views,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (calls, loads, reports, series, places, learning, streams, views)
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
