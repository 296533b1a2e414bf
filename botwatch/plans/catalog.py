"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from botwatch.plans import (
    activity,
    detection,
    estimates,
    flags,
    ingest,
    jobs,
    learning,
    streams,
    traffic,
    tuning,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    detection,
    jobs,
    streams,
    ingest,
    activity,
    flags,
    tuning,
    traffic,
    estimates,
    learning,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
