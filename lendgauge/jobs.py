"""Registry of all jobs that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendgauge.plans import (
    dashboard,
    exports,
    ingest,
    modeling,
    monitoring,
    publishing,
    quality,
    reports,
    risk,
    servicing,
)
from lendgauge.streaming import applications, loans, updates

_MODULES = (
    ingest,
    publishing,
    dashboard,
    risk,
    quality,
    monitoring,
    servicing,
    modeling,
    reports,
    exports,
    loans,
    updates,
    applications,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
}
