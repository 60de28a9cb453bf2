"""Registry of jobs that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.analysis import queries as analysis
from tallyhouse.curation import queries as curation
from tallyhouse.maintenance import queries as maintenance
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (curation, plans, analysis, maintenance, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
