"""Registry of the library's queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weeklymart.analytics import queries as analytics
from weeklymart.models import queries as models
from weeklymart.plans import queries as plans
from weeklymart.quality import queries as quality
from weeklymart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in (plans, quality, analytics, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
