"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries run the library's plans, jobs and models on the directory's tables with the default rules.
Those that write files use a new scratch directory and return the written data; call the job
directly to set its output path. Run `python -m arpent list` for a description of each query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arpent.queries import analyses, audits, files, models, steps, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (files, steps, audits, analyses, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
