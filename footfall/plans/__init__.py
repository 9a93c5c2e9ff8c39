"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job use a new directory under `spark.checkpoint.dir` and return the job's output.
Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "monitoring",
    "live",
    "maintenance",
    "occupancy",
    "alerts",
    "traffic",
    "journeys",
    "quality",
    "estimates",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in the `topic` module, keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
