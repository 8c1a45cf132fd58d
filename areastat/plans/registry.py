"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "plans",
    "directory",
    "census",
    "access",
    "reports",
    "surveys",
    "supply",
    "model",
    "appraisal",
    "marketplace",
    "publishing",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a topic's ``queries`` module. Each takes a SparkSession and an input folder."""
    module = import_module(f"areastat.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
