"""Derived tables that are built on first use and then shared."""

import threading
from collections.abc import Callable
from functools import partial, wraps
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from areastat.concurrency import map_concurrently
from areastat.sources.tables import read_source


class Plan:
    """A set of input tables and what is derived from them during one run."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read
        self._built: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        """A plan over the input tables in a folder. Nothing is read until it is needed."""
        return cls(spark, partial(read_source, spark, data_dir))

    def source(self, name: str) -> DataFrame:
        """An input table as it was delivered."""
        return self._once(f"source {name}", partial(self._read, name))

    def sources(self, *names: str) -> dict[str, DataFrame]:
        """Several input tables by name, opened side by side."""
        return dict(
            zip(names, map_concurrently(self.spark, self.source, names), strict=True)
        )

    def together(self, *names: str) -> list[Any]:
        """Several derived tables, built side by side."""
        return map_concurrently(self.spark, partial(getattr, self), names)

    def _once(self, name: str, build: Callable[[], Any]) -> Any:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]


def derived(build: Callable[[Any], Any]) -> property:
    """A property of a plan that is built once, even when several threads ask for it at the same time."""

    @wraps(build)
    def get(plan: Plan) -> Any:
        return plan._once(build.__name__, partial(build, plan))

    return property(get)
