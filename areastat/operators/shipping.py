"""Serialisation support for running Python code on executors that do not have this library installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with the tasks that call them, so executors need only numpy and pandas."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
