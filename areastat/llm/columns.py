"""Spark expression helpers for per-row algorithms."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def uniform(*keys: Column) -> Column:
    """Return a pseudo-random number in [0, 1) derived only from the keys, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` by binary search in an ascending array of up to ``max_length`` elements."""
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(max_length, 1).bit_length())))
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
