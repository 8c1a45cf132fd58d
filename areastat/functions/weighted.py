"""Weighted aggregates for survey rows representing ``weight`` people each. All return null if no weight contributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value: str, weight: str = "weight", where: str = "true") -> Column:
    """Compute the weighted mean over rows matching ``where``, ignoring nulls."""
    effective_weight = f"IF(({where}) AND ({value}) IS NOT NULL, {weight}, NULL)"
    return F.expr(
        f"try_divide(sum(({value}) * {effective_weight}), sum({effective_weight}))"
    )


def weighted_percent(condition: str, weight: str = "weight") -> Column:
    """Compute the weighted percentage of rows matching a condition. Rows where it is null stay in the denominator."""
    return F.expr(
        f"try_divide(100D * sum(IF({condition}, {weight}, 0)), sum({weight}))"
    )
