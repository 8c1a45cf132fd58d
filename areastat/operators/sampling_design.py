"""Estimators for weighted samples that need more than one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.operators.joins import skew_safe_join
from areastat.operators.ordered import RunningAggregate, with_running_aggregates
from areastat.workspace import materialize

# Relative tolerance for floating-point error when the same weights are summed in different orders.
_SUMMATION_TOLERANCE = 1e-13


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight_col: str = "weight",
) -> DataFrame:
    """Return the lowest value per group whose cumulative weight reaches half the total, ignoring null values."""
    value_weights = materialize(
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr(f"sum({weight_col}) AS _weight"))
    )
    totals = value_weights.groupBy(*keys).agg(F.expr("sum(_weight) AS _total"))
    return (
        with_running_aggregates(
            value_weights,
            keys,
            [value_col],
            {"_so_far": RunningAggregate("sum", "_weight")},
        )
        .join(totals, list(keys))
        .where(f"2 * _so_far >= _total * (1 - {_SUMMATION_TOLERANCE})")
        .groupBy(*keys)
        .agg(F.expr(f"min({value_col}) AS {output_col}"))
    )


def mean_with_design_error(
    unit_totals: DataFrame, stratum_sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``respondents``, the weighted ``mean`` and its linearised ``standard_error`` per group.

    ``unit_totals`` has one row per group and sampling unit with respondents, holding the keys,
    ``stratum``, ``respondents``, ``weight`` and ``weighted_value``. It is read twice.
    ``stratum_sizes`` gives the number of ``units`` per ``stratum`` in the full sample. Units with no
    respondents in a group have a zero score and are included through that count rather than as rows.
    """
    aggregations = [
        F.expr("sum(respondents) AS respondents"),
        F.expr("sum(weight) AS group_weight"),
        F.expr("sum(weighted_value) / sum(weight) AS mean"),
    ]
    group_stats = materialize(unit_totals.groupBy(*keys).agg(*aggregations))
    score_expr = "(weighted_value - mean * weight) / group_weight"
    stratum_stats = (
        skew_safe_join(
            unit_totals.drop("respondents"),
            group_stats,
            group_stats.count(),
            keys,
            "inner",
        )
        .groupBy(*keys, "respondents", "mean", "stratum")
        .agg(
            F.expr("count(*) AS scored"),
            F.expr(f"avg({score_expr}) AS mean_score"),
            F.expr(f"var_pop({score_expr}) AS score_variance"),
        )
    )
    sum_squares_expr = (
        "scored * (score_variance + pow(mean_score, 2) * (1 - scored / units))"
    )
    return (
        stratum_stats.join(stratum_sizes, "stratum")
        .groupBy(*keys, "respondents", "mean")
        .agg(
            F.expr(
                f"sqrt(sum(IF(units > 1, units / (units - 1) * {sum_squares_expr}, 0))) AS standard_error"
            )
        )
    )
