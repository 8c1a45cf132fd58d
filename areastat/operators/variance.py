"""Variance decomposition into between-group and within-group components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decompose_variance(
    df: DataFrame, keys: Sequence[str], group_col: str, value_col: str
) -> DataFrame:
    """Compute ``rows``, ``mean`` and the between- and within-group percentages of the sum of squares per key.

    The percentages are null where the value is constant. Rows are aggregated to one per group
    before the window is applied, so ``group_col`` should be coarse, such as a municipality.
    """
    moments = [
        F.expr(f"count({value_col}) AS n"),
        F.expr(f"sum({value_col}) AS total"),
        F.expr(f"var_pop({value_col}) * count({value_col}) AS within"),
    ]
    group_stats = (
        df.where(f"{value_col} IS NOT NULL").groupBy(*keys, group_col).agg(*moments)
    )
    key_window = Window.partitionBy(*keys)
    sums_of_squares = (
        group_stats.withColumn(
            "mean", F.sum("total").over(key_window) / F.sum("n").over(key_window)
        )
        .groupBy(*keys, "mean")
        .agg(
            F.expr("sum(n) AS rows"),
            F.expr("sum(n * pow(total / n - mean, 2)) AS across"),
            F.expr("sum(within) AS within"),
        )
    )
    between_pct_expr = "100D * try_divide(across, across + within)"
    return sums_of_squares.selectExpr(
        *keys,
        "rows",
        "mean",
        f"{between_pct_expr} AS between_pct",
        f"100 - {between_pct_expr} AS within_pct",
    )
