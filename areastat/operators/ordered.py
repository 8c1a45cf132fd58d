"""Running aggregates, row numbers, ranks and top-N rows for groups too large for one task.

A standard window sorts each group in a single task. Here rows are range-partitioned on both the group
and sort keys, which splits a large group into consecutive slices. The window runs on each slice
independently, and the result is merged with an offset from the group's preceding slices.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastat.workspace import materialize

Order = Sequence[str | Column]

# Up to this threshold, Spark applies a rank limit within each partition before the shuffle.
_PRUNING_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

_CARRY_MERGE_EXPRS = {
    "sum": "coalesce({own} + {carried}, {own}, {carried})",
    "min": "least({own}, {carried})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of an expression over the current row and all preceding rows in its group."""

    function: Literal["sum", "min"]
    value: str


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates. ``order_by`` must be unique within a group; empty ``keys`` means one global group."""
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    windowed = sliced.withColumns(
        {
            name: F.expr(f"{agg.function}({agg.value})").over(window)
            for name, agg in aggregates.items()
        }
    )
    join_condition = F.expr(
        " AND ".join(f"{key} <=> _carried.{key}" for key in slice_keys)
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
    joined = windowed.join(
        F.broadcast(_compute_slice_offsets(sliced, keys, aggregates)),
        join_condition,
        "left",
    )
    merged_cols = {
        name: F.expr(
            _CARRY_MERGE_EXPRS[agg.function].format(
                own=name, carried=f"_carried.{name}"
            )
        )
        for name, agg in aggregates.items()
    }
    return joined.withColumns(merged_cols).drop("_slice", "_carried")


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate each group's preceding slices. The window processes only one row per group and slice."""
    totals = [
        F.expr(f"{agg.function}({agg.value}) AS {name}")
        for name, agg in aggregates.items()
    ]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        name: F.expr(f"{agg.function}({name})").over(preceding_window)
        for name, agg in aggregates.items()
    }
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(*totals)
        .withColumns(
            {**offsets, "_earlier_slices": F.expr("count(*)").over(preceding_window)}
        )
        .where("_earlier_slices > 0")
        .selectExpr("struct(*) AS _carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: RunningAggregate("sum", "1")}
    )


def places(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return a lookup of ranks per group and non-null value: 1 plus the group's count of rows with a higher value.

    Equal values are aggregated before sorting, so ties add no sorting cost.
    """
    value_counts = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS _tied"))
    )
    cumulative = with_running_aggregates(
        value_counts,
        keys,
        [F.desc(value_col)],
        {"_at_least": RunningAggregate("sum", "_tied")},
    )
    return cumulative.selectExpr(
        *keys, value_col, f"_at_least - _tied + 1 AS {output_col}"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based row number."""
    if limit <= int(df.sparkSession.conf.get(_PRUNING_LIMIT_SETTING)):
        numbered = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        numbered = with_row_number(df, keys, order_by, output_col)
    return numbered.where(f"{output_col} <= {limit}")
