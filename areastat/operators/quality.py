"""Table-level data quality checks that return summary counts or the failing rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from areastat.functions.expressions import literal
from areastat.workspace import materialize

DUPLICATE_KEY = "repeated_key"


class CompleteCases(NamedTuple):
    """Rows with no nulls in the required columns, and the row counts before and after filtering."""

    frame: DataFrame
    before: int
    after: int


def drop_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> CompleteCases:
    """Drop rows with a null in any required column, recording the row counts before and after."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    counts = Observation()
    materialized = materialize(
        df.observe(
            counts,
            F.expr("count(*) AS before"),
            F.expr(f"count_if({is_complete}) AS after"),
        )
    )
    return CompleteCases(materialized.where(is_complete), **counts.get)


def count_violations(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Return one row of counts: total ``rows``, duplicates beyond the first per key, and false or null results per rule."""
    per_key = df.groupBy(*keys).agg(
        F.expr("count(*) AS rows"),
        *(
            F.expr(f"count_if(({condition}) IS NOT TRUE) AS {rule}")
            for rule, condition in rules.items()
        ),
    )
    totals = {
        "rows": "rows",
        DUPLICATE_KEY: "rows - 1",
        **{rule: rule for rule in rules},
    }
    return per_key.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in totals.items())
    )


def find_violations(
    df: DataFrame, keep_cols: Sequence[str], violation_conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and ``rule`` whose violation condition is true."""
    rule_exprs = ", ".join(
        f"IF({condition}, {literal(rule)}, NULL)"
        for rule, condition in violation_conditions.items()
    )
    return df.selectExpr(*keep_cols, f"explode(array({rule_exprs})) AS rule").where(
        "rule IS NOT NULL"
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return rows that share their key with a row that has a lower ``order_by`` value. Reads ``df`` twice."""
    bounds = df.groupBy(*keys).agg(
        F.expr(f"min({order_by}) AS _first"), F.expr(f"max({order_by}) AS _last")
    )
    duplicate_keys = materialize(bounds.where("_first < _last").drop("_last"))
    return (
        df.join(duplicate_keys, list(keys))
        .where(f"{order_by} > _first")
        .select(*df.columns)
    )


def compare_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of counts: ``left_rows``, ``right_rows`` and unmatched ``differing_rows``. Matching is null-safe."""
    combined = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left")
    )
    row_counts = combined.groupBy(*left.columns).agg(
        F.expr("count_if(_left) AS _left"), F.expr("count_if(NOT _left) AS _right")
    )
    totals = {
        "left_rows": "_left",
        "right_rows": "_right",
        "differing_rows": "abs(_left - _right)",
    }
    return row_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in totals.items())
    )
