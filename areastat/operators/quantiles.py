"""Exact per-group quantiles in bounded memory, regardless of group size.

Groups are counted first. Small groups are each collected and sorted in one task. Skewed groups
stay distributed: mergeable sketches narrow a bracket around the target rank, and values outside
it are clamped to its bounds. Clamping preserves the order statistics inside the bracket, so the
result stays exact while only a few distinct values need to be shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, literals
from areastat.operators.joins import skew_safe_join
from areastat.workspace import materialize

# A group is skewed above this row count, or above a tenth of it if the group has a dominant share of all rows.
GROUP_LIMIT = 200_000
_DOMINANT_SHARE = 0.2

# A sketch splits a bracket into this many equal-frequency bins; each cut point is off by at most a quarter of a bin.
_STEPS = 256
_ACCURACY = 4 * _STEPS
# The next bracket spans three bins plus two such errors, so its value count shrinks by this factor.
_NARROWING = 64


class Quantile(NamedTuple):
    """The linearly interpolated quantile at ``fraction`` of the non-null values in ``column``."""

    column: str
    fraction: float = 0.5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *aggregates: Column,
    distinct_rows: bool = False,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return one row per group with the named quantiles and any extra ``aggregates``. Keys must not be null.

    With ``distinct_rows``, rows are deduplicated first. Reads ``df`` more than once, so checkpoint
    it beforehand if it is expensive to compute.
    """

    def maybe_deduplicate(input_df: DataFrame) -> DataFrame:
        return input_df.distinct() if distinct_rows else input_df

    def compute_by_sorting(input_df: DataFrame) -> DataFrame:
        array_cols = {
            f"_sorted_{quantile.column}": quantile.column
            for quantile in quantiles.values()
        }
        sorted_arrays = (
            F.expr(f"sort_array(collect_list(double({column}))) AS {name}")
            for name, column in array_cols.items()
        )
        grouped = (
            maybe_deduplicate(input_df.repartition(*keys))
            .groupBy(*keys)
            .agg(*aggregates, *sorted_arrays)
        )
        quantile_exprs = (
            f"{quantile_of_sorted(f'_sorted_{q.column}', q.fraction)} AS {name}"
            for name, q in quantiles.items()
        )
        return grouped.selectExpr("*", *quantile_exprs).drop(*array_cols)

    group_sizes = materialize(df.groupBy(*keys).agg(F.expr("count(*) AS _rows")))
    max_candidates, total_rows = group_sizes.selectExpr(
        "coalesce(max(_rows), 0)", "coalesce(sum(_rows), 0)"
    ).first()
    skew_threshold = min(
        group_limit, max(group_limit // 10, int(total_rows * _DOMINANT_SHARE))
    )
    if max_candidates <= skew_threshold:
        return compute_by_sorting(df)

    skewed_keys = group_sizes.where(f"_rows > {skew_threshold}")
    num_skewed = skewed_keys.count()
    skewed_df = materialize(
        maybe_deduplicate(
            skew_safe_join(df, skewed_keys, num_skewed, keys, "left_semi")
        )
    )
    unbounded = F.expr("named_struct('low', double('-inf'), 'high', double('inf'))")
    bracketed = skewed_df.withColumns(
        {_bracket_column(name): unbounded for name in quantiles}
    )
    while max_candidates > skew_threshold:
        brackets = bracketed.groupBy(*keys).agg(
            *(_narrower_bracket(name, q) for name, q in quantiles.items())
        )
        bracketed = skew_safe_join(
            skewed_df, materialize(brackets), num_skewed, keys, "inner"
        )
        max_candidates //= _NARROWING
    quantile_exprs = [
        _quantile_in_bracket(name, quantile) for name, quantile in quantiles.items()
    ]
    small_group_results = compute_by_sorting(
        skew_safe_join(df, skewed_keys, num_skewed, keys, "left_anti")
    )
    return small_group_results.unionByName(
        bracketed.groupBy(*keys).agg(*aggregates, *quantile_exprs)
    )


def quantile_of_sorted(values: str, fraction: float) -> str:
    """Return SQL for the linearly interpolated quantile of a sorted array; null if the array is empty."""
    position = f"({literal(float(fraction))} * (size({values}) - 1))"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def _bracket_column(name: str) -> str:
    return f"_around_{name}"


def _position(quantile: Quantile) -> str:
    return f"({literal(float(quantile.fraction))} * (count({quantile.column}) - 1))"


def _narrower_bracket(name: str, quantile: Quantile) -> Column:
    """Build an aggregate that narrows the bracket to the target rank's bin plus one bin on each side.

    A bound is unchanged if there is no such cut point, or if too few values remain to need narrowing.
    """
    value = f"double({quantile.column})"
    low = f"{_bracket_column(name)}.low"
    high = f"{_bracket_column(name)}.high"
    candidate = f"IF({value} > {low} AND {value} < {high}, {value}, NULL)"
    fractions = literals(i / _STEPS for i in range(_STEPS + 1))
    cut_points = f"IF(count({candidate}) >= {_ACCURACY}, approx_percentile({candidate}, array({fractions}), {_ACCURACY}), NULL)"
    target_bin = f"floor(try_divide({_STEPS} * ({_position(quantile)} - count_if({value} <= {low})), count({candidate})))"
    lower_cut = (
        f"get({cut_points}, int(least(greatest({target_bin} - 1, -1), {_STEPS})))"
    )
    upper_cut = (
        f"get({cut_points}, int(least(greatest({target_bin} + 2, 0), {_STEPS + 1})))"
    )
    bounds = f"'low', coalesce({lower_cut}, max({low})), 'high', coalesce({upper_cut}, max({high}))"
    return F.expr(f"named_struct({bounds}) AS {_bracket_column(name)}")


def _quantile_in_bracket(name: str, quantile: Quantile) -> Column:
    """Build the quantile aggregate over clamped values. Exact counts verify that the bracket contains its rank."""
    value = f"double({quantile.column})"
    low = f"{_bracket_column(name)}.low"
    high = f"{_bracket_column(name)}.high"
    clamped = f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
    too_high = f"count_if({value} < {low}) > floor({_position(quantile)})"
    too_low = (
        f"count({value}) - count_if({value} > {high}) <= ceil({_position(quantile)})"
    )
    return F.expr(f"""IF(count({value}) > 0 AND ({too_high} OR {too_low}),
               raise_error('The bracket around {name} misses its rank.'),
               percentile({clamped}, {literal(quantile.fraction)})) AS {name}""")
