"""Reshape and repartition DataFrames without changing their values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areastat.functions.expressions import literal, literals, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute rows across all shuffle partitions before a compute-heavy step.

    Spark sizes partitions by bytes, so it would otherwise use too few tasks for rows that are expensive to process.
    """
    return df.repartition(_shuffle_partitions(df), *keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_by_hash``, but by range: each task writes to few directories, and large ones span tasks."""
    return df.repartitionByRange(_shuffle_partitions(df), *keys)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as coefficients or control totals."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def expand_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    output_cols: Sequence[str],
    row_exprs: Iterable[Sequence[str]],
) -> DataFrame:
    """Explode each row into one row per entry of ``row_exprs``. Each entry has one expression per output column."""
    structs = []
    for exprs in row_exprs:
        fields = ", ".join(
            f"{expr} AS {quoted(name)}"
            for name, expr in zip(output_cols, exprs, strict=True)
        )
        structs.append(f"struct({fields})")
    return df.selectExpr(*keep_cols, f"inline(array({', '.join(structs)}))")


def to_long(
    df: DataFrame,
    keep_cols: Sequence[str],
    output_cols: Sequence[str],
    row_exprs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Unpivot with ``expand_rows``, using each key of ``row_exprs`` as the label in the first output column."""
    return expand_rows(
        df,
        keep_cols,
        output_cols,
        [(literal(label), *exprs) for label, exprs in row_exprs.items()],
    )


def complete_grid(
    counts: DataFrame, keys: Sequence[str], dimensions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a row for each existing key and combination of ``dimensions``, filling missing counts with zero.

    All other columns are treated as counts and summed per combination. Reads ``counts`` twice.
    """
    measures = [name for name in counts.columns if name not in (*keys, *dimensions)]
    grid = counts.select(*keys).distinct()
    for dimension, values in dimensions.items():
        grid = grid.withColumn(
            dimension,
            F.expr(f"explode(CAST(array({literals(values)}) AS ARRAY<STRING>))"),
        )
    totals = [
        F.expr(f"coalesce(sum({quoted(name)}), 0) AS {quoted(name)}")
        for name in measures
    ]
    return (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy(*keys, *dimensions)
        .agg(*totals)
    )
