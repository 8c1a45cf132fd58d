"""Column-level profiling of string-typed source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.expressions import literals, quoted
from areastat.operators.reshape import create_small_dataframe, union_all

# The statistical office's naming conventions for expansion weights and geographic columns.
WEIGHT_PREFIX = "fac"
GEOGRAPHIC_COLUMNS = (
    "ent",
    "cve_ent",
    "entidad",
    "mun",
    "cve_mun",
    "tloc",
    "t_loc",
    "cvegeo",
)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, missing and distinct counts, most frequent value and role of each column in each table.

    Value counts are partially aggregated before the shuffle, so low-cardinality columns are cheap to profile.
    """
    column_index: list[tuple[int, str, str]] = []
    unpivoted_dfs = []
    for name, df in tables.items():
        trimmed_exprs = ", ".join(
            f"coalesce(trim({quoted(column)}), '')" for column in df.columns
        )
        values_df = df.selectExpr(
            f"posexplode(array({trimmed_exprs})) AS (position, value)"
        )
        unpivoted_dfs.append(
            values_df.selectExpr(f"position + {len(column_index)} AS number", "value")
        )
        column_index += [
            (i, name, column)
            for i, column in enumerate(df.columns, start=len(column_index))
        ]
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .agg(F.expr("count(*) AS rows"))
        .groupBy("number")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(IF(value = '', rows, 0)) AS missing"),
            F.expr("count_if(value != '') AS distinct_values"),
            F.expr("min(IF(value = '', NULL, struct(-rows AS rarity, value))) AS top"),
        )
    )
    return (
        create_small_dataframe(
            spark, column_index, "number int, table_name string, column_name string"
        )
        .join(stats_df, "number", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "missing",
            "distinct_values",
            "top.value AS top_value",
            "-top.rarity AS top_count",
            f"startswith(column_name, '{WEIGHT_PREFIX}') AS is_weight",
            f"column_name IN ({literals(GEOGRAPHIC_COLUMNS)}) AS is_geographic",
        )
        .fillna(0)
    )
