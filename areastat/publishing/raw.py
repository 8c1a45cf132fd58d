"""The raw layer: source data stored verbatim as strings, with each row's source file and load timestamp."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.concurrency import map_concurrently
from areastat.functions.expressions import literal, quoted
from areastat.operators.reshape import union_all, to_long
from areastat.sources.files import replace_parquet
from areastat.sources.tables import cast_to_string

PROVENANCE = {"_source_file": "input_file_name()", "_loaded_at": "current_timestamp()"}


def load_raw(
    spark: SparkSession, sources: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite one raw table per source and return the stored tables.

    Each source must be read directly from its files so that ``input_file_name()`` resolves.
    """

    def load_table(name: str) -> DataFrame:
        raw_df = cast_to_string(sources[name]).selectExpr(
            "*", *(f"{expr} AS {column}" for column, expr in PROVENANCE.items())
        )
        return replace_parquet(raw_df, f"{output_dir}/{name}")

    return dict(zip(sources, map_concurrently(spark, load_table, sources), strict=True))


def drop_provenance(raw_df: DataFrame) -> DataFrame:
    """Drop the provenance columns, leaving only the source columns."""
    return raw_df.drop(*PROVENANCE)


def compute_load_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, non-empty values and characters per table and source column, to reconcile with the provider."""

    def compute_table_stats(name: str, df: DataFrame) -> DataFrame:
        lengths = [f"length({quoted(column)})" for column in df.columns]
        totals_df = df.agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"count_if({length} > 0) AS filled_{index}")
                for index, length in enumerate(lengths)
            ),
            *(
                F.expr(f"coalesce(sum({length}), 0) AS characters_{index}")
                for index, length in enumerate(lengths)
            ),
        )
        stat_cols = {
            column: ("row_count", f"filled_{i}", f"characters_{i}")
            for i, column in enumerate(df.columns)
        }
        output_cols = ("column_name", "row_count", "filled", "characters")
        return to_long(
            totals_df, [f"{literal(name)} AS table_name"], output_cols, stat_cols
        )

    return union_all(
        compute_table_stats(name, drop_provenance(df)) for name, df in tables.items()
    )
