"""Downloadable CSV exports for use in spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.text import strip_accents
from areastat.publishing.catalog import TRACT_DOWNLOAD, TableSpec
from areastat.publishing.store import as_indicator
from areastat.sources.delimited import CSV_DIALECT, write_download_files
from areastat.workspace import materialize


def export_by_state(
    df: DataFrame, spec: TableSpec, folder: str, order_by: Sequence[str | Column]
) -> None:
    """Overwrite a table's downloads with one sorted file per state. Rows missing a level or source fail validation."""
    write_download_files(
        as_indicator(df, spec).frame, f"{folder}/{spec.name}", "state_key", order_by
    )


def export_tract_loads(tract_loads: DataFrame, folder: str) -> None:
    """Export tract care loads sorted by municipality name (accent-insensitive), then by descending care load."""
    order_by = [
        strip_accents("name").asc_nulls_last(),
        F.desc_nulls_last("care_load"),
        "tract_key",
    ]
    export_by_state(tract_loads, TRACT_DOWNLOAD, folder, order_by)


def read_downloads(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the exported files, adding each row's ``line_number`` within its state's file."""
    reader = spark.read.schema(spec.published_columns).options(
        **CSV_DIALECT, multiLine=True, recursiveFileLookup=True
    )
    # Each file is read sequentially by a single task, so its rows get consecutive IDs.
    df = materialize(
        reader.csv(f"{folder}/{spec.name}").withColumn(
            "position", F.monotonically_increasing_id()
        )
    )
    offsets = df.groupBy("state_key").agg(F.expr("min(position) AS start"))
    # Safe to broadcast: one row per state, and state keys have only two digits.
    joined_df = df.join(F.broadcast(offsets), "state_key")
    return joined_df.selectExpr(*df.columns[:-1], "position - start + 1 AS line_number")
