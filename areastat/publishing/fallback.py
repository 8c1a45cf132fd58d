"""Read a published table from its primary store, falling back to its CSV copy when the primary is unusable."""

import logging
from typing import Literal, NamedTuple, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from areastat.publishing.catalog import TableSpec
from areastat.sources import files
from areastat.sources.delimited import read_csv
from areastat.sources.typed import MissingColumnsError, conform_to_schema

log = logging.getLogger(__name__)

Store = Literal["primary", "csv"]
ReadMode = Literal["primary", "csv", "auto"]
READ_MODES = get_args(ReadMode)


class UnusableTableError(RuntimeError):
    """Raised when a stored table cannot be used. ``reason`` is 'absent', 'empty' or 'missing_column'."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"The table at {path} cannot be used: {reason}.")
        self.reason = reason


class ReadResult(NamedTuple):
    """A table conformed to its declared schema, the store it was read from, and the fallback reason, if any."""

    frame: DataFrame
    source_used: Store
    reason: str | None = None


def read_published(
    spark: SparkSession,
    spec: TableSpec,
    primary_dir: str | None,
    csv_dir: str | None,
    mode: ReadMode = "auto",
) -> ReadResult:
    """Read a table from the store selected by ``mode``; 'auto' tries the primary and falls back to the CSV copy.

    An empty primary table is unusable, because it means that a load has failed or has not run. The CSV copy
    is the last fallback, so it is returned even when empty.
    """
    if mode not in READ_MODES:
        raise ValueError(f"The mode must be one of {READ_MODES}, not {mode!r}.")
    fallback_reason = None
    if mode != "csv":
        try:
            return ReadResult(_read_non_empty(spark, spec, primary_dir), "primary")
        except UnusableTableError as exc:
            if mode == "primary" or csv_dir is None:
                raise
            log.warning("%s Reading its CSV copy instead.", exc)
            fallback_reason = exc.reason
    return ReadResult(read_stored(spark, spec, csv_dir, "csv"), "csv", fallback_reason)


def read_stored(
    spark: SparkSession, spec: TableSpec, folder: str | None, store: Store = "primary"
) -> DataFrame:
    """Read a table from one store and conform it to its declared schema. The result may be empty."""
    path = f"{folder}/{spec.name}"
    if folder is None or not files.exists(spark, path):
        raise UnusableTableError(path, "absent")
    try:
        df = spark.read.parquet(path) if store == "primary" else read_csv(spark, path)
        return conform_to_schema(df, spec.published_columns)
    except MissingColumnsError as exc:
        raise UnusableTableError(path, "missing_column") from exc
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise UnusableTableError(path, "empty") from exc


def _read_non_empty(
    spark: SparkSession, spec: TableSpec, folder: str | None
) -> DataFrame:
    df = read_stored(spark, spec, folder)
    if df.isEmpty():
        raise UnusableTableError(f"{folder}/{spec.name}", "empty")
    return df
