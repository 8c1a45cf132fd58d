"""CSV readers and writers that preserve values as raw strings."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from areastat.functions.text import column_name
from areastat.sources.files import replace_folder

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\ufeff"
# Cap file size: each CSV file is read by a single task and is much larger than its compressed source partition.
ROWS_PER_FILE = 200_000

# Overrides Spark's default nullValue, which would also read quoted empty strings as null.
_NULL_SENTINEL = "\x00"

# Use a header row, escape quotes by doubling them, and preserve surrounding whitespace.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    encoding: str = UTF_8,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read CSV with all columns as strings and normalize the column names.

    Multiline CSV files are not splittable, so each is read by a single task. For large tables,
    provide multiple files or set ``line_breaks_in_values=False`` if no value spans lines.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        encoding=encoding,
        multiLine=line_breaks_in_values,
        nullValue=_NULL_SENTINEL,
    )
    raw_df = reader.csv(path)
    names = [column_name(header) for header in raw_df.columns]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(raw_df.columns, names, strict=True)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"The headers {invalid_headers} of {path} give empty or repeated column names."
        )
    return raw_df.toDF(*names)


def write_csv(
    frame: DataFrame,
    path: str,
    encoding: str = UTF_8,
    byte_order_mark: bool = False,
    folders_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite a folder with CSV files, each with a header row. Nulls are written as empty fields.

    ``rows_per_file`` limits the number of rows in each file; 0 disables the limit.
    """
    if byte_order_mark:
        first_column = next(name for name in frame.columns if name not in folders_by)
        frame = frame.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    writer = frame.write.options(
        **CSV_DIALECT, encoding=encoding, maxRecordsPerFile=rows_per_file
    )
    replace_folder(frame.sparkSession, path, writer.partitionBy(*folders_by).csv)


def write_download_files(
    frame: DataFrame, path: str, partition_expr: str, order_by: Sequence[str | Column]
) -> None:
    """Overwrite a folder with one sorted CSV file per value of ``partition_expr``, under ``file=<value>``.

    Each file starts with a byte-order mark so that spreadsheets detect UTF-8. Each is written by a single
    task, using a sort that can spill to disk; a higher-cardinality partition key produces smaller files.
    """
    sorted_df = (
        frame.selectExpr("*", f"{partition_expr} AS file")
        .repartition("file")
        .sortWithinPartitions("file", *order_by)
    )
    write_csv(
        sorted_df, path, byte_order_mark=True, folders_by=["file"], rows_per_file=0
    )
