"""Helpers for inspecting paths and overwriting folders through Spark's Hadoop FileSystem API."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Sibling folder that holds a table's previous versions. Spark's readers skip underscore-prefixed names.
VERSIONS_DIR = "_versions"


def located(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = located(spark, path)
    return file_system.exists(hadoop_path)


def list_folders_with_file(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``parent`` that contain ``file_name``."""
    file_system, pattern = located(spark, f"{parent}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    )


def get_input_files_fingerprint(frame: DataFrame) -> int | None:
    """Return a hash of the input files' paths, modification times and sizes, or None if there are no input files."""
    paths = frame.inputFiles()
    if not paths:
        return None
    files_df = frame.sparkSession.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, modificationTime, length))"
    ).first()[0]


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write to a staging folder with ``write_fn``, then rename that folder to ``path``.

    A failed write leaves the existing data in place. On success, the previous data is moved to the sibling
    ``_versions`` folder, where it is available for rollback until the storage retention policy removes it.
    """
    file_system, target_path = located(spark, path)
    version = f"{target_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    backup_path = f"{file_system.makeQualified(target_path).getParent().toString()}/{VERSIONS_DIR}/{version}"
    write_fn(f"{backup_path}-incoming")
    if file_system.exists(target_path) and not file_system.rename(
        target_path, located(spark, backup_path)[1]
    ):
        raise OSError(f"{path} could not be set aside, and was left as it is.")
    if not file_system.rename(
        located(spark, f"{backup_path}-incoming")[1], target_path
    ):
        raise OSError(
            f"{backup_path}-incoming could not take the place of {path}, whose earlier contents are in {backup_path}."
        )


def replace_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back as a DataFrame."""
    replace_folder(frame.sparkSession, path, frame.write.parquet)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
