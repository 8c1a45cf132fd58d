"""Writers for nested results in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from areastat.sources.files import replace_folder


def write_documents(
    frame: DataFrame, path: str, folders_by: Sequence[str] = ()
) -> None:
    """Overwrite a folder with JSON documents, including null fields.

    The output is partitioned by ``folders_by``, which enables partition pruning on those columns.
    """
    replace_folder(
        frame.sparkSession,
        path,
        frame.write.options(ignoreNullFields=False).partitionBy(*folders_by).json,
    )


def store_documents(
    frame: DataFrame, path: str, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a folder with JSON documents and read them back as a DataFrame."""
    write_documents(frame, path, folders_by)
    return frame.sparkSession.read.schema(frame.schema).json(path)
