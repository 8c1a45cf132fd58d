"""Versioned Parquet tables with atomic commits, for jobs that may be interrupted at any time.

Each commit is written to a new folder and becomes visible once Spark writes its ``_SUCCESS`` marker.
An interrupted write therefore leaves the table unchanged, retrying a version is idempotent, and
write cost scales with the number of changed rows. Nothing is ever deleted: folders older than the
latest snapshot are no longer read and can be left to the storage retention policy. Concurrent
writers are not supported.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.functions.expressions import sums
from areastat.operators.reshape import create_small_dataframe
from areastat.sources import files
from areastat.sources.typed import conform_to_schema

_CHANGE = "change"
_SNAPSHOT = "snapshot"


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    name: str


@dataclass(frozen=True)
class VersionedTable:
    """A table that upserts rows by a non-null ``key``, or is append-only if no key is given."""

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    versions_per_snapshot: int = 64

    def commit(self, changes_df: DataFrame, version: int | None = None) -> bool:
        """Commit the changes as ``version`` (default: the next one). Return False if it was already committed."""
        folders = self._current_folders()
        next_version = folders[-1].version + 1 if folders else 0
        version = next_version if version is None else version
        if version < next_version:
            return False
        self._write(changes_df, version, _CHANGE)
        if len(folders) >= self.versions_per_snapshot:
            self._write(self.read(), version, _SNAPSHOT)
        return True

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version. Later commits do not affect the returned DataFrame."""
        paths = [f"{self.path}/{folder.name}" for folder in self._current_folders()]
        return (
            self._merged(paths)
            if paths
            else create_small_dataframe(self.spark, [], self.schema)
        )

    def _merged(self, paths: list[str]) -> DataFrame:
        if not self.key or len(paths) == 1:
            return self._rows(paths).drop("_version")
        # The first folder holds most of the data, so only the subsequent updates are deduplicated by key.
        base_df = self._rows(paths[:1]).drop("_version")
        latest_record = F.expr(
            f"max_by(struct({', '.join(base_df.columns)}), _version) AS newest"
        )
        updates_df = self._rows(paths[1:])
        latest_updates_df = (
            updates_df.groupBy(*self.key).agg(latest_record).select("newest.*")
        )
        return latest_updates_df.unionByName(
            base_df.join(updates_df, list(self.key), "left_anti")
        )

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, _version bigint").parquet(*paths)

    def _current_folders(self) -> list[_VersionFolder]:
        """Return the latest snapshot folder, if any, and all subsequent change folders."""
        folders: list[_VersionFolder] = []
        for name in files.list_folders_with_file(self.spark, self.path, "_SUCCESS"):
            version, kind, _ = name.split("-")
            if kind == _SNAPSHOT:
                folders.clear()
            folders.append(_VersionFolder(int(version), kind, name))
        return folders

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        versioned_df = conform_to_schema(df, self.schema, trim_text=False).withColumn(
            "_version", F.expr(f"{version}L")
        )
        writer = versioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{version:012}-{kind}-{uuid.uuid4().hex}")


class AdditiveTable(VersionedTable):
    """A table of count increments that are summed by key on read, so writing a change needs no existing data."""

    def _merged(self, paths: list[str]) -> DataFrame:
        df = self._rows(paths).drop("_version")
        return df.groupBy(*self.key).agg(
            *sums(*(name for name in df.columns if name not in self.key))
        )
