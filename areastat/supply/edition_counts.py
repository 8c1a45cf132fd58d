"""Incremental counts of support facilities per edition, so each edition is processed once and can then be archived."""

import logging
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.directory.listings import SUPPORT_CODES, editions
from areastat.functions.expressions import literal, literals, quoted
from areastat.operators.reshape import create_small_dataframe, union_all
from areastat.sources.delimited import read_csv
from areastat.sources.tables import STATISTICAL_SOURCES
from areastat.sources.typed import MissingColumnsError
from areastat.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

EDITIONS_PER_COMMIT = 12

_CODE_COLUMN = "codigo_act"


def _get_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        "edition string, state_key string, activity_code string, facilities bigint",
    )


def _get_counted_editions(table: VersionedTable) -> set[str]:
    return {
        row.edition
        for row in table.read().where("facilities IS NULL").select("edition").collect()
    }


def find_code_column(directory_df: DataFrame) -> str:
    """Find the activity code column by substring match, since its exact name varies between editions."""
    candidates = [name for name in directory_df.columns if _CODE_COLUMN in name.lower()]
    if not candidates:
        raise MissingColumnsError(f"No column name contains '{_CODE_COLUMN}'.")
    return min(candidates, key=len)


def count_new_editions(
    directory_df: DataFrame, path: str, editions_per_commit: int = EDITIONS_PER_COMMIT
) -> list[str]:
    """Append facility counts for editions not yet in the table at ``path``, oldest first, and return those editions.

    Each edition is committed atomically, so an interrupted run is safe to retry.
    """
    spark = directory_df.sparkSession
    table = _get_counts_table(spark, path)
    counted_editions = _get_counted_editions(table)
    pending_editions = [
        edition for edition in editions(directory_df) if edition not in counted_editions
    ]
    support_df = directory_df.selectExpr(
        "id",
        "edicion AS edition",
        "cve_ent AS state_key",
        f"trim({quoted(find_code_column(directory_df))}) AS activity_code",
    ).where(f"activity_code IN ({literals(SUPPORT_CODES)})")
    for batch in batched(pending_editions, editions_per_commit):
        counts_df = (
            support_df.where(f"edition IN ({literals(batch)})")
            .groupBy("edition", "state_key", "activity_code")
            .agg(F.expr("count(DISTINCT id) AS facilities"))
        )
        # A row with a null count marks an edition as processed, even if it has no support facilities.
        markers_df = create_small_dataframe(
            spark, [(edition,) for edition in batch], "edition string"
        ).coalesce(1)
        table.commit(counts_df.unionByName(markers_df, allowMissingColumns=True))
        log.info("Counted the editions %s.", ", ".join(batch))
    return pending_editions


def count_edition_files(
    spark: SparkSession, files_by_edition: Mapping[str, Sequence[str]], path: str
) -> list[str]:
    """Run ``count_new_editions`` on each edition's CSV files, whose headers may differ.

    Files for editions that were already counted are not read, so they need not be retained.
    """
    counted_editions = _get_counted_editions(_get_counts_table(spark, path))
    dfs = []
    for edition in sorted(files_by_edition.keys() - counted_editions):
        for file_path in files_by_edition[edition]:
            raw_df = read_csv(
                spark, file_path, STATISTICAL_SOURCES["establishments"].encoding
            )
            code_expr = f"{quoted(find_code_column(raw_df))} AS {_CODE_COLUMN}"
            dfs.append(
                raw_df.selectExpr(
                    "id", f"{literal(edition)} AS edicion", "cve_ent", code_expr
                )
            )
    return count_new_editions(union_all(dfs), path) if dfs else []


def read_edition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the facility counts per edition, state and activity code."""
    return _get_counts_table(spark, path).read().where("facilities IS NOT NULL")
