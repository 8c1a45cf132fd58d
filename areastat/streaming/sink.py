"""An exactly-once streaming sink for versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from areastat.sources.versioned import VersionedTable


def start_versioned_sink(
    changes_df: DataFrame,
    table: VersionedTable,
    every: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to the table, using the batch ID as the version.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such as
    '1 minute'. The checkpoint is stored inside the table's folder, so the two stay in sync and
    a restart needs only the table.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(
            transform_batch(batch_df) if transform_batch else batch_df, version=batch_id
        ):
            # Already committed before a restart. The batch must still run, because its state was not checkpointed.
            batch_df.write.format("noop").mode("append").save()

    writer = changes_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()
