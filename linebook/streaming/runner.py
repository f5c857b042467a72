"""Helpers for running streaming queries that write to a stored table."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linebook.sources.table import BatchId, StoredTable


def start_table_stream(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, StoredTable, BatchId], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` for each micro-batch not yet committed to the table at `target`.

    `every` is the trigger interval (e.g. `"1 minute"`). Without it, the query processes all available input and
    stops. The checkpoint is stored in the table's folder, so a restarted query resumes where it left off.
    """
    target_table = StoredTable(stream.sparkSession, target)
    table_path = target_table.path
    checkpoint_path = target_table.companion("_checkpoint").path

    def process_if_uncommitted(rows: DataFrame, batch_number: int) -> None:
        # Batch numbers are scoped to a checkpoint, and the query ID has the same lifetime as the checkpoint.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        table = StoredTable(rows.sparkSession, table_path)
        batch_id = BatchId(f"stream {query_id}", batch_number)
        if not table.has_applied(batch_id):
            process_batch(rows, table, batch_id)

    writer = stream.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


@contextlib.contextmanager
def read_once(rows: DataFrame) -> Iterator[None]:
    """Persist a micro-batch so that all writes in the block share a single read of its source.

    The batch is cached on executor disks, so it need not fit in memory. Lost partitions are recomputed.
    """
    # Compressing a short-lived cache costs more than a second read. This only affects the stream's own session.
    rows.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()
