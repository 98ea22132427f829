"""Write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorstep.sources.stored import BatchTable, KeyedTable, VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """A stored table, the streaming query that updates it, and an optional upstream query."""

    table: VersionedTable
    query: StreamingQuery
    upstream: StreamingQuery | None = None

    def when_done(self) -> DataFrame:
        """Wait for the job to terminate, then read the table. Raises the job's error if it failed."""
        while not self.query.awaitTermination(timeout=5):
            if self.upstream and (error := self.upstream.exception()):
                self.stop()
                raise error
        return self.table.read()

    def caught_up(self) -> DataFrame:
        """Wait for the running job to process all available data, then read the table."""
        if self.upstream:
            self.upstream.processAllAvailable()
        self.query.processAllAvailable()
        return self.table.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same directory resumes from its checkpoint."""
        if self.upstream:
            self.upstream.stop()
        self.query.stop()


def start(
    stream_df: DataFrame,
    job_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch's new or updated rows and a version number.

    Versions start at 1, reserving 0 for a table's initial snapshot. A batch replayed after a restart
    has the same rows and version, so writes made under that version are idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(lambda batch_df, batch_id: batch_fn(batch_df, batch_id + 1))
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    stream_df: DataFrame, key: str, job_dir: str, interval: str | None
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation into a table keyed by its grouping ``key``."""
    table = KeyedTable(
        stream_df.sparkSession, f"{job_dir}/table", key, stream_df.schema
    )
    return LiveTable(table, start(stream_df, job_dir, table.merge, interval))


def start_staging_stream(
    stream_df: DataFrame,
    table: BatchTable,
    job_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> tuple[DataFrame, StreamingQuery]:
    """Start a query in which ``batch_fn`` transforms each micro-batch and appends it to the staging ``table``.

    Returns the table's stream and the query. Use this to run batch-only operations before a stateful stream.
    """
    query = start(stream_df, job_dir, batch_fn, interval)
    if interval is None:
        query.awaitTermination()
    return table.stream(), query
