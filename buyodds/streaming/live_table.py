"""Base class and helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buyodds.sources.batch_log import BatchLog, TableUpdate, TableSpec
from buyodds.sources.outputs import OutputFolder


def finish(query: StreamingQuery) -> None:
    """Wait for a query to terminate, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


class LiveTable(ABC):
    """A table at ``<folder>/<name>`` that is updated incrementally from a stream.

    Spark replays an unfinished micro-batch with the same batch number and ``BatchLog`` commits each number once, which
    gives exactly-once semantics across restarts. No watermark is used, so late data is never dropped.
    """

    name: str
    tables: Mapping[str, TableSpec]

    def __init__(self, folder: OutputFolder):
        self.root = folder.subfolder(self.name)
        self.log = BatchLog(folder.spark, f"{self.root}/batches", self.tables)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, including any aggregation backed by Spark's state store."""
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame, batch_no: int) -> dict[str, TableUpdate]:
        """Return the rows to append to each batch log table for one micro-batch of the prepared stream."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the table as of the last committed micro-batch. Safe to read while the query is running."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from the last checkpoint with the given trigger, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the current table."""
        finish(self.start(stream_df, availableNow=True))
        return self.current()

    def _commit(self, batch_df: DataFrame, batch_no: int) -> None:
        expected = self.log.next_batch()
        if batch_no == expected:
            self.log.commit(batch_no, **self.changes(batch_df, batch_no))
        elif batch_no == expected - 1:
            # This batch is already committed, but it must still be evaluated for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.root} is damaged: the stream is at batch {batch_no}, its table at {expected}"
            )
