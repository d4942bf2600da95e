"""Streaming imputation using previously fitted fill values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buyodds.operators.imputation import Fills
from buyodds.sources import storage
from buyodds.sources.outputs import OutputFolder
from buyodds.streaming.live_table import finish


class ImputedStream:
    """Imputes a stream with the fill values saved in ``folder`` and appends the result to ``<folder>/filled_rows``.

    The transformation is stateless, so Spark's file sink is sufficient for exactly-once writes.
    """

    def __init__(self, folder: OutputFolder, stream_df: DataFrame, keys: Sequence[str]):
        self.root = folder.subfolder("filled_rows")
        self.rows = Fills.load(folder).shape(stream_df, keys)

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint."""
        writer = self.rows.writeStream.format("parquet").option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return writer.trigger(**trigger).start(f"{self.root}/table")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the full output table."""
        finish(self.start(availableNow=True))
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            storage.literal_glob(f"{self.root}/table")
        )
