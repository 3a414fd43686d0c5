"""A streaming query paired with a reader for its output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from longfolio.session import overridden


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores all its output and its checkpoint under ``root``.

    Recreating the job with the same root resumes it without losing or duplicating rows.
    ``settings`` are session config overrides that apply only to this stream.
    """

    spark: SparkSession
    writer: DataStreamWriter
    root: str
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        with overridden(self.spark, self.settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
