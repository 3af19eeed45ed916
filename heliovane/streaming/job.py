"""Base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heliovane.session import staging_scope
from heliovane.sources.table import Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder`. Restarting with the same folder resumes it."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful aggregation, that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def tables(self) -> list[Table]:
        """Return the tables that the job writes to."""

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, because the last batch is replayed on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def run_batch(self, batch: DataFrame) -> None:
        """Process a micro-batch, compacting small files first so that the cost per batch does not grow over time."""
        for table in self.tables():
            table.compact()
        with staging_scope(self.spark):
            self.absorb(batch)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with an optional trigger, e.g. `processingTime="1 minute"`."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        writer = writer.foreachBatch(lambda batch, _: self.run_batch(batch))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
