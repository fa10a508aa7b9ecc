"""Base class for the streaming jobs.

Rows can arrive months late and must still be counted, so no job can use a watermark. Most jobs therefore
keep their state in stored tables, where each micro-batch is pre-aggregated and hot keys can be split,
rather than in Spark's state store, which would shuffle every row of a hot key to one task.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.scratch import scratch_scope
from ledgerloom.sources.stored import StoredTable


class StreamJob(ABC):
    """A streaming job that writes its tables and checkpoint under `output_dir`.

    `source` is the input table name. To resume from the checkpoint, restart with the same `output_dir`.
    """

    source: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def table(self, name: str, schema: str, **options) -> StoredTable:
        """Return a `StoredTable` under the job's output directory."""
        return StoredTable(self.spark, f"{self.output_dir}/{name}", schema, **options)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark may replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running given a trigger interval such as `5 minutes`."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.output_dir}/_checkpoints/{self.source}"
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(scratch_scope()(self.process))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, block until the query terminates, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
