"""Shared base for streaming jobs: file sources, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.records import filter_well_formed
from tillbook.schema import Table, Tables


def read_feed_stream(
    spark: SparkSession, inbox_dir: str, table: Table, **options: str | int
) -> DataFrame:
    """Stream records from the Parquet files under `<inbox_dir>/<table name>`, including subdirectories.

    `options` are passed to the file source; `maxBytesPerTrigger` limits the micro-batch size.
    """
    reader = spark.readStream.schema(table.delivery_schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{inbox_dir}/{table.name}")


class StreamJob(ABC):
    """A streaming job with its checkpoint and outputs in one directory. A new instance on that directory resumes it.

    After a failure, Spark retries the last micro-batch with the same batch id. Every output is written by batch id
    and derived only from that batch and earlier ones, so retries are idempotent.
    """

    inputs: ClassVar[tuple[Table, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, feeds: Tables, **trigger: str | bool) -> StreamingQuery:
        """Start the query on streams of raw records. Without a `trigger`, process all available data and stop."""
        return (
            self.prepare(feeds)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, inbox_dir: str, **options: str | int) -> None:
        """Process files added to the inbox since the last run, then stop. See `read_feed_stream` for `options`."""
        feeds = {
            table.name: read_feed_stream(self.spark, inbox_dir, table, **options)
            for table in self.inputs
        }
        self.start(feeds).awaitTermination()

    def prepare(self, feeds: Tables) -> DataFrame:
        """Build the stream passed to `apply_batch`. Defaults to the typed, well-formed records of the only input."""
        (table,) = self.inputs
        return filter_well_formed(feeds[table.name], table)

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch."""

    def finish(self) -> None:
        """Signal the end of input so that the job stops waiting for any lagging feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its outputs."""
