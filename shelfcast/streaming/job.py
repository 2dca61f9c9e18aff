"""Base class that manages the storage directory and query lifecycle of streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.runtime import filesystem
from shelfcast.runtime.bounded import create_small_dataframe


class StreamJob(ABC):
    """A set of streaming queries whose tables and checkpoints share a directory on shared storage.

    A job restarted with the same directory resumes from its checkpoints.
    """

    source_table: str

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the writers for a stream of ``source_table`` rows, keyed by query name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, source: DataFrame, **trigger_options) -> list[StreamingQuery]:
        """Start the queries. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger_options)
            .start()
            for name, writer in self.writers(source).items()
        ]

    def run(self, source: DataFrame, trigger_interval: str | None = None) -> None:
        """Process all available data and return, or keep running if ``trigger_interval`` is set.

        If one query fails, the others are stopped and its error is raised.
        """
        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        queries = active_queries = self.start(source, **trigger_options)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Build an append writer using Spark's file sink, which commits each batch exactly once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    def _appended(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        if not filesystem.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)
