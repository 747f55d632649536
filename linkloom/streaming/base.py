"""Base class and helpers for streaming jobs: output directory, checkpoints and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linkloom.runtime.session import scoped_settings
from linkloom.runtime.workspace import scratch_scope
from linkloom.sources.keyed_table import MergeOnReadTable
from linkloom.sources.tables import SCHEMAS

# There is no watermark, so state is never evicted and must be stored on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCH_BYTES_PER_CORE = 128 * 2**20


class StreamJob(ABC):
    """A set of streaming queries that read from ``inbox`` and write results under ``folder``.

    Checkpoints are also stored under ``folder``, so a new job on the same directory resumes
    where the previous one stopped, without losing or duplicating input.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        """Yield a (name, writer) pair for each query, in dependency order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries, polling for new files every ``interval`` until they are stopped."""
        return [
            self._start(name, writer.trigger(processingTime=interval))
            for name, writer in self.writers()
        ]

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        for name, writer in self.writers():
            query = self._start(name, writer.trigger(availableNow=True))
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def reader(self) -> DataStreamReader:
        """Return a stream reader that splits a backlog into micro-batches of bounded size."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)

    def changes(self) -> DataFrame:
        """Read the Parquet files in ``inbox`` as a stream of link changes."""
        return self.reader().schema(SCHEMAS["link_changes"]).parquet(self.inbox)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        with scoped_settings(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{name}"
            ).start()


def for_each_batch(
    df: DataFrame, process: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process`` on each batch, then deletes its scratch files."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. First occurrences are detected by the batch timestamp, which is
    stable across retries.
    """
    grouped = df.withColumn("_batch", current_timestamp()).groupBy(*df.columns)
    is_first = (F.min("_batch") == F.max("_batch")).alias("_is_first")
    return grouped.agg(is_first).filter("_is_first").drop("_is_first")


def idempotent_commit_writer(
    updates_df: DataFrame,
    table: MergeOnReadTable,
    commit: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that uses ``commit`` to write each aggregation batch to ``table`` once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.commits.has_reached(batch_id):
            # Spark only commits a batch's state once all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, batch_id)

    return for_each_batch(updates_df, write_batch).outputMode("update")
