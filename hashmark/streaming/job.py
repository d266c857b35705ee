"""Shared infrastructure for streaming jobs: file sources, checkpointing and idempotent sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from hashmark.functions.columns import to_ddl
from hashmark.session import overridden, releasing_scratch
from hashmark.sources.filesystem import escape_glob
from hashmark.sources.tables import SnapshotTable

FILES_PER_BATCH = 1000
# By default, Spark silently skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"
# For state too large for the heap. Each batch uploads only a changelog, which a new executor replays to restore state.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add an extra lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def rate_limited_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that reads at most ``files_per_batch`` files per micro-batch."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def parquet_stream(
    spark: SparkSession,
    input_dir: str,
    columns: Mapping[str, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files arriving in ``input_dir`` or any of its subdirectories."""
    reader = rate_limited_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(to_ddl(columns)).parquet(escape_glob(input_dir))


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``.

    On restart, Spark replays the unfinished batch with the same ID, rows and state. Every sink is idempotent,
    so a replay creates no duplicates. No job sets a watermark, so late reports are never dropped.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def with_sink(self, writer: DataStreamWriter, clean_up: bool) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, clean_up: bool = False, **trigger
    ) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint. ``trigger`` accepts Spark's trigger options.

        With ``clean_up``, each batch deletes its scratch data and any directories from this run that are no
        longer needed. Leave it disabled if concurrent reads of the job's tables can take longer than a batch.
        """
        writer = self.with_sink(
            self.transform(stream_df).writeStream.outputMode(self.output_mode), clean_up
        )
        writer = writer.option("checkpointLocation", f"{self.root}/progress")
        # A query copies the session config at startup, so jobs must start one at a time.
        with _start_lock, overridden(stream_df.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(
        self, stream_df: DataFrame, follow: bool = False, clean_up: bool = False
    ) -> DataFrame:
        """Process all available data and return the result. With ``follow``, run indefinitely."""
        self._wait_for(
            self.start(
                stream_df, clean_up, **({} if follow else {"availableNow": True})
            )
        )
        return self.result()

    def _wait_for(self, query: StreamingQuery) -> None:
        query.awaitTermination()


class TableJob(StreamJob):
    """Base class for ``foreachBatch`` jobs, whose writes are keyed by batch ID or otherwise idempotent."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    def remove_superseded(self) -> None:
        """Delete data that this run wrote and has since replaced."""
        for table in vars(self).values():
            if isinstance(table, SnapshotTable):
                table.remove_superseded()

    def with_sink(self, writer: DataStreamWriter, clean_up: bool) -> DataStreamWriter:
        def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_scratch(self.spark):
                self.write_batch(batch_df, batch_id)
            self.remove_superseded()

        return writer.foreachBatch(write_and_clean_up if clean_up else self.write_batch)


class SummaryJob(TableJob):
    """Base class for jobs whose ``transform`` is a low-cardinality stateful aggregation.

    Every batch contains all groups, so ``write_batch`` overwrites a table and is idempotent. It must not
    skip a batch, because Spark only commits state when the rows are consumed.
    """

    output_mode = "complete"
    # Use few partitions: each writes state files on every batch, and rows are pre-aggregated before the shuffle.
    settings = {"spark.sql.shuffle.partitions": "4"}
