"""Run streaming jobs with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyrank.scratch import checkpoint
from tallyrank.session import session_defaults
from tallyrank.sources.tables import Table
from tallyrank.streaming.inbox import Inbox

# State grows with the number of distinct IDs, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job with its output and checkpoint in ``out_dir``. A new job on the same directory resumes it.

    Spark replays an unfinished micro-batch with the same rows and batch ID. Writes use that ID as the
    table version, so they are idempotent: a replay fills in missing output without creating duplicates.
    """

    output_mode = "append"
    inbox_type = Inbox

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming plan, including all stateful operations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan's output."""

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query on ``source``, passing ``trigger`` to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
        )
        writer = writer.option("checkpointLocation", f"{self.out_dir}/progress")
        with session_defaults(self.spark, _STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data currently available in ``source``, then stop."""
        self.start(source, availableNow=True).awaitTermination()

    def backfill(self, table: Table, data_dir: str) -> None:
        """Process the rows added to a stored table since the last backfill, in several micro-batches."""
        inbox = self.inbox_type(self.spark, f"{self.out_dir}/inbox", table)
        inbox.deliver(data_dir)
        self.catch_up(inbox.stream())

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so materialize it exactly once,
        # regardless of how many sinks read it or have already been written.
        self.store(checkpoint(batch), batch_id)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Read files arriving under ``path`` as a stream with an explicit schema."""
    return spark.readStream.load(path, file_format, schema, **options)


def deduplicate_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID, dropping duplicates no matter how late they arrive."""
    return stream.dropDuplicates([id_column])
