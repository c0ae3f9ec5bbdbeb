"""Expose a stored table as a streaming source, regardless of its file layout or how rows are added."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.ledger import FileLedger
from tallyrank.sources.tables import Table
from tallyrank.sources.versioned import literally
from tallyrank.sources.vote_files import LINE_END, as_file_lines

# Micro-batches per incremental load. Very large loads use more, to limit the work lost on interruption.
BACKFILL_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000


class Inbox(FileLedger):
    """A landing directory for a table's new rows, so a streaming query keeps the same file source across runs."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        super().__init__(spark, f"{path}/deliveries", table)
        self.arrivals = f"{path}/arrivals"
        self._n_files = BACKFILL_BATCHES * math.ceil(
            get_shuffle_partitions(spark) / BACKFILL_BATCHES
        )

    def deliver(self, data_dir: str) -> None:
        """Load the table's new rows. To avoid duplicates, files are published only after the load is committed."""
        self._publish()
        self.take_new(data_dir, self._stage)
        self._publish()

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream, limiting the number of files per micro-batch."""
        return self._reader().schema(self.table.schema).parquet(self.arrivals)

    def _reader(self) -> DataStreamReader:
        files_per_trigger = min(self._n_files // BACKFILL_BATCHES, _MAX_FILES_PER_BATCH)
        return self.spark.readStream.option("maxFilesPerTrigger", files_per_trigger)

    def _stage(self, df: DataFrame, load_dir: str) -> None:
        df.repartition(self._n_files).write.parquet(f"{load_dir}/staged")

    def _publish(self) -> None:
        landing_dir = self._hadoop_path(self.arrivals)
        self._files.mkdirs(landing_dir)
        for load_dir in self.latest().values():
            for file in self._files.globStatus(
                self._hadoop_path(f"{literally(load_dir)}/staged/part-*")
            ):
                if not self._files.rename(
                    file.getPath(),
                    self._hadoop_path(landing_dir, file.getPath().getName()),
                ):
                    raise OSError(f"could not deliver {file.getPath()}")


class LineInbox(Inbox):
    """Publishes a table of ``line_no`` and ``line_text`` as headerless text files.

    Text lines have no ID for the stream to deduplicate on, so the inbox tracks the line numbers already loaded.
    """

    def stream(self) -> DataFrame:
        return self._reader().text(self.arrivals, lineSep=LINE_END)

    def _stage(self, df: DataFrame, load_dir: str) -> None:
        new_lines = df.join(
            self.parts("line_numbers", "line_no bigint"), "line_no", "left_anti"
        )
        as_file_lines(new_lines).repartition(self._n_files).write.text(
            f"{load_dir}/staged", lineSep=LINE_END
        )
        new_lines.select("line_no").write.parquet(f"{load_dir}/line_numbers")
