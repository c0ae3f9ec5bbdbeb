"""Track which of a table's files have been processed, for incremental ingestion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyrank.sources.tables import Table
from tallyrank.sources.versioned import VersionedFolder, literally

_FILES_SCHEMA = "path string, length bigint, modified bigint"


class FileLedger(VersionedFolder):
    """A log of ingested files, with one version per batch. A rewritten file is treated as a new file."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        super().__init__(spark, path)
        self.table = table

    def take_new(
        self, data_dir: str, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``process_batch`` with the new files' rows and the new version directory, then mark the files processed.

        If ``process_batch`` fails, the next call retries the files. After the first call, no data is read
        unless there are new files.
        """
        listing = self.spark.read.load(
            self.table.path(data_dir), "binaryFile", recursiveFileLookup=True
        )
        files = listing.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )
        version = self.next_version()
        new_files = (
            files.subtract(self.parts("files", _FILES_SCHEMA)).collect()
            if version
            else files.collect()
        )
        if version and not new_files:
            return

        def process_and_record(version_dir: str) -> None:
            reader = self.spark.read.schema(self.table.schema).option(
                "basePath", data_dir
            )
            process_batch(
                reader.parquet(*(literally(file.path) for file in new_files)),
                version_dir,
            )
            self.spark.createDataFrame(new_files, _FILES_SCHEMA).coalesce(
                1
            ).write.parquet(f"{version_dir}/files")

        self.commit(version, process_and_record)

    def parts(self, name: str, schema: str) -> DataFrame:
        """Read the Parquet table ``name`` across all committed versions."""
        paths = (
            literally(f"{version_dir}/{name}")
            for version_dir in self.versions().values()
        )
        return self.spark.read.schema(schema).parquet(*paths)
