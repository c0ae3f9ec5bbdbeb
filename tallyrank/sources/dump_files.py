"""Read and write bibliography dumps as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.bibliography import RECORD_TAG


def read_records(
    spark: SparkSession, path: str, separator: str = RECORD_TAG
) -> DataFrame:
    """Read text delimited by ``separator`` into one row per ``record``. Large files are read in parallel splits."""
    return spark.read.text(path, lineSep=separator).select(
        F.col("value").alias("record")
    )


def write_dump(entries: DataFrame, path: str) -> None:
    """Export a table of ``raw_text`` entries as dump files that contain exactly the same records.

    Every entry is wrapped in record tags. Otherwise an entry with no opening tag would merge with
    the previous one, and the first entry in a file would lose a leading byte order mark.
    """
    tagged_entries = entries.where("raw_text IS NOT NULL").select(
        F.concat(F.lit(RECORD_TAG), "raw_text")
    )
    tagged_entries.write.text(path, lineSep=RECORD_TAG)
