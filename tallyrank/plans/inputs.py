"""Shared helpers that read and prepare job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.encoding import labelled_patterns
from tallyrank.operators.graph import CitationGraph, valid_links
from tallyrank.operators.papers import parse_papers, split_entries
from tallyrank.operators.resampling import mark_holdout
from tallyrank.scratch import new_scratch_path, write_table
from tallyrank.sources.dump_files import write_dump
from tallyrank.sources.tables import BIB_DUMP, CITATION_LINKS, VOTE_LINES, VOTE_RECORDS
from tallyrank.sources.vote_files import write_vote_file


def read_dump_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all records in the dump table."""
    return parse_papers(split_entries(BIB_DUMP.read(spark, data_dir)))


def export_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Export the dump table for file-based jobs and return the output path."""
    path = new_scratch_path(spark, "dump")
    write_dump(BIB_DUMP.read(spark, data_dir), path)
    return path


def read_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link feed rows that have both a citing and a cited paper ID."""
    return valid_links(CITATION_LINKS.read(spark, data_dir))


def build_feed_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    """Build the citation graph from `read_feed_links`."""
    return CitationGraph.from_links(read_feed_links(spark, data_dir))


def read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid voting records as ``row_id``, ``label`` and ``pattern``."""
    return labelled_patterns(VOTE_RECORDS.read(spark, data_dir))


def read_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``is_test`` to `read_labelled_rows`. Finding the split point takes several scans, so materialize first."""
    return mark_holdout(write_table(read_labelled_rows(spark, data_dir)))


def read_chamber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled rows with their ``chamber``, dropping rows where it is null."""
    return labelled_patterns(
        VOTE_RECORDS.read(spark, data_dir).where("chamber IS NOT NULL"), ["chamber"]
    )


def export_vote_files(spark: SparkSession, data_dir: str) -> str:
    """Export the vote lines table for file-based jobs and return the output path."""
    path = new_scratch_path(spark, "vote-file")
    write_vote_file(VOTE_LINES.read(spark, data_dir), path)
    return path
