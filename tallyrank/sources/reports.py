"""Read and write the citation job's text reports. Writers fail rather than overwrite an existing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that round-trip through a TSV file only if the field is quoted.
_NEEDS_QUOTES = r'[\t\r\n"\uFEFF]'


def write_edge_list(edges: DataFrame, out_dir: str) -> None:
    """Write the citing and cited IDs to the ``links`` directory as TSV."""
    edges.select(F.concat_ws("\t", "citing_id", "cited_id")).write.text(
        f"{out_dir}/links"
    )


def read_edge_list(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the edges written by `write_edge_list`."""
    return spark.read.csv(
        f"{out_dir}/links", schema="citing_id string, cited_id string", sep="\t"
    )


def write_degree_distribution(distribution: DataFrame, out_dir: str) -> None:
    """Write each in-degree and its fraction of all papers to the ``indegreeDist`` directory as CSV."""
    distribution.select("in_degree", "fraction").sortWithinPartitions(
        "in_degree"
    ).write.csv(f"{out_dir}/indegreeDist")


def read_degree_distribution(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the distribution written by `write_degree_distribution`."""
    return spark.read.csv(
        f"{out_dir}/indegreeDist", schema="in_degree bigint, fraction double"
    )


def sort_by_rank(report: DataFrame) -> DataFrame:
    """Sort by ``place``. A top paper can have any number of duplicate records, so they may span several partitions."""
    return (
        report.withColumn("_origin", F.spark_partition_id())
        .orderBy("place", "title", "_origin")
        .drop("_origin")
    )


def write_top_papers(report: DataFrame, out_dir: str) -> None:
    """Write title, in-degree and PageRank to the ``topten`` directory as TSV, in rank order."""
    quoted_title = F.format_string('"%s"', F.replace("title", F.lit('"'), F.lit('""')))
    title = F.when(F.col("title").rlike(_NEEDS_QUOTES), quoted_title).otherwise(
        F.col("title")
    )
    sort_by_rank(report).select(
        F.concat_ws("\t", title, "in_degree", "page_rank")
    ).write.text(f"{out_dir}/topten")


def read_top_papers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the report written by `write_top_papers`."""
    reader = spark.read.schema("title string, in_degree bigint, page_rank double")
    return reader.csv(
        f"{out_dir}/topten", sep="\t", escape='"', lineSep="\n", multiLine=True
    ).fillna({"title": ""})
