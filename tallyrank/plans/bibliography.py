"""Jobs for a bibliography dump: ingestion, data quality checks and end-to-end citation analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import papers as parsing
from tallyrank.operators.credit import credited_names, aggregate_influence_by_name
from tallyrank.operators.graph import CitationGraph, degrees
from tallyrank.operators.graph_statistics import in_degree_distribution
from tallyrank.operators.ranking import top_k_ranks, weighted_pagerank
from tallyrank.plans.inputs import export_dump_files, read_dump_papers
from tallyrank.scratch import checkpoint, new_scratch_path, write_table
from tallyrank.sources import reports
from tallyrank.sources.dump_files import read_records
from tallyrank.sources.tables import BIB_DUMP


def read_papers(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the non-empty records in the dump files under ``path``."""
    return parsing.parse_papers(
        parsing.drop_empty_records(read_records(spark, path))
    ).drop("record")


def rank_papers(papers: DataFrame, graph: CitationGraph, k: int = 10) -> DataFrame:
    """Return the top ``k`` papers in ``graph`` by weighted PageRank, with one row per matching record in ``papers``."""
    top_ranks = checkpoint(top_k_ranks(weighted_pagerank(graph), k))
    return papers.join(F.broadcast(top_ranks), "paper_id").select(
        "place", "paper_id", "title", "in_degree", "page_rank"
    )


def analyze_dump(spark: SparkSession, input_path: str, out_dir: str) -> DataFrame:
    """Read dump files, write the ``links``, ``indegreeDist`` and ``topten`` reports, and return the top ten papers."""
    papers = write_table(read_papers(spark, input_path))
    edges = parsing.build_citation_edges(papers)
    reports.write_edge_list(edges, out_dir)
    graph = CitationGraph.from_links(edges)
    reports.write_degree_distribution(
        in_degree_distribution(graph.papers.rows), out_dir
    )
    ranked_papers = checkpoint(rank_papers(papers, graph))
    reports.write_top_papers(ranked_papers, out_dir)
    return reports.sort_by_rank(ranked_papers)


def citation_network_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the dump table to files, run the full citation analysis on them and write its three reports."""
    return analyze_dump(
        spark,
        export_dump_files(spark, data_dir),
        out_dir or new_scratch_path(spark, "citation-network"),
    )


def top_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most influential papers directly from the dump table, without writing reports."""
    papers = read_dump_papers(spark, data_dir)
    graph = CitationGraph.from_links(parsing.build_citation_edges(papers))
    return reports.sort_by_rank(checkpoint(rank_papers(papers, graph)))


def author_venue_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paper count, citation count, h-index and total weighted PageRank of each author and venue."""
    parsed = read_dump_papers(spark, data_dir).select(
        "paper_id", "refs", credited_names("record").alias("names")
    )
    papers = write_table(parsed)
    return aggregate_influence_by_name(
        papers, CitationGraph.from_links(parsing.build_citation_edges(papers))
    )


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of each non-empty record, as split by the dump file reader."""
    return parsing.drop_empty_records(
        read_records(spark, export_dump_files(spark, data_dir))
    )


def dump_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every citation edge in the dump with its source ``entry_no`` for lineage tracking."""
    return parsing.build_citation_edges(
        read_dump_papers(spark, data_dir), keep=["entry_no"]
    )


def citation_link_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dump's citations as a tab-separated edge list, then read it back and return it."""
    out_dir = out_dir or new_scratch_path(spark, "link-export")
    reports.write_edge_list(
        parsing.build_citation_edges(
            read_papers(spark, export_dump_files(spark, data_dir))
        ),
        out_dir,
    )
    return reports.read_edge_list(spark, out_dir)


def in_degree_distribution_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the in-degree distribution: the fraction of papers with each citation count."""
    edges = parsing.build_citation_edges(
        read_papers(spark, export_dump_files(spark, data_dir))
    )
    distribution = checkpoint(in_degree_distribution(degrees(edges)))
    reports.write_degree_distribution(
        distribution, out_dir or new_scratch_path(spark, "degree-export")
    )
    return distribution


def paper_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the parsed dump to the ``papers`` table and register the temp views ``papers`` and ``citing_papers``."""
    ref_exprs = (
        "array_join(refs, ',') AS paper_references",
        "size(refs) AS n_references",
    )
    parsed = read_dump_papers(spark, data_dir).selectExpr(
        "entry_no", "record_no", "paper_id", "title", *ref_exprs
    )
    papers = write_table(
        parsed, f"{out_dir or new_scratch_path(spark, 'paper-table')}/papers"
    )
    papers.createOrReplaceTempView("papers")
    papers.where("n_references > 0").createOrReplaceTempView("citing_papers")
    return papers


def citing_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that cite at least one paper, with their references as an array."""
    return parsing.filter_citing_papers(read_dump_papers(spark, data_dir)).select(
        "entry_no", "record_no", "paper_id", "refs"
    )


def dump_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how much data is dropped during parsing, and write records without an id to ``quarantine``."""
    missing_id = (
        read_dump_papers(spark, data_dir)
        .where("paper_id IS NULL")
        .select("entry_no", "record_no", "record")
    )
    missing_id.write.parquet(
        f"{out_dir or new_scratch_path(spark, 'dump-quality')}/quarantine"
    )
    return parsing.summarize_dump_quality(BIB_DUMP.read(spark, data_dir))


def duplicate_paper_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paper ids shared by multiple records. These duplicates inflate degrees and repeat in the top ten."""
    return parsing.find_duplicate_ids(read_dump_papers(spark, data_dir))


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cited ids that have no matching record in the dump."""
    return parsing.find_unresolved_ids(read_dump_papers(spark, data_dir))
