"""Jobs that compute graph statistics for the citation link feed: size, degrees, weights and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import graph as graphs
from tallyrank.operators import graph_statistics as statistics
from tallyrank.operators.co_citation import most_co_cited
from tallyrank.operators.components import connected_components
from tallyrank.operators.cycles import cycle_groups
from tallyrank.operators.numbering import repeat_rows, top_k_per_group
from tallyrank.operators.papers import get_latest_per_paper
from tallyrank.plans.inputs import read_dump_papers, build_feed_graph, read_feed_links
from tallyrank.scratch import checkpoint
from tallyrank.sources.tables import CITATION_LINKS

POWER_LAW_CUTOFFS = (1, 2, 5, 10, 20, 50, 100)
QUANTILES_PER_MILLE = (500, 900, 990, 999)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of papers, links, duplicates, self-citations and links retained for ranking."""
    return statistics.summarize_graph(CITATION_LINKS.read(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every paper that cites or is cited."""
    return graphs.graph_vertices(read_feed_links(spark, data_dir))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of papers in the graph, used to normalize ranks and frequencies."""
    return graphs.vertex_count(read_feed_links(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation count of each cited paper."""
    return graphs.in_degrees(read_feed_links(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference count of each citing paper."""
    return graphs.out_degrees(read_feed_links(spark, data_dir))


def paper_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each paper."""
    return graphs.degrees(read_feed_links(spark, data_dir))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of papers with each citation count."""
    return statistics.in_degree_distribution(paper_degrees(spark, data_dir))


def most_cited_papers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most cited papers, each with the title from its latest dump record, if any."""
    top_papers = checkpoint(
        top_k_per_group(
            in_degrees(spark, data_dir), [F.desc("in_degree"), "paper_id"], k
        )
    )
    records = read_dump_papers(spark, data_dir).join(
        F.broadcast(top_papers), "paper_id", "left_semi"
    )
    titles = get_latest_per_paper(records, ["entry_no", "record_no"], ["title"])
    return top_papers.join(F.broadcast(titles), "paper_id", "left").select(
        "place", "paper_id", "title", "in_degree"
    )


def numeric_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct links with a stable 64-bit key per endpoint, for tools that need numeric vertex IDs."""
    return graphs.hash_vertex_ids(graphs.count_pairs(read_feed_links(spark, data_dir)))


def kept_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links retained for ranking, with the cited paper's in-degree and out-degree."""
    retained_links = graphs.attach_target_degrees(build_feed_graph(spark, data_dir))
    return retained_links.select(
        "citing_id", "cited_id", "n_links", "cited_in", "cited_out"
    )


def target_degree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target degree sums used to normalize each citing paper's link weights."""
    graph = build_feed_graph(spark, data_dir)
    link_counts = graph.papers.rows.selectExpr(
        "paper_id AS citing_id", "out_degree AS n_links"
    )
    return link_counts.join(
        graphs.target_degree_totals(graphs.attach_target_degrees(graph)), "citing_id"
    )


def link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every retained link with its weight, including duplicates."""
    graph = build_feed_graph(spark, data_dir)
    links = repeat_rows(
        graphs.edge_weights(graph),
        "n_links",
        min(graph.max_in_degree, graph.max_out_degree),
    )
    return links.select("citing_id", "cited_id", "cited_in", "cited_out", "weight")


def weighted_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per citing paper with arrays of its retained links and their weights."""
    return graphs.weighted_adjacency(
        graphs.edge_weights(build_feed_graph(spark, data_dir))
    )


def degree_tail_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree distributions with their complementary CDFs, for a log-log plot."""
    return statistics.degree_tails(paper_degrees(spark, data_dir))


def in_degree_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to citation counts for each cutoff in `POWER_LAW_CUTOFFS` and report goodness of fit."""
    return statistics.power_law_fits(in_degrees(spark, data_dir), POWER_LAW_CUTOFFS)


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's connected component, to distinguish the main literature from isolated clusters."""
    return connected_components(build_feed_graph(spark, data_dir))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of papers that form citation cycles, where rank circulates, and report each group's links."""
    return cycle_groups(build_feed_graph(spark, data_dir))


def co_cited_papers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each paper's top ``k`` related papers by co-citation similarity."""
    return most_co_cited(read_feed_links(spark, data_dir), k)


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly graph growth, with distinct counts accurate to about 1%."""
    return statistics.monthly_growth(read_feed_links(spark, data_dir))


def approx_most_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the papers that receive at least 0.1% of all citations."""
    return statistics.heavy_hitters(read_feed_links(spark, data_dir), one_in=1000)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90, p99 and p99.9 of in-degree and out-degree."""
    return statistics.degree_quantiles(
        paper_degrees(spark, data_dir), QUANTILES_PER_MILLE
    )
