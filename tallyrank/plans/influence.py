"""Jobs that compute PageRank on the citation link feed, with diagnostics and sensitivity analyses."""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.ordering import desc_rounded
from tallyrank.operators import ranking
from tallyrank.operators.graph_versions import VERSIONS_PER_BATCH, GraphVersions
from tallyrank.operators.numbering import top_k_per_group
from tallyrank.plans.inputs import build_feed_graph, read_feed_links
from tallyrank.scratch import new_scratch_path
from tallyrank.sources.grids import grid
from tallyrank.sources.versioned import VersionedTable

DAMPING_PERCENTS = (50, 70, 85, 95)


def weighted_pagerank(
    spark: SparkSession, data_dir: str, steps: int = ranking.STEPS
) -> DataFrame:
    """Return the degree-weighted PageRank of each paper that is still ranked after ``steps`` iterations."""
    return ranking.weighted_pagerank(build_feed_graph(spark, data_dir), steps).select(
        "paper_id", "page_rank"
    )


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial ranks, before the first iteration."""
    return weighted_pagerank(spark, data_dir, steps=0)


def first_step_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks after one iteration, which reflect only direct citations."""
    return weighted_pagerank(spark, data_dir, steps=1)


def top_ranked_papers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` papers by weighted PageRank."""
    return ranking.top_k_ranks(weighted_pagerank(spark, data_dir), k).select(
        "place", "paper_id", "page_rank"
    )


def weighted_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's degree-weighted PageRank, iterating until it converges to within 0.01%."""
    return ranking.converged_pagerank(build_feed_graph(spark, data_dir)).select(
        "paper_id", "page_rank"
    )


def plain_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's unweighted PageRank as a baseline for the degree-weighted variant."""
    return ranking.plain_pagerank(build_feed_graph(spark, data_dir)).select(
        "paper_id", "page_rank"
    )


def resumable_rank_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = ranking.STEPS,
) -> DataFrame:
    """Save each PageRank iteration and report convergence statistics. Reuse ``out_dir`` to resume an interrupted run."""
    ranks_table = VersionedTable(
        spark,
        f"{out_dir or new_scratch_path(spark, 'rank-steps')}/ranks",
        ranking.SAVED_RANKS_SCHEMA,
    )
    if ranks_table.next_version() <= steps:
        ranking.save_rank_steps(build_feed_graph(spark, data_dir), ranks_table, steps)
    all_steps = grid(spark, step_no=range(steps + 1))
    ranks = (
        ranks_table.read_all()
        .where(f"step_no <= {steps}")
        .unionByName(all_steps, allowMissingColumns=True)
    )
    return ranks.groupBy("step_no").agg(
        F.expr("count(page_rank) AS n_ranked"),
        F.expr("coalesce(sum(page_rank), 0D) AS total_rank"),
        F.expr("coalesce(max(page_rank), 0D) AS max_rank"),
    )


def rank_dropout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paper is in the final ranking and, if not, why and when it was dropped."""
    return ranking.rank_dropouts(build_feed_graph(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citing paper's rank contribution to each paper it cites in the final iteration."""
    return ranking.last_step_contributions(build_feed_graph(spark, data_dir)).select(
        "paper_id", "citing_id", "contribution"
    )


def top_paper_contributors(
    spark: SparkSession, data_dir: str, k: int = 10, contributors: int = 5
) -> DataFrame:
    """Return the citing papers that contribute the most rank to each of the top ``k`` papers."""
    contributions = ranking.last_step_contributions(
        build_feed_graph(spark, data_dir), k
    ).withColumnRenamed("place", "paper_place")
    top_contributions = top_k_per_group(
        contributions,
        [desc_rounded("contribution"), "citing_id"],
        contributors,
        ["paper_id"],
    )
    return top_contributions.selectExpr(
        "paper_place AS place",
        "paper_id",
        "place AS citing_place",
        "citing_id",
        "contribution",
    )


def rank_versus_citations(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Compare the top ``k`` papers by PageRank with the top ``k`` by citation count."""
    graph = build_feed_graph(spark, data_dir)
    ranks = ranking.weighted_pagerank(graph)
    by_rank = ranking.top_k_ranks(ranks, k).selectExpr(
        "paper_id", "page_rank", "in_degree", "place AS rank_place"
    )
    cited_papers = graph.papers.rows.where("in_degree > 0").join(
        ranks.select("paper_id", "page_rank"), "paper_id", "left"
    )
    by_citations = top_k_per_group(cited_papers, [F.desc("in_degree"), "paper_id"], k)
    by_citations = by_citations.selectExpr(
        "paper_id", "page_rank", "in_degree", "place AS citation_place"
    )
    combined = by_rank.unionByName(by_citations, allowMissingColumns=True)
    return combined.groupBy("paper_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )


def damping_sweep_top_papers(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` papers for each damping factor in `DAMPING_PERCENTS`."""
    ranks = ranking.damping_sweep(build_feed_graph(spark, data_dir), DAMPING_PERCENTS)
    return ranking.top_k_ranks(ranks, k, ["damping_pct"]).select(
        "damping_pct", "place", "paper_id", "page_rank"
    )


def cleaned_graph_top_papers(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` papers after removing self-citations and duplicate links, with cleaned and raw ranks."""
    link_count_exprs = {False: "count(*)", True: "citing_id <> cited_id"}
    graphs = GraphVersions.from_links(
        read_feed_links(spark, data_dir), "is_clean", link_count_exprs
    )
    ranks_by_paper = ranking.weighted_pagerank(graphs).groupBy("paper_id")
    pivoted_ranks = ranks_by_paper.agg(
        F.expr("max(page_rank) FILTER (WHERE is_clean) AS clean_rank"),
        F.expr("max(page_rank) FILTER (WHERE NOT is_clean) AS raw_rank"),
    )
    top_papers = top_k_per_group(
        pivoted_ranks.where("clean_rank IS NOT NULL"),
        [desc_rounded("clean_rank"), "paper_id"],
        k,
    )
    return top_papers.select("place", "paper_id", "clean_rank", "raw_rank")


def quarterly_top_papers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` papers in each quarter-end graph snapshot, skipping quarters with no reported links."""
    dated_links = read_feed_links(spark, data_dir).where("reported_at IS NOT NULL")
    dated_links = dated_links.selectExpr(
        "citing_id",
        "cited_id",
        "unix_date(trunc(date(reported_at), 'quarter')) AS reported",
    )
    quarters = sorted(dated_links.agg(F.collect_set("reported")).first()[0])
    batch_results = []
    for batch in batched(quarters or [0], VERSIONS_PER_BATCH):
        link_count_exprs = {
            quarter: f"count_if(reported <= {quarter})" for quarter in batch
        }
        snapshots = GraphVersions.from_links(
            dated_links.where(f"reported <= {batch[-1]}"), "quarter", link_count_exprs
        )
        batch_results.append(
            ranking.top_k_ranks(ranking.weighted_pagerank(snapshots), k, ["quarter"])
        )
    top_papers = reduce(DataFrame.union, batch_results)
    return top_papers.selectExpr(
        "date_from_unix_date(quarter) AS quarter_start",
        "place",
        "paper_id",
        "page_rank",
    )
