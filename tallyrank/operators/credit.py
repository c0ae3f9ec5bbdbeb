"""Author and venue influence metrics, aggregated from their papers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions import bibliography
from tallyrank.operators.graph import CitationGraph
from tallyrank.operators.ranking import weighted_pagerank


def credited_names(record: Column | str) -> Column:
    """Return a record's authors and venue as an array of ``(kind, name)`` structs."""

    def tag_with_kind(kind: str, names: Column) -> Column:
        return F.transform(
            names, lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
        )

    return F.concat(
        tag_with_kind("author", bibliography.authors(record)),
        tag_with_kind("venue", bibliography.venues(record)),
    )


def aggregate_influence_by_name(records: DataFrame, graph: CitationGraph) -> DataFrame:
    """Compute paper count, citation count, h-index and total PageRank per ``(kind, name)`` from `credited_names`.

    Each distinct ``paper_id`` counts once, with full credit. The h-index is computed from each name's
    citation count histogram to avoid sorting a skewed key, such as a venue with a third of all
    papers, in a single task.
    """
    ranks = weighted_pagerank(graph).select("paper_id", "page_rank")
    metrics = graph.papers.bounding(
        graph.papers.rows.select("paper_id", "in_degree").join(
            ranks, "paper_id", "left"
        )
    )
    credits = (
        records.where("paper_id IS NOT NULL")
        .selectExpr("paper_id", "inline(names)")
        .distinct()
    )
    papers = metrics.join_to(credits, ["paper_id"], "left").fillna(
        0, ["in_degree", "page_rank"]
    )
    grouped = papers.groupBy("kind", "name", "in_degree")
    histogram = grouped.agg(F.expr("count(*) AS n"), F.expr("sum(page_rank) AS rank"))
    cumulative_count = F.sum("n").over(
        Window.partitionBy("kind", "name").orderBy(F.desc("in_degree"))
    )
    return (
        histogram.withColumn("n_as_cited", cumulative_count)
        .groupBy("kind", "name")
        .agg(
            F.expr("sum(n) AS n_papers"),
            F.expr("sum(n * in_degree) AS n_citations"),
            F.expr("max(least(in_degree, n_as_cited)) AS h_index"),
            F.expr("sum(rank) AS total_rank"),
        )
    )
