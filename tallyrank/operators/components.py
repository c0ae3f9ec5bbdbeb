"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph import CitationGraph
from tallyrank.operators.iteration import STEPS_PER_CHECKPOINT, iterate, placed
from tallyrank.operators.joins import Lookup
from tallyrank.scratch import checkpoint, materialize_with_metrics, workspace


def _choose_leaders(edges: DataFrame, max_degree: int, seed: int) -> Lookup:
    """Map each ``vertex`` to its ``leader``, the vertex with the smallest hash within a few hops."""
    links = edges.selectExpr("stack(2, a, b, b, a) AS (source, target)")
    candidate = (
        f"IF(xxhash64({seed}, leader) < xxhash64({seed}, target), leader, target)"
    )
    min_hash_leader = F.expr(
        f"min_by({candidate}, xxhash64({seed}, {candidate})) AS leader"
    )
    with placed(links, max_degree) as symmetric_links:

        def propagate_leaders(leaders: DataFrame) -> DataFrame:
            return (
                symmetric_links.join(leaders)
                .groupBy(F.expr("target AS vertex"))
                .agg(min_hash_leader)
            )

        initial_leaders = symmetric_links.sources().selectExpr(
            "vertex", "vertex AS leader"
        )
        return Lookup.of(
            iterate(propagate_leaders, initial_leaders, STEPS_PER_CHECKPOINT)
        )


def _replace_with_leaders(
    leaders: Lookup, materialized_df: DataFrame, *columns: str
) -> DataFrame:
    """Replace the vertices in ``columns`` with their leaders, leaving unmatched vertices unchanged."""
    df = materialized_df
    for column in columns:
        leader_lookup = leaders.bounding(leaders.rows.toDF(column, "_leader"))
        joined = leader_lookup.join_to(
            df, [column], "left", materialized_df.groupBy(column).count()
        )
        df = joined.withColumn(column, F.coalesce("_leader", column)).select(
            *materialized_df.columns
        )
    return df


def component_roots(
    vertices: DataFrame, edges: DataFrame, max_degree: int
) -> DataFrame:
    """Replace the vertex id in ``root`` with the representative of its connected component.

    ``edges`` has endpoints ``a`` and ``b``, and ``max_degree`` is an upper bound on vertex degree. Both
    DataFrames should be materialized. Each pass merges every vertex into a nearby leader under a new
    random ordering. This removes a constant fraction of the vertices regardless of topology, so even
    a long chain takes O(log n) passes, each on a smaller table (Boegeholz et al. 2020).
    """
    leader_maps: list[Lookup] = []
    with workspace(edges.sparkSession) as materialize:
        while max_degree:
            leader_maps.append(
                _choose_leaders(edges, max_degree, seed=len(leader_maps))
            )
            contracted_edges = _replace_with_leaders(
                leader_maps[-1], edges, "a", "b"
            ).where("a <> b")
            distinct_edges = contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
            edges, metrics = materialize_with_metrics(
                distinct_edges, materialize, n_edges="count(*)"
            )
            max_degree = metrics["n_edges"]
    if not leader_maps:
        return vertices
    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        roots = leader_map.bounding(
            _replace_with_leaders(roots, leader_map.rows, "leader")
        )
    return checkpoint(_replace_with_leaders(roots, vertices, "root"))


def connected_components(graph: CitationGraph) -> DataFrame:
    """Return each paper's ``component_id`` (lowest id in its weakly connected component) and ``component_size``."""
    edges = graph.attach(
        graph.attach(graph.pairs, "citing_id", "vertex AS a"), "cited_id", "vertex AS b"
    )
    papers = graph.papers.rows.selectExpr(*graph.by, "paper_id", "vertex AS root")
    papers = component_roots(
        papers,
        checkpoint(edges.select("a", "b")),
        graph.max_in_degree + graph.max_out_degree,
    )
    sizes = papers.groupBy("root").agg(
        F.expr("min(paper_id) AS component_id"), F.expr("count(*) AS component_size")
    )
    return graph.papers.bounding(sizes).join_to_stored(papers, ["root"]).drop("root")
