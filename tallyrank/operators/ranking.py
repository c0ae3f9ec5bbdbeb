"""PageRank and its variants on a `CitationGraph`.

The main variant weights links by `edge_weights` and runs a fixed number of iterations. Unlike standard
PageRank, it drops papers that receive no contributions in an iteration and never normalizes the ranks.

The iterations operate on ``rank``, which is the PageRank times the number of papers ``N``. This removes
``N`` from the update formula, so graphs of different sizes can be ranked in the same joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.ordering import desc_rounded
from tallyrank.operators.graph import CitationGraph, attach_target_degrees, edge_weights
from tallyrank.operators.graph_versions import GraphVersions
from tallyrank.operators.iteration import (
    STEPS_PER_CHECKPOINT,
    PartitionedLinks,
    iterate,
    placed,
)
from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import top_k_per_group
from tallyrank.scratch import checkpoint, fresh_checkpoint, materialize_with_metrics
from tallyrank.sources.versioned import VersionedTable

# Default iteration count and damping factor.
STEPS = 10
DAMPING = 0.85

SAVED_RANKS_SCHEMA = "step_no int, paper_id string, page_rank double"

_TOTAL_WEIGHT = "weight * n_links AS weight"


class NotConvergedError(RuntimeError):
    """Raised when the ranks do not converge within the maximum number of iterations."""


def weighted_links(graph: CitationGraph, keep_dead_ends: bool = False) -> DataFrame:
    """Return the positive `edge_weights` keyed by vertex id, summing the weights of duplicate links."""
    weights = edge_weights(graph, keep_dead_ends).where("cited_out > 0")
    return weights.selectExpr("source", "target", _TOTAL_WEIGHT)


def initial_ranks(
    links: PartitionedLinks, columns: Sequence[str] = ("rank",)
) -> DataFrame:
    """Initialize every source vertex to a PageRank of ``1/N``. Other papers are left unranked."""
    return links.sources().selectExpr(
        "vertex", *(f"1D AS {column}" for column in columns)
    )


def rank_contributions(links: PartitionedLinks, ranks: DataFrame) -> DataFrame:
    """Return the contribution of each ranked source to each of its targets."""
    return links.join(ranks).selectExpr(
        "source", "target", "weight * rank AS contribution"
    )


def pagerank_step(
    links: PartitionedLinks,
    ranks: DataFrame,
    dampings: Mapping[str, float],
    weights: Sequence[str] | None = None,
) -> DataFrame:
    """Run one iteration for each rank column in ``dampings``, dropping papers that receive no contributions.

    ``weights`` optionally names the link weight column for each rank column; the default is ``weight``.
    """
    columns = zip(dampings.items(), weights or ["weight"] * len(dampings), strict=True)
    rank_exprs = (
        F.expr(f"{1 - d}D + {d}D * sum({weight} * {rank}) AS {rank}")
        for (rank, d), weight in columns
    )
    return links.join(ranks).groupBy(F.expr("target AS vertex")).agg(*rank_exprs)


def _run_steps(
    links: PartitionedLinks, dampings: Mapping[str, float], steps: int
) -> DataFrame:
    initial = initial_ranks(links, list(dampings))
    return checkpoint(
        iterate(lambda ranks: pagerank_step(links, ranks, dampings), initial, steps)
    )


def _to_page_ranks(graph: CitationGraph, ranks: DataFrame) -> DataFrame:
    """Replace ``vertex`` with the paper's id and degrees, and convert ``rank`` to ``page_rank``."""
    papers = graph.papers
    paper_ranks = ranks.join(papers.rows, "vertex")
    if graph.by:
        sizes = papers.rows.groupBy(*graph.by).agg(F.expr("count(*) AS n_papers"))
        paper_ranks = Lookup.of(sizes).join_to(
            paper_ranks,
            graph.by,
            key_counts=sizes.withColumnRenamed("n_papers", "count"),
        )
    else:
        paper_ranks = paper_ranks.withColumn("n_papers", F.lit(papers.n_rows))
    return paper_ranks.withColumn("page_rank", F.expr("rank / n_papers")).drop(
        "vertex", "rank", "n_papers"
    )


def _require_single_graph(graph: CitationGraph) -> None:
    if graph.by:
        raise ValueError(f"expected a single graph, not one per {', '.join(graph.by)}")


def _rank_versions(versions: GraphVersions, steps: int, damping: float) -> DataFrame:
    """Rank all graph versions in the same joins. A paper's rank is null in versions that have dropped it."""
    papers = versions.graph.papers
    dampings = dict.fromkeys(versions.each("rank_{i}"), damping)
    weights = versions.each("weight_{i}")
    initial_exprs = versions.each("max(IF(weight_{i} IS NULL, NULL, 1D)) AS rank_{i}")
    with placed(versions.weighted_links(), versions.graph.max_out_degree) as links:
        initial = links.links.groupBy(F.expr("source AS vertex")).agg(
            *map(F.expr, initial_exprs)
        )
        wide_ranks = checkpoint(
            iterate(
                lambda ranks: pagerank_step(links, ranks, dampings, weights),
                initial,
                steps,
            )
        )
    stack_rows = [
        f"{name}, in_{i}, out_{i}, try_divide(rank_{i}, {papers.measured[f'n_papers_{i}']})"
        for i, name in enumerate(versions.names)
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({versions.by}, in_degree, out_degree, page_rank)"
    return (
        wide_ranks.join(papers.rows, "vertex")
        .selectExpr("paper_id", stack_sql)
        .where("page_rank IS NOT NULL")
    )


def weighted_pagerank(
    graph: CitationGraph | GraphVersions, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Return the papers still ranked after ``steps`` iterations, with ``page_rank``, in-degree and out-degree."""
    if isinstance(graph, GraphVersions):
        return _rank_versions(graph, steps, damping)
    with placed(weighted_links(graph), graph.max_out_degree) as links:
        return _to_page_ranks(graph, _run_steps(links, {"rank": damping}, steps))


def damping_sweep(
    graph: CitationGraph, damping_pcts: Sequence[int], steps: int = STEPS
) -> DataFrame:
    """Compute `weighted_pagerank` for each ``damping_pct``, using one column per factor to share the joins."""
    with placed(weighted_links(graph), graph.max_out_degree) as links:
        wide_ranks = _run_steps(
            links, {f"rank_{pct}": pct / 100 for pct in damping_pcts}, steps
        )
    stack_args = ", ".join(f"{pct}, rank_{pct}" for pct in damping_pcts)
    return _to_page_ranks(
        graph,
        wide_ranks.selectExpr(
            "vertex", f"stack({len(damping_pcts)}, {stack_args}) AS (damping_pct, rank)"
        ),
    )


def top_k_ranks(ranks: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` highest-ranked papers with their ``place``, breaking ties by ascending paper id."""
    return top_k_per_group(ranks, [desc_rounded("page_rank"), "paper_id"], k, by)


def last_step_contributions(
    graph: CitationGraph,
    top_k: int | None = None,
    steps: int = STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return the ``contribution`` of each ``citing_id`` to each ``paper_id`` in the last `weighted_pagerank` iteration.

    If ``top_k`` is set, return only contributions to the ``top_k`` highest-ranked papers, with their ``place``.
    """
    _require_single_graph(graph)
    papers = graph.papers
    with placed(weighted_links(graph), graph.max_out_degree) as links:
        previous_ranks = _run_steps(links, {"rank": damping}, steps - 1)
        if top_k is None:
            targets = papers.bounding(
                papers.rows.selectExpr("vertex AS target", "paper_id")
            )
        else:
            ranks = pagerank_step(links, previous_ranks, {"rank": damping}).selectExpr(
                "*", "vertex AS target"
            )
            targets = Lookup.of(
                top_k_ranks(_to_page_ranks(graph, ranks), top_k).select(
                    "target", "paper_id", "place"
                )
            )
        contributions = checkpoint(
            targets.join_to(rank_contributions(links, previous_ranks), ["target"])
        )
    sources = papers.bounding(
        papers.rows.selectExpr("vertex AS source", "paper_id AS citing_id")
    )
    with_paper_ids = sources.join_to_stored(contributions, ["source"]).drop(
        "source", "target"
    )
    return with_paper_ids.withColumn(
        "contribution", F.col("contribution") / papers.n_rows
    )


def save_rank_steps(
    graph: CitationGraph,
    table: VersionedTable,
    steps: int = STEPS,
    damping: float = DAMPING,
) -> None:
    """Write each iteration's ranks as the matching version of ``table``, resuming after the last completed one.

    The iterations are keyed by paper id because vertex ids are not stable across runs.
    """
    n_papers = graph.papers.n_rows
    paper_links = edge_weights(graph).selectExpr(
        "citing_id AS source", "cited_id AS target", _TOTAL_WEIGHT
    )
    with placed(paper_links, graph.max_out_degree) as links:
        for step_no in range(table.next_version(), steps + 1):
            if step_no == 0:
                ranks = initial_ranks(links)
            else:
                previous_ranks = table.read().selectExpr(
                    "paper_id AS vertex", f"page_rank * {n_papers} AS rank"
                )
                ranks = pagerank_step(links, previous_ranks, {"rank": damping})
            columns = (
                f"{step_no} AS step_no",
                "vertex AS paper_id",
                f"rank / {n_papers} AS page_rank",
            )
            table.write(ranks.selectExpr(*columns), step_no)


def rank_dropouts(graph: CitationGraph, steps: int = STEPS) -> DataFrame:
    """Return the ``last_step`` at which `weighted_pagerank` ranks each paper, and the paper's ``outcome``.

    A paper is ranked at iteration ``t`` if and only if a walk of ``t`` retained links ends at it, so
    finding each paper's longest incoming walk is sufficient.
    """
    retained_links = graph.attach(
        attach_target_degrees(graph), "citing_id", "vertex AS source"
    )
    with placed(
        retained_links.select("source", "target"), graph.max_out_degree
    ) as links:

        def extend_walks(walks: DataFrame) -> DataFrame:
            max_length = F.expr("max(coalesce(walk, 0)) + 1 AS walk")
            return (
                links.join(walks, "left")
                .groupBy(F.expr("target AS vertex"))
                .agg(max_length)
            )

        initial_walks = checkpoint(
            initial_ranks(links).selectExpr("vertex", "0 AS walk")
        )
        walks = checkpoint(iterate(extend_walks, initial_walks, steps))
    last_steps = (
        walks.union(initial_walks)
        .groupBy("vertex")
        .agg(F.expr("max(walk) AS last_step"))
    )
    outcome = f"""CASE WHEN last_step = {steps} THEN 'ranked' WHEN out_degree = 0 THEN 'cites_nothing'
                       WHEN in_degree = 0 THEN 'uncited' ELSE 'dropped' END AS outcome"""
    return graph.papers.rows.join(last_steps, "vertex", "left").selectExpr(
        *graph.by, "paper_id", "last_step", outcome
    )


def _add_zero_weight_self_loops(graph: CitationGraph, links: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to every paper so that it stays ranked without an outer join."""
    return links.unionByName(
        graph.papers.rows.selectExpr(
            "vertex AS source", "vertex AS target", "0D AS weight"
        )
    )


def converged_pagerank(
    graph: CitationGraph,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
    max_steps: int = 400,
) -> DataFrame:
    """Run weighted PageRank to convergence within a relative ``tolerance``, keeping all papers and links.

    The fixed point is the base rank ``1 - damping`` propagated along all walks, and the remaining error
    is the last delta propagated the same way. Once no delta exceeds ``tolerance`` times the base
    rank, no error therefore exceeds ``tolerance`` times the true rank.

    Each iteration's deltas depend only on the previous deltas, so only deltas are propagated and negligible
    ones are filtered out. The total error from this filtering stays well below 1% of the tolerance.
    """
    max_delta = tolerance * (1 - damping)
    n_unconverged_sql = f"count_if(abs(rank) > {0.99 * max_delta}D)"
    is_significant = f"abs(rank) > {1e-4 * max_delta / max(max_steps, 1)}D"
    delta_expr = F.expr(f"{damping}D * sum(contribution) AS rank")
    with placed(
        weighted_links(graph, keep_dead_ends=True), graph.max_out_degree
    ) as links:
        terms = [graph.papers.rows.selectExpr("vertex", "1D AS rank")]
        # Ranks start at 1, so the first delta is damping * (incoming weight - 1).
        contributions = links.links.selectExpr(
            "target", "weight AS contribution"
        ).union(terms[0].selectExpr("vertex", "-rank"))
        for step_no in range(1, max_steps + 1):
            deltas = (
                contributions.groupBy(F.expr("target AS vertex"))
                .agg(delta_expr)
                .where(is_significant)
            )
            deltas, metrics = materialize_with_metrics(
                deltas, fresh_checkpoint, n_moving=n_unconverged_sql
            )
            terms.append(deltas)
            if not metrics["n_moving"] and (
                step_no % STEPS_PER_CHECKPOINT == 0 or step_no == max_steps
            ):
                ranks = (
                    reduce(DataFrame.union, terms)
                    .groupBy("vertex")
                    .agg(F.expr("sum(rank) AS rank"))
                )
                return _to_page_ranks(graph, ranks)
            contributions = rank_contributions(links, deltas)
    raise NotConvergedError(f"the ranks did not settle within {max_steps} steps")


def plain_pagerank(
    graph: CitationGraph, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Compute standard PageRank on one graph, with uniform link weights and dangling-node rank redistributed evenly."""
    _require_single_graph(graph)
    pairs = graph.attach(graph.pairs, "cited_id", "vertex AS target")
    pairs = graph.attach(pairs, "citing_id", "vertex AS source", "out_degree")
    transitions = pairs.selectExpr("source", "target", "n_links / out_degree AS weight")
    with placed(
        _add_zero_weight_self_loops(graph, transitions), graph.max_out_degree
    ) as links:
        ranks = initial_ranks(links)
        for _ in range(steps):
            received_expr = F.expr(f"{damping}D * sum(weight * rank) AS received")
            received = (
                links.join(ranks).groupBy(F.expr("target AS vertex")).agg(received_expr)
            )
            received, metrics = materialize_with_metrics(
                received, mean="coalesce(avg(received), 0D)"
            )
            # Ranks must average 1, so evenly redistribute the rank mass that was not propagated along links.
            ranks = received.selectExpr(
                "vertex", f"received + {1 - metrics['mean']}D AS rank"
            )
    return _to_page_ranks(graph, ranks)
