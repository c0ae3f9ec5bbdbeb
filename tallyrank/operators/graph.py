"""Citation graph construction, vertex degrees and edge weights.

A link table has ``citing_id`` and ``cited_id`` columns. Duplicate links and self-citations are counted.
Every id at either endpoint of a link is a paper in the graph, even if it has no matching record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.joins import Lookup
from tallyrank.scratch import checkpoint

IS_LINK = "citing_id <> '' AND cited_id <> ''"

_DEGREE_COLUMNS = {"cited_id": "in_degree", "citing_id": "out_degree"}


def valid_links(raw_links: DataFrame) -> DataFrame:
    """Drop rows where either id is null or empty."""
    return raw_links.where(IS_LINK)


def count_pairs(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the links per distinct ``(citing_id, cited_id)`` pair as ``n_links``."""
    return links.groupBy(*by, "citing_id", "cited_id").agg(
        F.expr("count(*) AS n_links")
    )


def graph_vertices(links: DataFrame) -> DataFrame:
    """Return each distinct ``paper_id`` that appears at either endpoint of a link."""
    return links.selectExpr("stack(2, citing_id, cited_id) AS paper_id").distinct()


def vertex_count(links: DataFrame) -> DataFrame:
    """Return a single row with the exact vertex count, ``n_papers``."""
    return graph_vertices(links).selectExpr("count(*) AS n_papers")


def in_degrees(links: DataFrame) -> DataFrame:
    """Count the incoming citations of each cited paper."""
    return links.groupBy(F.expr("cited_id AS paper_id")).agg(
        F.expr("count(*) AS in_degree")
    )


def out_degrees(links: DataFrame) -> DataFrame:
    """Count the outgoing citations of each citing paper."""
    return links.groupBy(F.expr("citing_id AS paper_id")).agg(
        F.expr("count(*) AS out_degree")
    )


def degrees(
    links: DataFrame, by: Sequence[str] = (), count_col: str | None = None
) -> DataFrame:
    """Compute every paper's in-degree and out-degree in one pass, optionally weighting rows by ``count_col``."""
    n = count_col or "1L"
    endpoints = links.selectExpr(
        *by,
        f"stack(2, cited_id, {n}, 0L, citing_id, 0L, {n}) AS (paper_id, received, made)",
    )
    return endpoints.groupBy(*by, "paper_id").agg(
        F.expr("sum(received) AS in_degree"), F.expr("sum(made) AS out_degree")
    )


def hash_vertex_ids(links: DataFrame) -> DataFrame:
    """Add ``citing_key`` and ``cited_key``, deterministic 64-bit hashes of the ids that need no lookup table."""
    return links.withColumns(
        {"citing_key": F.xxhash64("citing_id"), "cited_key": F.xxhash64("cited_id")}
    )


@dataclass(frozen=True)
class CitationGraph:
    """Materialized tables shared by the graph algorithms, with one graph per ``by`` group.

    Each row of ``pairs`` represents ``n_links`` identical links. ``papers`` holds each ``paper_id`` with
    its degrees and a numeric surrogate key, ``vertex``. Iterative algorithms shuffle these keys instead
    of strings. Unlike hashes they cannot collide, but they are only valid within this instance.
    """

    pairs: DataFrame
    papers: Lookup
    by: tuple[str, ...]
    max_in_degree: int
    max_out_degree: int

    @classmethod
    def from_links(cls, links: DataFrame, by: Sequence[str] = ()) -> CitationGraph:
        """Build a graph from a link table."""
        return cls.from_pairs(count_pairs(links, by), by)

    @classmethod
    def from_pairs(cls, pairs: DataFrame, by: Sequence[str] = ()) -> CitationGraph:
        """Build a graph from pre-aggregated pairs with an ``n_links`` count."""
        pairs = checkpoint(pairs)
        papers = degrees(pairs, by, "n_links").withColumn(
            "vertex", F.monotonically_increasing_id()
        )
        papers = Lookup.of(
            papers,
            **{
                f"max_{name}": f"coalesce(max({name}), 0)"
                for name in _DEGREE_COLUMNS.values()
            },
        )
        return cls(pairs, papers, tuple(by), **papers.measured)

    def attach(self, links: DataFrame, join_key: str, *exprs: str) -> DataFrame:
        """Add SQL ``exprs`` over ``papers`` to each link, joining on ``join_key`` (``citing_id`` or ``cited_id``)."""
        return self.join_at(
            links,
            join_key,
            self.papers.rows.selectExpr(*self.by, f"paper_id AS {join_key}", *exprs),
        )

    def join_at(
        self, links: DataFrame, join_key: str, paper_stats: DataFrame
    ) -> DataFrame:
        """Join links to a narrow per-paper table on ``join_key``, using the degrees to identify hot keys."""
        counts = self.papers.rows.selectExpr(
            *self.by, f"paper_id AS {join_key}", f"{_DEGREE_COLUMNS[join_key]} AS count"
        )
        return self.papers.bounding(paper_stats).join_to(
            links, [*self.by, join_key], key_counts=counts
        )


def attach_target_degrees(
    graph: CitationGraph, keep_dangling: bool = False
) -> DataFrame:
    """Add the cited paper's vertex id (``target``), in-degree and out-degree to the graph's pairs.

    Links to dangling vertices (papers that cite nothing) are dropped unless ``keep_dangling`` is set.
    """
    columns = "vertex AS target", "in_degree AS cited_in", "out_degree AS cited_out"
    pairs = graph.attach(graph.pairs, "cited_id", *columns)
    return pairs if keep_dangling else pairs.where("cited_out > 0")


def target_degree_totals(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each citing paper's retained links and sum the degrees of their targets."""
    return pairs.groupBy(*by, "citing_id").agg(
        F.expr("sum(n_links) AS n_kept"),
        F.expr("sum(n_links * cited_in) AS sum_in"),
        F.expr("sum(n_links * cited_out) AS sum_out"),
    )


def edge_weights(graph: CitationGraph, keep_dangling: bool = False) -> DataFrame:
    """Add the ``source`` vertex id and the per-link ``weight`` to the output of `attach_target_degrees`.

    The weight is the cited paper's share of the in-degrees times its share of the out-degrees,
    among the targets of the citing paper's retained links (Xing and Ghorbani 2004).
    """
    pairs = attach_target_degrees(graph, keep_dangling)
    if not graph.papers.is_small:
        pairs = checkpoint(pairs)
    # Cast to double: a heavily duplicated link to a highly cited paper would overflow an integer sum.
    totals = target_degree_totals(
        pairs.withColumn("n_links", F.expr("double(n_links)")), graph.by
    ).drop("n_kept")
    sources = graph.papers.rows.selectExpr(
        *graph.by, "paper_id AS citing_id", "vertex AS source"
    )
    pairs_with_totals = graph.join_at(
        pairs, "citing_id", totals.join(sources, [*graph.by, "citing_id"])
    )
    weight = F.expr("(cited_in / sum_in) * (cited_out / greatest(sum_out, 1))")
    return pairs_with_totals.withColumn("weight", weight).drop("sum_in", "sum_out")


def weighted_adjacency(weights: DataFrame) -> DataFrame:
    """Build one adjacency list of retained links per citing paper, sorted by cited id.

    This is an export format, and row size grows with list length. Ranking uses the flat edge weights.
    """
    adjacency = weights.groupBy("citing_id").agg(
        F.expr("sum(n_links) AS n_kept"),
        F.expr(
            "sort_array(collect_list(struct(cited_id, weight, int(n_links) AS n))) AS links"
        ),
        F.expr("least(sum(n_links * weight), 1D) AS total_weight"),
    )
    return adjacency.selectExpr(
        "citing_id",
        "n_kept",
        "flatten(transform(links, link -> array_repeat(link.cited_id, link.n))) AS cited_ids",
        "flatten(transform(links, link -> array_repeat(link.weight, link.n))) AS weights",
        "total_weight",
    )
