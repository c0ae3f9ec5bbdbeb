"""Multiple versions of a citation graph, such as snapshots at different dates, in wide format.

Versions share most of their links. Storing them as columns avoids repeating the IDs, which dominate shuffle size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph import CitationGraph
from tallyrank.operators.joins import Lookup
from tallyrank.scratch import checkpoint
from tallyrank.settings import HOT_KEY_ROWS

# More versions than this make the rows too wide for Spark's code generation.
VERSIONS_PER_BATCH = 8


def _expand_per_version(n_versions: int, *templates: str) -> list[str]:
    return [template.format(i=i) for i in range(n_versions) for template in templates]


@dataclass(frozen=True)
class GraphVersions:
    """A ``graph`` of the distinct links across all versions. Results label versions with ``names`` in column ``by``.

    For version ``i``, pairs have the link count ``n_i``, papers have the degrees ``in_i`` and ``out_i``,
    and the paper count is recorded in the ``n_papers_i`` metric.
    """

    graph: CitationGraph
    by: str
    names: tuple[int, ...]

    @classmethod
    def from_links(
        cls, links: DataFrame, by: str, link_count_exprs: Mapping[int, str]
    ) -> GraphVersions:
        """Build one version per SQL aggregate in ``link_count_exprs``, each giving a pair's link count."""
        n = len(link_count_exprs)
        counts = (
            F.expr(f"bigint({sql}) AS n_{i}")
            for i, sql in enumerate(link_count_exprs.values())
        )
        pairs = checkpoint(links.groupBy("citing_id", "cited_id").agg(*counts))
        by_paper = pairs.selectExpr(
            "*", "stack(2, cited_id, 1, citing_id, 0) AS (paper_id, cited)"
        ).groupBy("paper_id")
        degrees = _expand_per_version(
            n, "sum(cited * n_{i}) AS in_{i}", "sum((1 - cited) * n_{i}) AS out_{i}"
        )
        papers = by_paper.agg(
            *map(
                F.expr,
                ["sum(cited) AS in_degree", "sum(1 - cited) AS out_degree", *degrees],
            )
        )
        maxima = {
            f"max_{name}": f"coalesce(max({name}), 0)"
            for name in ("in_degree", "out_degree")
        }
        paper_counts = {
            f"n_papers_{i}": f"count_if(in_{i} + out_{i} > 0)" for i in range(n)
        }
        papers = Lookup.of(
            papers.withColumn("vertex", F.monotonically_increasing_id()),
            **maxima,
            **paper_counts,
        )
        return cls(
            CitationGraph(pairs, papers, (), *(papers.measured[k] for k in maxima)),
            by,
            tuple(link_count_exprs),
        )

    def each(self, *templates: str) -> list[str]:
        """Expand the SQL ``templates`` once per version, substituting its index for ``{i}``."""
        return _expand_per_version(len(self.names), *templates)

    def weighted_links(self) -> DataFrame:
        """Return edges between vertex IDs, with each pair's total ``weight_i`` in every version that retains it."""
        graph = self.graph
        edges = graph.attach(
            graph.pairs, "cited_id", "vertex AS target", *self.each("in_{i}", "out_{i}")
        )
        counts = self.each("IF(out_{i} > 0, n_{i}, 0) AS n_{i}", "in_{i}", "out_{i}")
        edges = edges.selectExpr("citing_id", "target", *counts).where(
            " OR ".join(self.each("n_{i} > 0"))
        )
        names = self.each("sum_in_{i}", "sum_out_{i}")
        sums = dict(
            zip(
                names,
                self.each(
                    "sum(double(n_{i}) * in_{i})", "sum(double(n_{i}) * out_{i})"
                ),
                strict=True,
            )
        )
        if graph.max_out_degree <= HOT_KEY_ROWS.of(edges.sparkSession):
            totals = (
                f"{sql} OVER (PARTITION BY citing_id) AS {name}"
                for name, sql in sums.items()
            )
            with_totals = edges.selectExpr("*", *totals)
        else:
            edges = checkpoint(edges)
            totals = edges.groupBy("citing_id").agg(
                *(F.expr(f"{sql} AS {name}") for name, sql in sums.items())
            )
            with_totals = graph.join_at(edges, "citing_id", totals)
        weight = "IF(n_{i} > 0, (in_{i} / sum_in_{i}) * (out_{i} / sum_out_{i}) * n_{i}, NULL) AS weight_{i}"
        with_source = graph.attach(with_totals, "citing_id", "vertex AS source")
        return with_source.selectExpr("source", "target", *self.each(weight))
