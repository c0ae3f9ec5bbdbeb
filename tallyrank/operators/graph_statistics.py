"""Size, degree distribution and growth statistics for a citation graph.

A graph with ``m`` edges has fewer than ``sqrt(2m)`` distinct degrees, so the windows over degree
histograms stay small regardless of the graph's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph import IS_LINK, count_pairs
from tallyrank.scratch import materialize_with_metrics
from tallyrank.settings import HOT_KEY_ROWS, get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error under 1%.
_SKETCH_BITS = 14
_SKETCH_GROUPS = 1024


def summarize_graph(notices: DataFrame) -> DataFrame:
    """Return one row of exact row, link and paper counts, computed in a single scan of the IDs."""
    # Rows that are not valid links are grouped under a null ID and only count towards n_rows.
    ids = notices.selectExpr(
        *(
            f"IF({IS_LINK}, {id_col}, NULL) AS {id_col}"
            for id_col in ("citing_id", "cited_id")
        )
    )
    # Duplicate links are rare, so a task holds about one pair per input row. Size the partitions by row count.
    spark = notices.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark), notices.count() // HOT_KEY_ROWS.of(spark) + 1
    )
    endpoints = count_pairs(
        ids.repartition(n_partitions, "citing_id", "cited_id")
    ).selectExpr(
        "n_links",
        "citing_id = cited_id AS is_self",
        "stack(2, cited_id, true, citing_id, false) AS (paper_id, cited)",
    )
    papers = endpoints.groupBy("paper_id").agg(
        F.expr("sum(IF(cited, n_links, 0)) AS received"),
        F.expr("sum(IF(cited, 0, n_links)) AS made"),
        F.expr("count_if(cited) AS n_pairs"),
        F.expr("sum(IF(cited AND is_self, n_links, 0)) AS n_self"),
    )
    aggregates = {
        "n_links": "sum(received)",
        "n_distinct_links": "sum(n_pairs)",
        "n_self_links": "sum(n_self)",
        "n_papers": "count(*)",
        "n_citing": "count_if(made > 0)",
        "n_cited": "count_if(received > 0)",
        "n_kept_links": "sum(IF(made > 0, received, 0))",
        "max_in_degree": "max(received)",
        "max_out_degree": "max(made)",
    }
    return papers.selectExpr(
        "coalesce(sum(received), 0) AS n_rows",
        *(
            f"coalesce({sql} FILTER (WHERE paper_id IS NOT NULL), 0) AS {name}"
            for name, sql in aggregates.items()
        ),
    )


def in_degree_histogram(papers: DataFrame) -> DataFrame:
    """Count papers per ``in_degree`` as ``n_papers``, including degree zero."""
    return papers.groupBy("in_degree").agg(F.expr("count(*) AS n_papers"))


def normalize_histogram(histogram: DataFrame) -> DataFrame:
    """Add each in-degree's ``fraction`` of all papers. Uncited papers count in the total but get no row."""
    normalized = histogram.selectExpr(
        "in_degree", "n_papers", "n_papers / sum(n_papers) OVER () AS fraction"
    )
    return normalized.where("in_degree > 0")


def in_degree_distribution(papers: DataFrame) -> DataFrame:
    """Return the paper count and the fraction of all papers for each nonzero in-degree."""
    return normalize_histogram(in_degree_histogram(papers))


def _degree_histograms(papers: DataFrame) -> DataFrame:
    degrees = papers.selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    return degrees.groupBy("direction", "degree").agg(F.expr("count(*) AS n"))


def degree_tails(papers: DataFrame) -> DataFrame:
    """Return the in- and out-degree distributions, with the fraction of papers at or above each degree (CCDF)."""
    total = "sum(n) OVER (PARTITION BY direction)"
    tails = _degree_histograms(papers).selectExpr(
        "direction",
        "degree",
        "n AS n_papers",
        f"n / {total} AS fraction",
        f"sum(n) OVER (PARTITION BY direction ORDER BY degree DESC) / {total} AS tail_fraction",
    )
    return tails.where("degree > 0")


def degree_quantiles(papers: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Compute exact quantiles of the nonzero degrees from the degree histograms."""
    nonzero_degrees = _degree_histograms(papers).where("degree > 0")
    cumulative = nonzero_degrees.selectExpr(
        "direction",
        "degree",
        "sum(n) OVER (PARTITION BY direction ORDER BY degree) AS at_or_below",
        "sum(n) OVER (PARTITION BY direction) AS n_papers",
    )
    return (
        cumulative.withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .where("1000 * at_or_below >= per_mille * n_papers")
        .groupBy("direction", "per_mille")
        .agg(F.expr("min(degree) AS degree"), F.expr("max(n_papers) AS n_papers"))
    )


def power_law_fits(papers: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute the in-degree tail's exponent and Kolmogorov-Smirnov distance per cutoff (Clauset et al. 2009)."""
    tails = in_degree_histogram(papers).withColumn(
        "cutoff", F.explode(F.lit(list(cutoffs)))
    )
    n_tail = "sum(n_papers) OVER (PARTITION BY cutoff)"
    fitted = tails.where("in_degree >= cutoff").selectExpr(
        "cutoff",
        "in_degree",
        f"{n_tail} AS n_tail",
        f"1 + {n_tail} / sum(n_papers * ln(in_degree / (cutoff - 0.5D))) OVER (PARTITION BY cutoff) AS exponent",
        "sum(n_papers) OVER (PARTITION BY cutoff ORDER BY in_degree DESC) AS at_or_above",
    )
    ccdf_error = "abs(at_or_above / n_tail - pow((in_degree - 0.5D) / (cutoff - 0.5D), 1 - exponent))"
    return fitted.groupBy("cutoff", "n_tail", "exponent").agg(
        F.expr(f"max({ccdf_error}) AS max_gap")
    )


def _sketch_group() -> Column:
    """Return a grouping key that distributes sketch merging, which would overload a single task on large inputs."""
    return F.expr(f"pmod(spark_partition_id(), {_SKETCH_GROUPS}) AS sketch_group")


def monthly_growth(links: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct papers and pairs. Only HyperLogLog sketches are shuffled."""
    dated_links = links.where("reported_at IS NOT NULL").select("*", _sketch_group())
    sketches = dated_links.groupBy(
        F.expr("trunc(date(reported_at), 'month') AS month_start"), "sketch_group"
    ).agg(
        F.expr("count(*) AS n_links"),
        F.hll_union(
            *(
                F.hll_sketch_agg(id_col, _SKETCH_BITS)
                for id_col in ("citing_id", "cited_id")
            )
        ).alias("papers"),
        F.hll_sketch_agg(F.xxhash64("citing_id", "cited_id"), _SKETCH_BITS).alias(
            "pairs"
        ),
    )
    monthly_sketches = sketches.groupBy("month_start").agg(
        F.expr("sum(n_links) AS n_links"),
        *(F.hll_union_agg(name).alias(name) for name in ("papers", "pairs")),
    )
    return monthly_sketches.selectExpr(
        "month_start",
        "n_links",
        "hll_sketch_estimate(papers) AS approx_papers",
        "hll_sketch_estimate(pairs) AS approx_pairs",
        "hll_sketch_estimate(hll_union_agg(papers) OVER (ORDER BY month_start)) AS approx_papers_so_far",
        "hll_sketch_estimate(hll_union_agg(pairs) OVER (ORDER BY month_start)) AS approx_pairs_so_far",
    )


def heavy_hitters(links: DataFrame, one_in: int) -> DataFrame:
    """Find every paper that receives at least ``1 / one_in`` of all links, in a single scan.

    Papers below half of that threshold are never returned. Frequent-items sketches with ``21 * one_in``
    entries estimate each count to within a quarter of the threshold (Anderson et al. 2017), and the same
    bound holds for their sum. Only the sketches are shuffled.
    """
    sketch_size = 21 * one_in
    sketch = F.expr(f"approx_top_k(cited_id, {sketch_size}, {sketch_size}) AS frequent")
    sketches = (
        links.select("cited_id", _sketch_group())
        .groupBy("sketch_group")
        .agg(sketch, F.expr("count(*) AS n"))
    )
    sketches, metrics = materialize_with_metrics(
        sketches, n_links="coalesce(sum(n), 0)"
    )
    estimates = sketches.selectExpr("inline(frequent) AS (cited_id, estimate)").groupBy(
        "cited_id"
    )
    totals = estimates.agg(
        F.expr("sum(estimate) AS approx_in_degree"),
        F.expr(f"{metrics['n_links']}L AS n_links"),
    )
    return totals.where(f"approx_in_degree * {one_in} >= 0.75D * n_links")
