"""Find related papers by co-citation (Small 1973) without shuffling reference pairs.

Two papers are related if at least two others cite both. Nearly all reference pairs co-occur only
once, so reference lists are shuffled instead: papers are partitioned into buckets, and each bucket
counts the pairs whose less cited paper it contains. Papers with identical citers have the same
similarity to every other paper, so only the first few of them can appear in any top-k result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.shared_lists import count_cooccurrences
from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import number_rows, top_k_per_group
from tallyrank.scratch import Materializer, workspace, write_table
from tallyrank.settings import HOT_KEY_ROWS


def _encode_cited_papers(
    citations: DataFrame, k: int, materialize: Materializer
) -> Lookup:
    """Map each ``cited_id`` with at least two citers to its citation ``count`` and a packed ranking key, ``paper``.

    Dividing ``abs(paper)`` by the number of papers gives the count as the quotient and the id's sort
    position as the remainder. The key is negative for papers that cannot appear in any top-k result.
    """
    citer_hashes = ", ".join(f"bit_xor(xxhash64({seed}, citing_id))" for seed in (1, 2))
    stats = citations.groupBy("cited_id").agg(
        F.expr("count(*) AS count"), F.expr(f"struct({citer_hashes}) AS citers")
    )
    numbered = number_rows(materialize(stats.where("count >= 2")), ["cited_id"])
    candidates = top_k_per_group(numbered, ["row_no"], k + 1, ["citers"]).selectExpr(
        "row_no", "1 AS sign"
    )
    key_expr = "coalesce(sign, -1) * (count * n_rows + row_no - 1) AS paper"
    papers = numbered.join(candidates.hint("merge"), "row_no", "left").selectExpr(
        "cited_id", "count", key_expr
    )
    return Lookup.of(papers, materialize, n_cites="coalesce(sum(count), 0)")


def _bucket_reference_lists(citations: DataFrame, n_buckets: int) -> DataFrame:
    """Replicate each citer's sorted ``papers`` to their buckets, sliced from the first paper in each ``bucket``."""
    lists = citations.groupBy("citing_id").agg(
        F.expr("sort_array(collect_list(paper)) AS papers")
    )
    lists = lists.selectExpr(
        "papers", f"transform(papers, paper -> pmod(paper, {n_buckets})) AS buckets"
    )
    bucketed = lists.selectExpr(
        "*", "explode(array_distinct(slice(buckets, 1, size(buckets) - 1))) AS bucket"
    )
    suffix_expr = (
        "slice(papers, int(array_position(buckets, bucket)), size(papers)) AS papers"
    )
    bucketed = bucketed.selectExpr(
        "int(bucket) AS bucket", f"{n_buckets} AS n_buckets", suffix_expr
    )
    return bucketed.repartitionById(n_buckets, "bucket")


def _count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        lists = pa.Table.from_batches(batches)
        papers = lists["papers"].combine_chunks()
        paper_keys = papers.flatten().to_numpy()
        in_bucket = (
            paper_keys % lists["n_buckets"][0].as_py() == lists["bucket"][0].as_py()
        )
        for columns in count_cooccurrences(
            paper_keys, papers.value_lengths().to_numpy(), in_bucket
        ):
            yield pa.record_batch(columns, names=["paper", "other", "n_shared"])


def _meetings(lists: DataFrame) -> DataFrame:
    """Return each related ``(paper, other)`` pair once with its ``n_shared``. Expects one bucket per partition."""
    return lists.mapInArrow(
        _count_bucket, "paper bigint, other bigint, n_shared bigint"
    )


def most_co_cited(links: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` related papers per ``paper_id`` by ``similarity``, breaking ties by lowest ``related_id``.

    The similarity is the Jaccard index: ``n_shared``, the number of papers citing both, divided by
    the number citing either. Duplicate links and self-citations are ignored.
    """
    spark = links.sparkSession
    with workspace(spark) as materialize:
        citations = materialize(
            links.where("citing_id <> cited_id")
            .select("citing_id", "cited_id")
            .distinct()
        )
        papers = _encode_cited_papers(citations, k, materialize)
        n_buckets = max(
            spark.sparkContext.defaultParallelism,
            papers.measured["n_cites"] // HOT_KEY_ROWS.of(spark),
        )
        pairs = _meetings(
            _bucket_reference_lists(
                papers.join_to(citations, ["cited_id"], key_counts=papers.rows),
                n_buckets,
            )
        )

        n_papers = max(papers.n_rows, 1)
        similarity = f"n_shared / (abs(paper) DIV {n_papers} + other DIV {n_papers} - n_shared) AS similarity"
        related = pairs.selectExpr(
            "stack(2, paper, other, other, paper) AS (paper, other)", "n_shared"
        )
        related = related.where("other > 0").selectExpr("*", similarity)
        top_k = materialize(
            top_k_per_group(
                related, [F.desc("similarity"), F.col("other") % n_papers], k, ["paper"]
            )
        )
        decoded = top_k
        for join_key, id_col in (("other", "related_id"), ("paper", "paper_id")):
            id_lookup = papers.bounding(
                papers.rows.selectExpr(f"paper AS {join_key}", f"cited_id AS {id_col}")
            )
            decoded = id_lookup.join_to(
                decoded, [join_key], key_counts=top_k.groupBy(join_key).count()
            )
        return write_table(
            decoded.select("paper_id", "place", "related_id", "n_shared", "similarity")
        )
