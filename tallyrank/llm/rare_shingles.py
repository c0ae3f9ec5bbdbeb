"""Prefix filtering to prune oversized LSH buckets caused by shared boilerplate.

Order all shingles by ascending document frequency. Two matching texts share at least the threshold fraction
of each one's shingles, so their first common shingle is in the *prefix* of both: the positions
from which at least that fraction of the shingles remains (Bayardo, Ma and Srikant 2007).

If a text's prefix contains only rare shingles, their small buckets cover all of its matches, so it can be
removed from the oversized buckets. No match is lost, however many texts contain the boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.joins import salted_join
from tallyrank.scratch import Materializer

# Sentinel band for buckets derived from prefix shingles rather than MinHash signatures.
NO_BAND = -1


def build_prefix_buckets(
    texts: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return the buckets of each ``node``'s prefix ``shingles``, with their frequency in ``texts`` as ``count``.

    Shingles found in the same set of texts share a ``bucket``. Those unique to one text sort first and get no bucket.
    """
    shingles = materialize(texts.select("node", "n_shingles", "shingles"))
    shingles = shingles.selectExpr("node", "n_shingles", "explode(shingles) AS shingle")
    counts = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS count"), F.expr("bit_xor(xxhash64(node)) AS bucket")
    )
    shared = materialize(counts.where("count > 1"))
    buckets = salted_join(shingles, shared, ["shingle"], shared).groupBy(
        "node", "n_shingles", "count", "bucket"
    )
    buckets = buckets.agg(F.expr("count(*) AS n_held"))
    n_remaining = F.sum("n_held").over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("bucket"))
    )
    prefix_buckets = buckets.withColumn(
        "share", n_remaining / F.col("n_shingles")
    ).where(F.col("share") >= threshold)
    return materialize(prefix_buckets.select("node", "bucket", "count"))


def prune_large_buckets(
    entries: DataFrame, prefix_buckets: DataFrame, max_texts: int
) -> DataFrame:
    """Move texts with only rare prefix shingles out of oversized buckets, returning ``node``, ``band`` and ``bucket``.

    A bucket is oversized if its ``count`` exceeds ``max_texts``. ``prefix_buckets`` is the `build_prefix_buckets`
    output for all texts in such buckets. Each moved text's prefix buckets are added with all of their members.
    """
    common_prefix_nodes = (
        prefix_buckets.where(f"count > {max_texts}")
        .select("node")
        .distinct()
        .hint("merge")
    )
    unprunable = entries.where(f"count > {max_texts}").join(
        common_prefix_nodes, "node", "left_semi"
    )
    band_entries = entries.where(f"count <= {max_texts}").unionByName(unprunable)
    required_buckets = (
        prefix_buckets.join(common_prefix_nodes, "node", "left_anti")
        .select("bucket")
        .hint("merge")
    )
    prefix_entries = prefix_buckets.where(f"count <= {max_texts}").join(
        required_buckets, "bucket", "left_semi"
    )
    return band_entries.select("node", "band", "bucket").union(
        prefix_entries.select("node", F.lit(NO_BAND), "bucket")
    )
