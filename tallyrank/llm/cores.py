"""Link near-duplicate texts without pairwise comparison when both are close to the same *core* shingle set.

Suppose two texts together miss ``m`` shingles from a core of size ``c`` and have ``e`` extra shingles.
Their intersection is at least ``c - m`` and their union at most ``c + e``, so they meet the Jaccard threshold
``t`` if ``(m + t * e) / c <= 1 - t``. The left side is the sum of one *deviation* per text, so a single pass
over a cluster of near-duplicates establishes a quadratic number of links.

The bound holds for any core. A poor core just resolves fewer texts, leaving the rest for pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.joins import Lookup

# Given materialised `compute_core_deviations` output and a threshold, selects texts that skip within-core comparison.
Resolver = Callable[[DataFrame, float], DataFrame]

# Floating-point tolerance: pairs within rounding error of the threshold fall back to exact comparison.
_MARGIN = 1e-9


def compute_majority_cores(sample_df: DataFrame) -> DataFrame:
    """Compute the ``core`` of each sampled ``home``: the ``shingles`` found in over half of its ``n_texts`` texts.

    A core has at most twice the mean shingle count per text. Identical cores share a negative ``core_id``.
    """
    # Use explode_outer because explode adds a filter that would compute the shingles twice.
    shingles_df = sample_df.selectExpr(
        "home", "n_texts", "explode_outer(shingles) AS shingle"
    )
    majority_df = (
        shingles_df.groupBy("home", "n_texts", "shingle")
        .count()
        .where("2 * count > n_texts")
    )
    cores_df = majority_df.groupBy("home").agg(
        F.expr("sort_array(collect_list(shingle)) AS core")
    )
    return cores_df.withColumn(
        "core_id", -1 - F.min("home").over(Window.partitionBy("core"))
    )


def compute_core_deviations(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Compute the ``deviation`` of each row's ``shingles`` from its ``core``, and drop both input columns."""
    overlap_df = texts_df.withColumn(
        "n_shared", F.size(F.array_intersect("shingles", "core"))
    )
    n_missing, n_extra = (
        F.size(col_name) - F.col("n_shared") for col_name in ("core", "shingles")
    )
    measured = overlap_df.withColumn(
        "deviation", (n_missing + threshold * n_extra) / F.size("core")
    )
    return measured.drop("shingles", "core", "n_shared")


def all_linked(measured: DataFrame, threshold: float) -> DataFrame:
    """Return texts close enough to their core that every pair with the same ``core_id`` is linked."""
    return measured.where(2 * F.col("deviation") <= 1 - threshold - _MARGIN)


def all_connected(measured: DataFrame, threshold: float) -> DataFrame:
    """Return texts linked to their core's lowest-deviation text, and therefore in its connected component."""
    min_deviations = Lookup.of(
        measured.groupBy("core_id").agg(F.expr("min(deviation) AS least"))
    )
    joined_df = min_deviations.join_to_stored(measured, ["core_id"])
    return joined_df.where(
        F.col("deviation") + F.col("least") <= 1 - threshold - _MARGIN
    ).drop("least")
