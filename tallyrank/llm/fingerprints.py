"""Threshold-scaled sketches (FracMinHash; Irber et al. 2022).

A fingerprint keeps every shingle hash in the lowest ``1 / scale`` of the hash range. All texts use the
same cutoff, so fingerprints merge by union, and a paragraph can be compared with a book or a whole
corpus. A fixed-size sketch would retain almost no hashes from the smaller text.

A short text may have no hash below the cutoff. It falls back to its minimum hash, which distinguishes
it from other short texts but does not count as a sampled hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.arrays import sizes_to_bounds, to_lists
from tallyrank.llm.batches import make_text_udf
from tallyrank.llm.shingles import SHINGLE_WORDS, shingle_sets
from tallyrank.operators.joins import salted_join
from tallyrank.scratch import write_table

SCALE = 8


def _max_sampled_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return 2**63 // scale - 1


def fingerprint(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Sketch a full text as ascending hashes: about one per ``scale`` distinct shingles, and at least one.

    Texts with the same words have the same fingerprint. Null is treated as an empty string.
    """
    max_hash = _max_sampled_hash(scale)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, shingle_words)
        sketches = [
            hashes[: max(hashes.searchsorted(max_hash, "right"), 1)]
            for hashes in hash_sets
        ]
        return to_lists(
            np.concatenate(sketches),
            sizes_to_bounds([len(hashes) for hashes in sketches]),
        )

    return make_text_udf(compute_sketches, "array<bigint>")(text)


def fingerprint_documents(
    docs_df: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and `fingerprint` of every row, including duplicates and rows with a null id."""
    return docs_df.select(
        "doc_id", fingerprint("text", scale, shingle_words).alias("fingerprint")
    )


def sampled_hashes(sketch: Column, scale: int = SCALE) -> Column:
    """Return the hashes within the sampling cutoff. Their count times ``scale`` estimates the distinct shingles."""
    return F.filter(sketch, lambda value: value <= _max_sampled_hash(scale))


def merge(*sketches: Column, scale: int = SCALE) -> Column:
    """Merge fingerprints into one for the union of their shingles. The inputs may use a smaller ``scale``."""
    hashes = F.sort_array(F.array_distinct(F.concat(*sketches)))
    return F.filter(
        hashes, lambda value, index: (value <= _max_sampled_hash(scale)) | (index == 0)
    )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from fingerprints of the same scale."""
    n_shared = F.size(F.array_intersect(left, right))
    return n_shared / (F.size(left) + F.size(right) - n_shared)


def containment(query: Column, reference: Column, scale: int = SCALE) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if ``query`` has no sampled hashes."""
    return F.when(
        query[0] <= _max_sampled_hash(scale),
        F.size(F.array_intersect(query, reference)) / F.size(query),
    )


def corpus_fingerprint(fingerprints_df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Merge all fingerprints, returning one row per ``hash`` so the result can scale to any size."""
    return fingerprints_df.select(
        F.explode(sampled_hashes(F.col("fingerprint"), scale)).alias("hash")
    ).distinct()


def containment_in_corpus(
    fingerprints_df: DataFrame, corpus_df: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``containment`` in a `corpus_fingerprint`; null if it has no sampled hashes."""
    numbered_df = fingerprints_df.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "fingerprint"
    )
    hash_col = F.explode_outer(sampled_hashes(F.col("fingerprint"), scale)).alias(
        "hash"
    )
    hashes_df = write_table(numbered_df.select("row_no", "doc_id", hash_col))
    corpus_hashes_df = corpus_df.selectExpr("hash", "true AS known")
    joined_df = salted_join(
        hashes_df, corpus_hashes_df, ["hash"], hashes_df.groupBy("hash").count(), "left"
    )
    containment_col = F.expr("try_divide(count(known), count(hash)) AS containment")
    return joined_df.groupBy("row_no", "doc_id").agg(containment_col).drop("row_no")
