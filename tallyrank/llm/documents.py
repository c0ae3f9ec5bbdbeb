"""Document keys, text lookup by key, and stratified sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import number_rows


def with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Add a ``doc`` key and nest the input columns in a ``row`` struct to avoid name collisions.

    The key is a struct of ``doc_id`` and a text hash, so it is null-safe in joins and breaks ties
    between different texts with the same id. Duplicate rows have the same key.
    """
    doc_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return docs_df.select(doc_key.alias("doc"), F.struct("*").alias("row"))


def fetch_texts(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join ``text`` from `with_doc_key` output onto ``keys_df``, which must be materialised and unique on ``doc``.

    If the key hashes are small enough to broadcast, only the requested texts are shuffled.
    """
    texts_df = docs_df.select("doc", "row.text")
    hashes = Lookup.of(keys_df.select(F.xxhash64("doc").alias("hashed")))
    if hashes.is_small:
        texts_df = texts_df.join(
            hashes.join_side, F.xxhash64("doc") == F.col("hashed"), "left_semi"
        )
    return texts_df.dropDuplicates(["doc"]).join(keys_df.hint("merge"), "doc")


def balanced_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Draw a stratified sample of at most ``sample_size`` rows, with an equal quota per non-null ``label``.

    Adds ``place``, the row's 1-based rank within its label, and ``weight``, the number of input rows it
    represents. Sampling hashes ``doc_id``, so the result is independent of partitioning. Only slightly
    more rows than the sample are shuffled.
    """
    labelled_df = df.where("label IS NOT NULL")
    counts = Lookup.of(labelled_df.groupBy("label").count())
    if counts.n_rows > sample_size:
        raise ValueError(
            f"a sample of {sample_size} rows cannot hold all {counts.n_rows} labels"
        )
    quota = sample_size // max(counts.n_rows, 1)
    hashed_df = labelled_df.withColumn(
        "draw", F.xxhash64("doc_id") / 2.0**64 + 0.5
    ).join(counts.join_side, "label")
    candidates_df = hashed_df.where(f"draw * count <= {1.1 * quota + 50}").withColumn(
        "tie", F.xxhash64(*df.columns)
    )
    sample_df = number_rows(candidates_df, ["draw", "tie"], ["label"]).where(
        f"row_no <= {quota}"
    )
    return sample_df.selectExpr(
        *df.columns, "row_no AS place", f"greatest(count / {quota}, 1D) AS weight"
    )
