"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword of +1 and -1 bits. One linear classifier per bit scores the hashed n-grams of
a text, and decoding selects the nearest codeword, which tolerates some bit errors. The distance is a loss
that weights each bit by how reliably it is predicted for that language (Escalera, Pujol and Radeva 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.arrays import from_bytes, to_lists
from tallyrank.llm.batches import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    struct_column,
    make_text_udf,
    text_chunk_slices,
)
from tallyrank.llm.documents import balanced_sample
from tallyrank.scratch import materialize_with_metrics, workspace

UNDETERMINED = "und"
SAMPLE_SIZE = 8192
MIN_SCORE = 0.05

_BUCKET_BITS = 13
_BUCKETS = 1 << _BUCKET_BITS
_LONGEST_NGRAM = 4
_SHARD_ROWS = 512
_COLUMNS_PER_BLOCK = 512
_RIDGE = 0.1
_LOSS_STEEPNESS = 2.0
_MODEL_SCHEMA = (
    "languages array<string>, codewords array<array<double>>, reliability array<array<double>>, "
    "weights array<array<double>>"
)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one codeword per language. Up to seven languages use an exhaustive code, with one bit per binary split.

    For more languages, select the best separated of 100 random codes of length logarithmic in ``n_languages``.
    """
    if n_languages <= 7:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1.0 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    balanced_code = np.tile(
        1.0 - 2 * (np.arange(n_languages)[:, None] % 2),
        math.ceil(10 * math.log2(n_languages)),
    )
    rng = np.random.default_rng(n_languages)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _ngram_cells(
    letters: np.ndarray, row_offsets: np.ndarray, n_starts: int
) -> Iterator[np.ndarray]:
    """Yield, per n-gram length, the flat (row, bucket) indices of n-grams starting in the first ``n_starts`` bytes."""
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for last in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + letters[last:] + 1) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        within_text = (row_offsets[: len(hashes)] == row_offsets[last:])[:n_starts]
        yield (row_offsets[last:] | hashes >> (32 - _BUCKET_BITS))[:n_starts][
            within_text
        ]


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed byte n-gram counts.

    Letters are lowercased, and each run of other ASCII characters is collapsed into one word boundary.
    """
    data, bounds = from_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    letters = data * ((data >= 0x80) | (data >= ord("a")) & (data <= ord("z")))
    keep_mask = (letters | np.roll(letters, 1)) > 0
    keep_mask[bounds[:-1]] = True
    sizes = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
    letters = letters[keep_mask]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, sizes
    )

    counts = np.zeros(len(texts) * _BUCKETS, np.float32)
    for start in range(0, len(letters), 2 * CHUNK_BYTES):
        chunk = slice(start, start + 2 * CHUNK_BYTES + _LONGEST_NGRAM - 1)
        indices = np.concatenate(
            list(_ngram_cells(letters[chunk], row_offsets[chunk], 2 * CHUNK_BYTES))
        )
        counts += np.bincount(indices, minlength=len(counts))
    counts = counts.reshape(len(texts), _BUCKETS)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a codeword and bit reliabilities per language, and n-gram weights per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each output row's nearest codeword index and its relative loss margin over the runner-up."""
        if len(self.languages) < 2:
            return np.zeros(len(outputs), int), np.full(
                len(outputs), float(len(self.languages))
            )
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.exp(-_LOSS_STEEPNESS * bit * outputs)
            @ (bit_weights * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        best_loss, second_loss = np.sort(losses, axis=1)[:, :2].T
        return losses.argmin(axis=1), 1 - best_loss / second_loss

    def identify(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Classify the full text into a struct of ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``.

        A text is ambiguous if it scores below ``min_score``; ties score 0 and resolve to the first language
        by name. A text that is null or has no letters is `UNDETERMINED` with score 0. Both cases are rejected.
        A model with no languages labels every text undetermined, but rejects only those without letters.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            nearest, score = self.decode(_ngram_profiles(texts) @ self.weights)
            ambiguous = has_letter & (score < min_score) & (len(self.languages) > 1)
            return struct_column(
                lang_pred=labels.take(
                    np.where(has_letter, nearest, len(self.languages))
                ),
                score=np.round(score * has_letter, 6),
                ambiguous=ambiguous,
                rejected=ambiguous | ~has_letter,
            )

        return make_text_udf(
            predict,
            "lang_pred string, score double, ambiguous boolean, rejected boolean",
        )(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        row = (
            self.languages,
            self.codewords.tolist(),
            self.reliability.tolist(),
            self.weights.tolist(),
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        languages, *matrices = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(tuple(languages), *map(np.array, matrices))


def _iter_column_blocks(profiles: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the stacked n-gram profiles as float64, one block of columns at a time."""
    for start in range(0, _BUCKETS, _COLUMNS_PER_BLOCK):
        yield np.concatenate(
            [rows[:, start : start + _COLUMNS_PER_BLOCK] for rows in profiles],
            dtype=np.float64,
        )


def _fit_bits(sample: DataFrame, n_rows: int, codewords: np.ndarray) -> np.ndarray:
    """Fit a ridge classifier per bit on each shard of the sample and average the weights (Zhang et al. 2015)."""

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, targets = [], []
        for batch in batches:
            profiles += [
                _ngram_profiles(batch["text"][chunk])
                for chunk in text_chunk_slices(batch["text"])
            ]
            targets.append(codewords[batch["language_no"].to_numpy()])
        kernel = sum(
            features @ features.T for features in _iter_column_blocks(profiles)
        )
        dual_coefs = np.linalg.solve(
            kernel + _RIDGE * np.eye(len(kernel)), np.concatenate(targets)
        )
        weights = np.concatenate(
            [features.T @ dual_coefs for features in _iter_column_blocks(profiles)]
        )
        yield pa.record_batch({"weights": [weights.tobytes()]})

    limit_arrow_batch_size(sample.sparkSession)
    shards = sample.withColumn(
        "shard", F.col("place") % math.ceil(n_rows / _SHARD_ROWS)
    ).groupBy("shard")
    shard_models = shards.applyInArrow(fit_shard, "weights binary").collect()
    return np.mean(
        [np.frombuffer(row.weights).reshape(_BUCKETS, -1) for row in shard_models],
        axis=0,
    )


def _bit_reliability(
    sample: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit classifier for each language."""

    def predict_bits(texts: pa.Array) -> pa.Array:
        is_set = _ngram_profiles(texts) @ weights > 0
        return to_lists(is_set.ravel(), np.arange(len(texts) + 1) * weights.shape[1])

    predictions = sample.select(
        "language_no",
        make_text_udf(predict_bits, "array<boolean>")("text").alias("bits"),
    )
    # A non-outer explode would add a filter on the bits, evaluating the UDF again in a second worker.
    bit_predictions = predictions.selectExpr(
        "language_no", "posexplode_outer(bits) AS (bit, is_set)"
    )
    smoothed_rate = F.expr("(count_if(is_set) + 1) / (count(*) + 2) AS share")
    rate_rows = sorted(
        bit_predictions.groupBy("language_no", "bit").agg(smoothed_rate).collect()
    )
    positive_rates = np.reshape([row.share for row in rate_rows], codewords.shape)
    return np.where(codewords > 0, positive_rates, 1 - positive_rates)


def fit_language_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> LanguageModel:
    """Train a classifier for ``lang`` on a class-balanced sample of at most ``sample_size`` full texts.

    Rows with no language label or no letters are ignored. If no usable rows remain, the
    model has no languages.
    """
    with workspace(docs.sparkSession) as store:
        sampled_docs = balanced_sample(
            docs.selectExpr("doc_id", "text", "lang AS label"), sample_size
        )
        valid_docs = sampled_docs.where(F.col("text").rlike(r"\p{L}"))
        sample, metrics = materialize_with_metrics(
            valid_docs, store, n_rows="count(*)", languages="collect_set(label)"
        )
        languages = tuple(sorted(metrics["languages"]))
        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            return LanguageModel(
                languages, codewords, np.ones_like(codewords), np.zeros((_BUCKETS, 0))
            )
        sample = sample.withColumn(
            "language_no", F.array_position(F.lit(list(languages)), F.col("label")) - 1
        )
        weights = _fit_bits(sample, metrics["n_rows"], codewords)
        return LanguageModel(
            languages, codewords, _bit_reliability(sample, codewords, weights), weights
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and the `LanguageModel.identify` fields for every row, including duplicates and null ids."""
    return docs.select(
        "doc_id", model.identify("text", min_score).alias("found")
    ).select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out the rows that `LanguageModel.identify` rejects, leaving the rest unchanged."""
    return docs.where(~model.identify("text", min_score)["rejected"])
