"""MinHash signatures and BayesLSH early pruning of candidate pairs (Satuluri and Parthasarathy 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyrank.llm.arrays import mix64
from tallyrank.llm.shingles import SHINGLE_WORDS

SIGNATURE_TYPE = np.dtype("<u2")

_HASHES_PER_ROUND = 48
_SHINGLES_PER_BATCH = 512


def posterior_at_least(threshold: float, n_compared: int) -> np.ndarray:
    """Return P(similarity >= ``threshold``) for each count of matching MinHash values from 0 to ``n_compared``.

    A uniform prior and ``m`` matches give a Beta(m + 1, n - m + 1) posterior, whose upper tail
    equals the binomial probability of at most ``m`` successes in ``n + 1`` trials.
    """
    pmf = np.ones(1)
    for _ in range(n_compared + 1):
        pmf = np.convolve(pmf, [1 - threshold, threshold])
    return np.cumsum(pmf)[:-1]


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and false-negative tolerance for MinHash LSH.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``. Banding
    misses a pair exactly at the threshold with probability at most ``tolerance``, and each pruning round
    drops it with about the same probability. More similar pairs are far less likely to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_hashes: int = 240
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or (1 - self.threshold) ** self.n_hashes > self.tolerance
        ):
            raise ValueError(
                "threshold must lie between 0 and 1, and a low one needs more hashes"
            )

    @property
    def band_width(self) -> int:
        """The largest number of hashes per band within the tolerance, which minimizes candidate pairs."""
        widths = range(1, self.n_hashes + 1)
        return max(
            w
            for w in widths
            if (1 - self.threshold**w) ** (self.n_hashes // w) <= self.tolerance
        )

    def looks(self) -> list[tuple[slice, int]]:
        """Return each pruning round's signature slice and the minimum cumulative match count to pass it."""
        rounds = []
        for i in range(math.ceil(self.n_hashes / _HASHES_PER_ROUND)):
            hashes = slice(
                i * _HASHES_PER_ROUND, min((i + 1) * _HASHES_PER_ROUND, self.n_hashes)
            )
            rounds.append(
                (
                    hashes,
                    int(
                        posterior_at_least(self.threshold, hashes.stop).searchsorted(
                            self.tolerance
                        )
                    ),
                )
            )
        return rounds

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash for each band of each signature."""
        width = self.band_width
        bands = signatures[:, : self.n_hashes // width * width].reshape(
            len(signatures), -1, width
        )
        return bands @ mix64(np.arange(1, width + 1, dtype=np.uint64))

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per set. Values are truncated to 16 bits, which can only add matches."""
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = np.full(
            (len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    (
                        odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
                        * multipliers
                    ).min(axis=0),
                    out=row,
                )
        return (min_hashes >> 1).astype(SIGNATURE_TYPE)


def prune_candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rounds: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass every round of `Similarity.looks`. Most pruning happens in the first."""
    n_matches = np.zeros(len(left), np.int32)
    for hashes, min_matches in rounds:
        n_matches += (signatures[left, hashes] == signatures[right, hashes]).sum(
            axis=1, dtype=np.uint8
        )
        is_candidate = n_matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        n_matches = n_matches[is_candidate]
    return left, right
