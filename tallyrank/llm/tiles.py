"""Candidate generation and verification within tiles, the bounded work units of a similarity join.

A tile pairs the texts in its ``low`` part with those in its ``high`` part, or self-joins a single
part. A batch contains multiple complete tiles, each sorted by ``part``. Pairs are materialized only
within a task, as row indices into the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyrank.llm.arrays import (
    from_bytes,
    from_lists,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_starts,
)
from tallyrank.llm.minhash import SIGNATURE_TYPE, Similarity, prune_candidates
from tallyrank.llm.rare_shingles import NO_BAND

_PAIRS_PER_BATCH = 1 << 15
_CELLS_PER_BATCH = 1 << 21

Pairs = tuple[np.ndarray, np.ndarray]


def find_candidate_pairs(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    similarity: Similarity,
    band: np.ndarray | None = None,
) -> Iterator[Pairs]:
    """Yield the pairs that pass the size filter and signature pruning, in chunks of complete tiles.

    Texts with the same ``core_id`` are already resolved and are not paired.
    If each row's ``band`` is given, pairs that collide in an earlier band are left to that band's tile.
    """
    signatures = (
        from_bytes(batch["signature"])[0].view(SIGNATURE_TYPE).reshape(len(batch), -1)
    )
    part, low, high, size, core = (
        batch[name].to_numpy()
        for name in ("part", "low", "high", "n_shingles", "core_id")
    )
    tile = parent_indices(np.diff(bounds))
    high_start = bounds[:-1] + np.add.reduceat(part == low, bounds[:-1], dtype=np.int64)
    right_start = np.where(low == high, np.arange(len(batch)) + 1, high_start[tile])
    n_pairs = (bounds[tile + 1] - right_start) * (part == low)

    rounds = similarity.looks()
    band_keys = similarity.band_keys(signatures)
    for tiles in chunk_slices(np.add.reduceat(n_pairs, bounds[:-1]), _PAIRS_PER_BATCH):
        rows = slice(bounds[tiles.start], bounds[tiles.stop])
        left = rows.start + parent_indices(n_pairs[rows])
        right = concat_ranges(right_start[rows], n_pairs[rows])
        is_candidate = (
            np.minimum(size[left], size[right]) / np.maximum(size[left], size[right])
            >= similarity.threshold
        )
        is_candidate &= core[left] != core[right]
        if band is not None:
            first_shared_band = (band_keys[left] == band_keys[right]).argmax(axis=1)
            is_candidate &= (band[left] == first_shared_band) | (band[left] == NO_BAND)
        yield prune_candidates(
            signatures, left[is_candidate], right[is_candidate], rounds
        )


def _intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Compute off-diagonal pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    shingles, bounds = from_lists(sets)
    order = np.argsort(shingles)
    is_first = run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row = parent_indices(np.diff(bounds))[order[is_shared]]
    column = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = column.max(initial=-1) + 1
    width = _CELLS_PER_BATCH // len(sets)
    for start in range(0, n_columns, width):
        cells = slice(*np.searchsorted(column, [start, start + width]))
        incidence = np.zeros((len(sets), min(width, n_columns - start)), np.float32)
        incidence[row[cells], column[cells] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def find_verified_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs from `find_candidate_pairs` whose exact Jaccard similarity meets the threshold, with that score."""
    size = batch["n_shingles"].to_numpy()
    sets = batch["shingles"]
    for left, right in find_candidate_pairs(batch, bounds, similarity):
        tile = np.searchsorted(bounds, left, "right") - 1
        overlap = np.zeros(len(left))
        for first, last in pairwise([*np.flatnonzero(run_starts(tile)), len(tile)]):
            start = bounds[tile[first]]
            stop = bounds[tile[first] + 1]
            overlap[first:last] = _intersection_sizes(sets[start:stop])[
                left[first:last] - start, right[first:last] - start
            ]
        jaccard = overlap / (size[left] + size[right] - overlap)
        is_match = jaccard >= similarity.threshold
        yield left[is_match], right[is_match], jaccard[is_match]


def label_components(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex id in its connected component."""
    roots = np.arange(n_vertices)
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
