"""Find pairs of bit patterns within a small Hamming distance, for one tile of a neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd

_CANDIDATES_PER_BATCH = 1 << 16
# Approximate cost of one pattern lookup, relative to one distance computation.
_LOOKUP_COST = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _batches(probe_indices: np.ndarray, n_candidates: int) -> Iterator[np.ndarray]:
    batch_size = max(_CANDIDATES_PER_BATCH // n_candidates, 1)
    return (
        probe_indices[start : start + batch_size]
        for start in range(0, len(probe_indices), batch_size)
    )


def _hash_slots(patterns: np.ndarray, n_bits: int) -> np.ndarray:
    return (
        patterns.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> np.uint64(64 - n_bits)
    ).view(np.int64)


def find_close_pairs(
    probes: np.ndarray,
    patterns: np.ndarray,
    radius: int,
    weights: np.ndarray,
    target_weight: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices of probes and distinct patterns within Hamming distance ``radius`` of each other.

    A probe's search stops after the distance at which the ``weights`` of its matches reach ``target_weight``.
    Candidates at short distances are enumerated and looked up until a brute-force scan becomes cheaper.
    """
    probes = probes.astype(np.int64, copy=False)
    patterns = patterns.astype(np.int64, copy=False)
    used_mask = int(np.bitwise_or.reduce(probes) | np.bitwise_or.reduce(patterns))
    bits = [1 << bit for bit in range(used_mask.bit_length()) if used_mask >> bit & 1]
    radius = min(radius, len(bits))
    slot_bits = len(patterns).bit_length() + 3
    pattern_lookup = pd.Index(patterns)
    is_occupied = np.zeros(1 << slot_bits, bool)
    is_occupied[_hash_slots(patterns, slot_bits)] = True

    remaining_weight, next_distance = np.full(len(probes), float(target_weight)), 0
    while next_distance <= radius and _LOOKUP_COST * math.comb(
        len(bits), next_distance
    ) < len(patterns):
        flip_masks = np.array(
            [sum(flipped_bits) for flipped_bits in combinations(bits, next_distance)]
        )
        for batch in _batches(np.flatnonzero(remaining_weight > 0), len(flip_masks)):
            candidates = (probes[batch, None] ^ flip_masks).ravel()
            hash_hits = np.flatnonzero(
                is_occupied.take(_hash_slots(candidates, slot_bits))
            )
            match_idx = pattern_lookup.get_indexer(candidates[hash_hits])
            row = hash_hits[match_idx >= 0] // len(flip_masks)
            match_idx = match_idx[match_idx >= 0]
            remaining_weight[batch] -= np.bincount(row, weights[match_idx], len(batch))
            yield batch[row], match_idx
        next_distance += 1

    for batch in _batches(
        np.flatnonzero((remaining_weight > 0) & (next_distance <= radius)),
        len(patterns),
    ):
        distances = np.bitwise_count(probes[batch, None] ^ patterns)
        for distance in range(next_distance, radius + 1):
            row, match_idx = np.divmod(
                np.flatnonzero(distances == distance), len(patterns)
            )
            remaining_weight[batch] -= np.bincount(row, weights[match_idx], len(batch))
            yield batch[row], match_idx
            below_target = remaining_weight[batch] > 0
            if not below_target.any():
                break
            batch = batch[below_target]
            distances = distances[below_target]
