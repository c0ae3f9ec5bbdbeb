"""Hashed deletion neighbourhoods of lines (Bocek, Hunt and Stiller 2007).

A variant is a line with ``max_edits`` gaps. A gap either replaces a deleted character or is inserted
between two characters to match a deletion from a longer line. Gap positions are part of the hash, so
two lines share a variant if and only if they are within ``max_edits`` edits of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np

from tallyrank.llm.arrays import (
    HASH_BASE,
    sizes_to_bounds,
    mix64,
    parent_indices,
    chunk_slices,
    concat_ranges,
)

_VARIANTS_PER_BATCH = 1 << 18


def variant_hashes(
    lines: list[str], fixed_start: np.ndarray, fixed_end: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of line indices and their variant hashes. No gap is placed inside a line's fixed range.

    The polynomial hash encodes a gap as zero, so each variant is hashed in constant time.
    """
    sizes = np.array([len(line) for line in lines])
    bounds = sizes_to_bounds(sizes)
    powers = np.cumprod(np.full(sizes.max() + max_edits + 1, HASH_BASE))
    char_hashes = mix64(
        np.frombuffer("".join(lines).encode("utf-32-le"), "<u4") + np.uint64(1)
    )
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(char_hashes * powers[concat_ranges(0, sizes)]),
        ]
    )

    def extend_variants(
        line_idx: np.ndarray,
        n_consumed: np.ndarray,
        shift: np.ndarray,
        partial_hash: np.ndarray,
        gaps_left: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Complete variants whose ``partial_hash`` covers ``n_consumed`` characters and ``shift`` inserted gaps."""
        partial_hash = (
            partial_hash - prefix_sums[bounds[line_idx] + n_consumed] * powers[shift]
        )
        if not gaps_left:
            length = (sizes[line_idx] + shift).astype(np.uint64)
            yield line_idx, (
                partial_hash
                + prefix_sums[bounds[line_idx + 1]] * powers[shift]
                + mix64(~length)
            ).view(np.int64)
            return
        for n_deleted in (0, 1):
            n_positions = sizes[line_idx] - n_consumed + 1 - n_deleted
            for chunk in chunk_slices(n_positions, _VARIANTS_PER_BATCH):
                parent = chunk.start + parent_indices(n_positions[chunk])
                gap_pos = concat_ranges(n_consumed[chunk], n_positions[chunk])
                is_editable = (gap_pos + n_deleted <= fixed_start[line_idx[parent]]) | (
                    gap_pos >= fixed_end[line_idx[parent]]
                )
                parent = parent[is_editable]
                gap_pos = gap_pos[is_editable]
                next_hash = (
                    partial_hash[parent]
                    + prefix_sums[bounds[line_idx[parent]] + gap_pos]
                    * powers[shift[parent]]
                )
                yield from extend_variants(
                    line_idx[parent],
                    gap_pos + n_deleted,
                    shift[parent] + 1 - n_deleted,
                    next_hash,
                    gaps_left - 1,
                )

    zeros = np.zeros(len(lines), np.int64)
    return extend_variants(
        np.arange(len(lines)), zeros, zeros, zeros.view(np.uint64), max_edits
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two lines is at most ``max_edits``."""
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
