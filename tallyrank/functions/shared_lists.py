"""Count pairwise co-occurrences in reference lists for the papers assigned to one Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_PAIRS_PER_BATCH = 1 << 18


def count_cooccurrences(
    members: np.ndarray, sizes: np.ndarray, is_local: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield batches of (local paper id, greater positive paper id, count) for pairs that share at least two lists.

    ``members`` concatenates ascending lists of the given ``sizes``. A pair that shares two lists is still
    found if one is skipped, so each paper's longest list is probed by binary search instead of scanned.
    """
    paper_ids, codes = np.unique(members, return_inverse=True)
    list_idx = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    local_idx = np.flatnonzero(is_local)
    member_keys = list_idx * len(paper_ids) + codes
    n_positive = np.bincount(list_idx[members > 0], minlength=len(sizes))
    n_candidates = np.minimum(
        ends[list_idx[local_idx]] - local_idx - 1, n_positive[list_idx[local_idx]]
    )
    order = np.lexsort([n_candidates, codes[local_idx]])
    local_codes = codes[local_idx[order]]
    local_lists = list_idx[local_idx[order]]
    n_candidates = n_candidates[order]

    first_idx = np.flatnonzero(np.diff(local_codes, prepend=-1))
    last_idx = np.flatnonzero(np.diff(local_codes, append=-1))
    longest_list = np.zeros(len(paper_ids), np.int64)
    longest_list[local_codes[last_idx]], n_candidates[last_idx] = (
        local_lists[last_idx],
        0,
    )
    batch_starts = first_idx[
        np.diff(np.cumsum(n_candidates)[last_idx] // _PAIRS_PER_BATCH, prepend=-1) > 0
    ]
    for start, end in pairwise([*batch_starts, len(local_codes)]):
        n = n_candidates[start:end]
        candidates = codes[
            np.repeat(ends[local_lists[start:end]] - np.cumsum(n), n)
            + np.arange(n.sum())
        ]
        pairs, counts = np.unique(
            np.repeat(local_codes[start:end] * len(paper_ids), n) + candidates,
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(paper_ids))
        lookup_keys = longest_list[left] * len(paper_ids) + right
        n_shared = counts + (
            member_keys.take(np.searchsorted(member_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        frequent_idx = np.flatnonzero(n_shared >= 2)
        yield [
            paper_ids[left[frequent_idx]],
            paper_ids[right[frequent_idx]],
            n_shared[frequent_idx],
        ]
