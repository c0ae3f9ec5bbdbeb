"""Hashed word shingles for text fingerprinting and the Jaccard similarity join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyrank.llm.arrays import (
    HASH_BASE,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_starts,
)

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 63-bit hashes in ascending order.

    A shingle is ``width`` consecutive words of the lowercased text, split on whitespace. A shorter
    or empty text produces a single shingle, so no set is empty.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    n_words = np.diff(words.offsets.to_numpy())
    n_shingles = np.maximum(n_words - width + 1, 1)
    bounds = sizes_to_bounds(n_shingles + width - 1)
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1], n_words)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes = hashes * HASH_BASE + padded[position : position + len(hashes)]
    hashes = (mix64(hashes) >> 1).view(np.int64)

    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(bounds.tolist(), n_shingles.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]
