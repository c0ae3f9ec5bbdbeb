"""Exact and approximate matching of bit patterns against conditions within a single task.

Patterns are recursively split on a frequently tested feature, first into regions and then into
sections. The bits shared by all patterns in a partition let most conditions skip it. The
remaining sections are evaluated with bitsets, 64 patterns at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from tallyrank.functions.subtrees import feature_count, feature_rows

# Evaluate conditions in batches whose bitsets fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 15
_REGION_PATTERNS = 16_384
_SECTION_PATTERNS = 512
_BASE_THREE = np.array([int(f"{nibble:b}", 3) for nibble in range(16)])


def _estimate_bit_frequencies(values: np.ndarray) -> np.ndarray:
    """Estimate how often each bit is set from a sample of the values."""
    sample = values[:: len(values) // 64 + 1].astype("<i8")
    bits = np.unpackbits(sample.view(np.uint8), bitorder="little").reshape(-1, 64)
    return bits.sum(axis=0)[:63] / max(len(sample), 1)


def _partition_patterns(
    patterns: np.ndarray, masks: np.ndarray, values: np.ndarray, max_size: int
) -> Iterator[tuple]:
    """Yield the indices of up to ``max_size`` similar patterns at a time, with the conditions routed to them."""
    stack = [(np.arange(len(patterns)), masks, values)] if len(patterns) else []
    while stack:
        members, masks, values = partition = stack.pop()
        if len(members) <= max_size:
            yield partition
            continue
        member_patterns = patterns[members]
        bit_freqs = _estimate_bit_frequencies(member_patterns)
        split_scores = (
            bit_freqs * (1 - bit_freqs) * (_estimate_bit_frequencies(masks) + 0.05) ** 3
        )
        if not split_scores.any():
            stack += [(half, masks, values) for half in np.array_split(members, 2)]
            continue
        split_bit = 1 << int(split_scores.argmax())
        for side in (0, split_bit):
            compatible = np.flatnonzero((values ^ side) & masks & split_bit == 0)
            stack.append(
                (
                    members.compress(member_patterns & split_bit == side),
                    masks[compatible],
                    values[compatible],
                )
            )


def _merge_mismatches(
    one: list[np.ndarray], other: list[np.ndarray]
) -> list[np.ndarray]:
    """Merge the mismatch bitsets of two sets of tests. Entry ``n`` marks patterns that fail more than ``n`` tests."""
    merged = [a | b for a, b in zip(one, other, strict=True)]
    for n, bitset in enumerate(merged):
        for i in range(n):
            bitset |= one[i] & other[n - 1 - i]
    return merged


def _build_mismatch_table(
    on: np.ndarray, off: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Precompute mismatches for every condition on four features. Base-3 digits encode untested, is 0, or is 1."""
    per_feature = np.stack([np.zeros_like(on), on, off], axis=1)
    tables = [per_feature, *[np.zeros_like(per_feature)] * radius]
    for _ in range(2):
        tables = _merge_mismatches(
            [table[1::2, :, None] for table in tables],
            [table[0::2, None] for table in tables],
        )
        tables = [table.reshape(len(table), -1, on.shape[1]) for table in tables]
    return tables


def _batches(indices: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and offset of every set bit. The input is sparse, so only nonzero words and bytes are unpacked."""
    word_idx = np.flatnonzero(bitsets != 0)
    word_bytes = bitsets.ravel().take(word_idx).view(np.uint8)
    byte_idx = np.flatnonzero(word_bytes != 0)
    bit_idx = np.flatnonzero(np.unpackbits(word_bytes.take(byte_idx)).view(bool))
    flat_idx = (word_idx.take(byte_idx >> 3) << 6 | (byte_idx & 7) << 3).take(
        bit_idx >> 3
    ) | bit_idx & 7
    row = flat_idx // (64 * bitsets.shape[1])
    return row, flat_idx - row * (64 * bitsets.shape[1])


@dataclass(frozen=True)
class Region:
    """A bitset index of similar patterns, in sections of `_SECTION_PATTERNS` slots, usable with any conditions.

    ``members`` maps each slot to a pattern index. All patterns in a section agree with its ``first``
    pattern on the ``shared`` bits. The bitsets have one row per test combination and section: ``failures``
    excludes the shared bits, and ``passing`` marks the occupied slots that pass a single test (all, for no test).
    """

    members: np.ndarray
    shared: np.ndarray
    first: np.ndarray
    failures: list[np.ndarray]
    passing: np.ndarray

    @classmethod
    def of(
        cls, patterns: np.ndarray, sections: list[np.ndarray], radius: int
    ) -> Region:
        """Build a region from the pattern indices in ``sections``, supporting up to ``radius`` mismatches."""
        is_occupied = np.arange(_SECTION_PATTERNS) < np.array(
            [[len(section)] for section in sections]
        )
        members = np.repeat(
            [section[:1] for section in sections], _SECTION_PATTERNS, axis=1
        )
        members[is_occupied] = np.concatenate(sections)
        padded = patterns[members]
        n_words = _SECTION_PATTERNS // 64
        n_features = feature_count(padded)
        shared = ~np.bitwise_or.reduce(padded ^ padded[:, :1], axis=1)
        on = np.packbits(feature_rows(padded.ravel(), n_features), axis=1).view(
            np.uint64
        )
        varying_mask = np.repeat(
            feature_rows(shared, n_features).astype(np.uint64) - 1, n_words, axis=1
        )
        tables = _build_mismatch_table(
            on & varying_mask, ~on & varying_mask, min(radius, n_features)
        )
        passing = np.concatenate([~on, on, ~np.zeros_like(on[:1])]) & np.packbits(
            is_occupied
        ).view(np.uint64)
        failures = [table.reshape(len(table), -1, n_words) for table in tables]
        return cls(
            members.ravel(),
            shared,
            padded[:, 0].copy(),
            failures,
            passing.reshape(-1, n_words),
        )

    def near_places(
        self,
        masks: np.ndarray,
        values: np.ndarray,
        radius: int,
        required: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield this region's matches as in `find_near_matches`, but with slots instead of pattern indices."""
        required = np.zeros_like(masks) if required is None else required
        n_features = 4 * len(self.failures[0])
        common_mask = np.bitwise_and.reduce(self.shared & ~(self.first ^ self.first[0]))
        diff_bits = (values ^ self.first[0]) & common_mask
        candidates = np.flatnonzero(
            (np.bitwise_count(diff_bits & masks) <= radius)
            & (diff_bits & required == 0)
        )
        n_sections = len(self.shared)
        shifts = np.arange(0, n_features, 4)[:, None]
        for condition_batch in _batches(candidates, 4 * _WORDS_PER_BATCH // n_sections):
            mask = masks[condition_batch]
            expected = values[condition_batch]
            req_bit = required[condition_batch]
            diff_bits = expected ^ self.first[:, None]
            diff_bits &= self.shared[:, None]
            diff_bits &= mask | req_bit
            mismatch_counts = np.bitwise_count(diff_bits).ravel()
            offsets = n_sections * (
                _BASE_THREE[mask >> shifts & 15]
                + _BASE_THREE[(expected & mask) >> shifts & 15]
            )
            req_test = np.bitwise_count(req_bit - 1) + n_features * (
                expected & req_bit != 0
            )
            req_offsets = n_sections * np.where(
                (req_bit > 0) & (req_bit >> n_features == 0), req_test, 2 * n_features
            )
            for n_mismatches in range(min(radius, mismatch_counts.max()) + 1):
                pair_idx = np.flatnonzero(mismatch_counts == n_mismatches)
                for pair_batch in _batches(
                    pair_idx, 64 * _WORDS_PER_BATCH // _SECTION_PATTERNS
                ):
                    section = pair_batch // len(condition_batch)
                    condition = pair_batch - section * len(condition_batch)
                    matches = self.passing.take(
                        req_offsets.take(condition) + section, axis=0
                    )
                    matches &= ~self._failing(
                        offsets.take(condition, axis=1) + section, radius - n_mismatches
                    )
                    row, slot = _find_set_bits(matches)
                    yield condition_batch.take(condition).take(row), (
                        _SECTION_PATTERNS * section
                    ).take(row) + slot

    def _failing(self, rows: np.ndarray, max_mismatches: int) -> np.ndarray:
        """Return bitsets of the slots that exceed ``max_mismatches``, given one table row per four features."""
        tables = self.failures[: max_mismatches + 1]
        return reduce(
            _merge_mismatches,
            (
                [table[i].take(row, axis=0) for table in tables]
                for i, row in enumerate(rows)
            ),
        )[-1]


def build_regions(
    patterns: np.ndarray, masks: np.ndarray, values: np.ndarray, radius: int
) -> Iterator[Region]:
    """Partition patterns into regions optimized for these conditions but valid for any others within ``radius``."""
    for members, *conditions in _partition_patterns(
        patterns, masks, values, _REGION_PATTERNS
    ):
        sections = [members[:0]]
        for partition, *_ in _partition_patterns(
            patterns[members], *conditions, _SECTION_PATTERNS
        ):
            # Coalesce small adjacent partitions into one section to keep at least half of all slots occupied.
            if len(sections[-1]) + len(partition) > _SECTION_PATTERNS:
                sections.append(members[:0])
            sections[-1] = np.concatenate([sections[-1], members[partition]])
        yield Region.of(patterns, sections, radius)


def find_near_matches(
    masks: np.ndarray,
    values: np.ndarray,
    patterns: np.ndarray,
    radius: int,
    required: np.ndarray | None = None,
    regions: Iterable[Region] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of condition and pattern indices for pairs with at most ``radius`` mismatches.

    ``required`` gives each condition one extra bit that must match exactly, or 0 for none. To match the
    same patterns repeatedly, precompute ``regions`` once with `build_regions`.
    """
    for region in regions or build_regions(patterns, masks, values, radius):
        for condition, slot in region.near_places(masks, values, radius, required):
            yield condition, region.members.take(slot)
