"""Hilbert curve indexing. The curve visits every cell of a grid, and consecutive indices are adjacent cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling 2004)."""
    axes = np.array(coords.T, np.int64, order="C")
    gray_code = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1
            gray_code = gray_code << 1 | in_upper_half
            # Invert or swap the low bits so the curve stays continuous between consecutive subcubes.
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - in_upper_half)
            axes[0] ^= swap_mask | low_mask * in_upper_half
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
