"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2^bits.

    Consecutive indices map to adjacent cells. The coordinates of a row must fit in 63 bits in total.
    """
    axes = coords.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("A Hilbert key holds 63 bits at most.")
    # Undo each sub-cube's reflection or axis swap, starting from the coarsest level.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask

    gray = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = (gray << 1) | ((axis >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
