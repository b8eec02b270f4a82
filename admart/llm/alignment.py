"""Bounded edit distance using banded bit-parallel alignment.

This is Myers' bit-vector algorithm in the diagonal form of Hyyrö, "A bit-vector algorithm for
computing Levenshtein and Damerau edit distances" (2003). One integer encodes a column of the band,
so each step costs a few operations on `max_distance + 1` bits, regardless of sequence length.
"""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence

STRIP_COLUMNS = 256
# Bands to try first when the maximum distance is large, as long near-duplicates rarely differ much.
NARROW_BAND_LIMITS = (512, 8192)

Symbols = Sequence[Hashable]


def bounded_edit_distance(
    first: Symbols, second: Symbols, max_distance: int
) -> int | None:
    """Compute the Levenshtein distance between two strings or two lists.

    Returns None as soon as the distance is known to exceed `max_distance`.
    """
    short, long = sorted((first, second), key=len)
    if len(long) - len(short) > max_distance:
        return None
    short, long = _strip_common_prefix(short, long)
    short, long = _strip_common_prefix(short[::-1], long[::-1])
    for band_limit in NARROW_BAND_LIMITS:
        should_try = len(long) - len(short) <= band_limit < max_distance // 8
        if (
            should_try
            and (distance := _banded_edit_distance(short, long, band_limit)) is not None
        ):
            return distance
    return _banded_edit_distance(short, long, max_distance)


def _banded_edit_distance(
    short: Symbols, long: Symbols, max_distance: int
) -> int | None:
    distance = len(long) - len(short)
    slack = (max_distance - distance) // 2
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    final_diag_bit = 1 << (distance + slack)
    vert_neg = (1 << slack) - 1
    vert_pos = band_mask ^ vert_neg
    for eq in _iter_match_masks(short, long, slack, width):
        diag_zero = (
            (((eq & vert_pos) + vert_pos) ^ vert_pos) | eq | vert_neg
        ) & band_mask
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > max_distance:
                return None
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_zero_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (
            band_mask ^ (diag_zero_shifted | horiz_pos)
        )
        vert_neg = diag_zero_shifted & horiz_pos
    return distance


def _strip_common_prefix(short: Symbols, long: Symbols) -> tuple[Symbols, Symbols]:
    lengths = range(1, len(short) + 1)
    prefix_length = bisect_left(
        lengths, True, key=lambda length: short[:length] != long[:length]
    )
    return short[prefix_length:], long[prefix_length:]


def _iter_match_masks(
    columns: Symbols, rows: Symbols, slack: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per column of the rows matching its symbol, relative to the top of the band.

    Masks are built for one strip of columns at a time to bound their number and size.
    """
    for start in range(0, len(columns), STRIP_COLUMNS):
        strip = columns[start : start + STRIP_COLUMNS]
        top = start - slack
        masks = dict.fromkeys(strip, 0)
        for bit, symbol in enumerate(
            rows[max(top, 0) : top + len(strip) + width], max(-top, 0)
        ):
            if symbol in masks:
                masks[symbol] |= 1 << bit
        for offset, symbol in enumerate(strip):
            yield masks[symbol] >> offset
