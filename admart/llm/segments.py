"""Segment-based index and probe keys for matching lines by edit distance."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from admart.llm.words import GOLDEN_RATIO, mix64

_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


class SegmentKeys:
    """Hashes segments and their shifted substrings for a batch of lines on an executor.

    Lengths that round down to the same multiple of `band_chars` form a band and share an index.
    Band n allows n edits, capped at `max_edits`, and has one more segment than allowed edits. A
    line is indexed in its own band, and probes that band and possibly the next shorter one.
    """

    def __init__(self, max_edits: int, band_chars: int):
        self._max_edits = max_edits
        self._band_chars = band_chars
        self._powers = np.empty((2, 0), np.uint64)

    def of(self, lines: pa.Array) -> pa.ListArray:
        """Return each line's keys. The lowest bit flags an index key; the rest hold the bucket."""
        min_edits, segments, shifts = np.array(_plan_probes(self._max_edits)).T
        # Arrays broadcast to shape (lines, 2 bands, probes).
        lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)[:, None, None]
        index_band, remainder = np.divmod(lengths, self._band_chars)
        lower_band = np.where(
            remainder < np.minimum(index_band - 1, self._max_edits), index_band - 1, 0
        )
        bands = np.hstack([index_band, lower_band])
        is_active = bands >= min_edits

        sizes = (
            bands
            * self._band_chars
            // (np.minimum(bands, self._max_edits) + 1)
            * is_active
        )
        base_offsets = np.cumsum(lengths, axis=0) - lengths * (segments >= 0)
        starts = (base_offsets + segments * sizes + shifts)[is_active]
        segment_ids = (bands * 2 * (self._max_edits + 1) + segments)[is_active].view(
            np.uint64
        )
        buckets = mix64(
            self._hashes(lines, starts, sizes[is_active]) ^ mix64(segment_ids)
        )
        is_index_key = ((bands == index_band) & (shifts == 0))[is_active]
        offsets = np.append(0, np.cumsum(is_active.sum(axis=(1, 2))))
        return pa.ListArray.from_arrays(
            offsets, buckets.view(np.int64) << 1 | is_index_key
        )

    def _hashes(
        self, lines: pa.Array, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial hashes of substrings of the concatenated lines using prefix sums."""
        joined = "".join(lines.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        if len(code_points) > self._powers.shape[1]:
            bases = np.repeat([[GOLDEN_RATIO], [_INVERSE]], len(code_points), axis=1)
            self._powers = np.cumprod(bases, axis=1, out=bases)
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.multiply(code_points, powers[: len(code_points)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[
            starts
        ]


def _plan_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return (minimum allowed edits, segment, shift) for each probe, unshifted probes first.

    Segments are numbered 0, 1, ... from the start of a line and -1, -2, ... from its end, and each
    additional edit adds one in the middle. At least one unchanged segment has no more edits than
    segments on either side, so its shift is at most its distance in segments from the nearer end.
    """
    probes = []
    for edits in range(max_edits + 1):
        max_shift, from_end = divmod(edits, 2)
        segment = -max_shift - 1 if from_end else max_shift
        probes += [
            (max(edits, 1), segment, shift)
            for shift in range(-max_shift, max_shift + 1)
        ]
    return sorted(probes, key=lambda probe: probe[2] != 0)
