"""Executor-side word splitting and hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BATCH_BYTES = 1 << 20
ROW_BYTES = 256

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `size` bytes across the text columns to bound task memory usage."""
    for batch in batches:
        row_sizes = (
            sum(pc.binary_length(batch[name]).to_numpy() for name in columns)
            + ROW_BYTES
        )
        split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // size, prepend=-1))
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The lowercased words in a batch of texts, split on separator bytes."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        # Pad with spaces so that an 8-byte read from any word start stays in bounds.
        self._data = b" ".join([b"", *encoded, b" " * 8])
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self._data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self._starts
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self._bounds = np.searchsorted(self._starts, text_starts).tolist()

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values along the last axis into one array per text."""
        return [values[..., start:stop] for start, stop in pairwise(self._bounds)]

    def beginnings(self, size: int) -> np.ndarray:
        """Return each word's prefix of up to `size` bytes (at most 8), packed into an integer."""
        return self._read(self._starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        values = self.beginnings(8)
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        first_chunk_indices = np.cumsum(chunk_counts) - chunk_counts
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * (
            np.arange(len(word_indices))
            - np.repeat(first_chunk_indices, chunk_counts)
            + 1
        )
        chunk_sizes = np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        tail_chunks = self._read(self._starts[word_indices] + byte_offsets, chunk_sizes)
        tail_chunks += byte_offsets.astype(np.uint64) * GOLDEN_RATIO
        values[long_words] ^= np.add.reduceat(mix64(tail_chunks), first_chunk_indices)
        return mix64(values + self.lengths.astype(np.uint64) * GOLDEN_RATIO)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return strided_view[starts] & _FIRST_BYTES[sizes]
