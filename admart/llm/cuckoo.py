"""A cuckoo filter: a compact probabilistic set that supports deletion and has no false negatives.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom"
(2014), with every operation vectorised over an array of keys. Each key is stored as a 16-bit
fingerprint in one of two four-slot buckets, so the false positive rate is at most 1 in 8,000.
"""

from collections.abc import Iterable

import numpy as np

from admart.llm.words import mix64

BUCKET_SLOTS = 4
INITIAL_BUCKETS = 16
MAX_EVICTION_STEPS = 100


class CuckooFilter:
    """A cuckoo filter over digests, whose first eight bytes must be uniformly distributed."""

    def __init__(self, table: bytes = bytes(2 * BUCKET_SLOTS * INITIAL_BUCKETS)):
        self.slots = np.frombuffer(table, "<u2").reshape(-1, BUCKET_SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def contains(self, digests: Iterable[bytes]) -> np.ndarray:
        """Test each digest for membership. False positives are possible, false negatives are not."""
        fps, buckets = self._locate(digests)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fps)]]
        )
        return (candidate_slots == fps[:, None]).any(axis=1)

    def insert(self, digests: Iterable[bytes]) -> bool:
        """Insert digests. Returns False on overflow: entries were lost, so `grow` must be called."""
        fps, buckets = self._locate(digests)
        for step in range(MAX_EVICTION_STEPS):
            if not len(fps):
                break
            # Insert one fingerprint per bucket; if full, evict an entry to its alternate bucket.
            targets, indices = np.unique(buckets, return_index=True)
            is_empty = self.slots[targets] == 0
            victim_slots = (
                mix64(fps[indices] + np.uint64(step)).astype(np.intp) % BUCKET_SLOTS
            )
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), victim_slots
            )
            fps[indices], self.slots[targets, slots] = (
                self.slots[targets, slots],
                fps[indices],
            )
            fps, buckets = fps[fps != 0], buckets[fps != 0]
            buckets = self._other(buckets, fps)
        return not len(fps)

    def delete(self, digests: Iterable[bytes]) -> None:
        """Delete digests. Deleting one that was never inserted may remove a colliding entry."""
        fps, buckets = self._locate(digests)
        for _ in range(2):
            for slot in range(BUCKET_SLOTS):
                matches = np.flatnonzero(self.slots[buckets, slot] == fps)
                matched_buckets, first_indices = np.unique(
                    buckets[matches], return_index=True
                )
                self.slots[matched_buckets, slot] = 0
                fps, buckets = (
                    np.delete(arr, matches[first_indices]) for arr in (fps, buckets)
                )
            buckets = self._other(buckets, fps)

    def grow(self, stored_digests: Iterable[bytes]) -> None:
        """Double the table until all stored digests fit. Fingerprints alone cannot be rehashed."""
        digests = sorted(stored_digests)
        while True:
            self.slots = np.zeros((2 * len(self.slots), BUCKET_SLOTS), "<u2")
            if len(digests) <= self.slots.size and self.insert(digests):
                return

    def _locate(self, digests: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(b"".join(digest[:8] for digest in digests), "<u8")
        fps = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return fps, keys.astype(np.intp) & (len(self.slots) - 1)

    def _other(self, buckets: np.ndarray, fps: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fps.astype(np.uint64)).astype(np.intp)) & (
            len(self.slots) - 1
        )
