"""A cuckoo filter: a compact probabilistic set that, unlike a Bloom filter, supports deletion.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from __future__ import annotations

import math

import numpy as np

SLOTS_PER_BUCKET = 4
# Maximum load factor of a new filter, which leaves room for later insertions.
INITIAL_LOAD = 0.6
MAX_KICKS = 200

_EMPTY_SLOT = 0


class CuckooFilter:
    """A cuckoo filter that stores 16-bit fingerprints of 64-bit hashes.

    It has no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, content: bytes) -> None:
        self._slots = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self._mask = len(self._slots) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, doubling its capacity until they all fit."""
        min_buckets = max(len(hashes) / INITIAL_LOAD / SLOTS_PER_BUCKET, 1)
        n_buckets = 1 << math.ceil(math.log2(min_buckets))
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``hashes`` that may be in the filter."""
        buckets, fingerprints = self._locate(hashes)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert ``hashes``. Return False if the filter is too full, in which case entries are lost."""
        buckets, fingerprints = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket into a free or random slot; retry any evicted ones.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._slots[targets] == _EMPTY_SLOT
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            fingerprints[indices], self._slots[targets, slots] = (
                self._slots[targets, slots],
                fingerprints[indices],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != _EMPTY_SLOT]
            fingerprints = fingerprints[fingerprints != _EMPTY_SLOT]
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete ``hashes``, which must be members: a non-member could remove a colliding entry."""
        buckets, fingerprints = self._locate(hashes)
        for primary, alternate, fingerprint in zip(
            buckets, self._other(buckets, fingerprints), fingerprints
        ):
            bucket = self._slots[
                primary if fingerprint in self._slots[primary] else alternate
            ]
            bucket[np.flatnonzero(bucket == fingerprint)[0]] = _EMPTY_SLOT

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & self._mask, ((hashes >> 40) % 0xFFFF + 1).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        # The multiplier is the MurmurHash2 mixing constant.
        return (buckets ^ fingerprints.astype(np.int64) * 0x5BD1E995) & self._mask
