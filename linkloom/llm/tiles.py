"""Compare the shingle sets of one tile using a size filter, a bitmap filter and exact verification.

The bitmap bound is from Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity
Joins with Bitwise Operations" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Minimum number of signature bits per shingle of the tile's largest set.
BITS_PER_SHINGLE = 1


class SimilarityTile:
    """Rows of ``set_id``, ``label``, ``size`` and sorted ``shingles``, ordered by size."""

    def __init__(self, members: pa.Table, percent: int) -> None:
        ordered = members.sort_by([("size", "ascending"), ("set_id", "ascending")])
        self.members = ordered
        self.ids = ordered["set_id"].to_numpy()
        self.labels = ordered["label"].to_numpy()
        self._sizes = ordered["size"].to_numpy()
        self._sets = [
            np.frombuffer(raw, np.int64) for raw in ordered["shingles"].to_pylist()
        ]
        self._percent = percent
        n_bits = max(64, 1 << int(BITS_PER_SHINGLE * self._sizes[-1]).bit_length())
        self._signatures = np.array(
            [compute_bitmap_signature(shingles, n_bits) for shingles in self._sets]
        )

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield each member pair that meets the Jaccard threshold, with its intersection size."""
        for member in range(len(self.ids)):
            for candidate in self._candidates(member, self.ids):
                if overlap := self._linking_overlap(member, candidate):
                    yield member, candidate, overlap

    def merged_labels(self) -> np.ndarray:
        """Return labels after merging similar members, skipping pairs that already share a label."""
        labels = self.labels.copy()
        for member in range(len(labels)):
            candidates = self._candidates(member, labels)
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._linking_overlap(member, candidate):
                    min_label, max_label = sorted((labels[member], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

    def _candidates(self, member: int, labels: np.ndarray) -> np.ndarray:
        """Return earlier members with a different label that pass the size and bitmap filters."""
        size = self._sizes[member]
        start = np.searchsorted(100 * self._sizes[:member], self._percent * size)
        candidates = start + np.flatnonzero(labels[start:member] != labels[member])
        diff_bits = self._signatures[candidates] ^ self._signatures[member]
        total = size + self._sizes[candidates]
        max_overlap = (
            total - np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        ) // 2
        return candidates[self._is_enough(max_overlap, total)]

    def _linking_overlap(self, member: int, candidate: int) -> int:
        """Return the intersection size if the pair meets the Jaccard threshold, otherwise 0."""
        larger = self._sets[member]
        smaller = self._sets[candidate]
        probed = larger.take(np.searchsorted(larger, smaller), mode="clip")
        overlap = np.count_nonzero(probed == smaller)
        return overlap if self._is_enough(overlap, len(larger) + len(smaller)) else 0

    def _is_enough(
        self, overlap: np.ndarray | int, total: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self._percent * (total - overlap)


def compute_bitmap_signature(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Return an XOR bitmap in which each shingle flips one bit.

    Each bit that differs between two signatures implies a shingle that only one of the sets has.
    """
    flip_counts = np.bincount(shingles & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)
