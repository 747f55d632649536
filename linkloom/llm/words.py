"""Word tokenization and 64-bit n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from linkloom.llm.blocks import lengths_to_offsets, concat_ranges

# Odd multipliers with good bit mixing: the golden ratio constant and a SplitMix64 constant.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
STIR = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. The words of text ``i`` start at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize on ASCII whitespace (the space character and code points 9 to 13)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        raw_offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        n_empty = np.searchsorted(np.flatnonzero(~non_empty), raw_offsets)
        return cls(tokens.filter(non_empty), raw_offsets - n_empty)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        encoded = self.values.cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word in ``word_indices``."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Group the words at ``word_indices`` into texts by ``offsets``, joined by single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self.values.take(word_indices)), " "
        )


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * GOLDEN + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= STIR
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling. The final two halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
