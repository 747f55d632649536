"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search for
each piece gives the range of its occurrences, and each occurrence is a lattice edge between two
positions. The edges are sorted by position and relaxed from left to right. In a BPE model an edge
is relaxed if it may follow the piece ending at its start, which exactly reproduces the ids of the
SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from linkloom.llm.blocks import (
    iter_block_slices,
    get_bytes_and_offsets,
    to_code_points,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    ship_library,
)
from linkloom.llm.piece_vocabulary import SPACE_MARKER, Vocabulary
from linkloom.llm.suffix_array import SuffixArray

# Bytes of text whose words are deduplicated together. Larger batches lower the distinct-word ratio.
BATCH_BYTES = 1 << 23
# Bytes of distinct words indexed by one suffix array.
INDEX_BYTES = 1 << 21
# With fewer words remaining than this, a vectorized step is slower than a sequential loop.
MIN_WORDS_PER_STEP = 8

_NO_PIECE = -1


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add each text's token ``ids`` and a ``lossless`` flag for whether they decode back to it.

    Null and empty texts have no ids. Characters without a piece use byte fallback. Rows are encoded
    independently without a shuffle, so document ids, duplicate rows and empty tables need no
    special handling. Existing columns with the output names are replaced. ``model_file`` only needs
    to exist on the driver.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, get_vocabulary())
        lossless = pc.equal(decode_batch(ids, get_vocabulary()), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    encoded = map_texts("text", encode, "ids ARRAY<INT>, lossless BOOLEAN", BATCH_BYTES)
    fields = {name: col("ids")[name] for name in ("ids", "lossless")}
    return docs.withColumn("ids", encoded).withColumns(fields)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any column of that name.

    A null list, null ids and control ids produce no text. Invalid UTF-8 bytes become U+FFFD, and
    an out-of-vocabulary id raises an error.
    """
    get_vocabulary = _broadcast_vocabulary(df.sparkSession, model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, get_vocabulary())

    non_null_ids = coalesce(array_compact("ids"), array()).cast("ARRAY<INT>")
    return df.withColumn("text", decode(non_null_ids))


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of texts into lists of token ids."""
    normalized = [vocabulary.normalize(text) for text in texts.to_pylist()]
    words, text_offsets = _split_words(pa.array(normalized, pa.large_string()))
    word_dict = words.dictionary_encode()
    blocks = iter_block_slices(word_dict.dictionary, INDEX_BYTES)
    id_blocks = [
        _encode_words(word_dict.dictionary[block].to_pylist(), vocabulary)
        for block in blocks
    ]
    word_ids = pa.concat_arrays(id_blocks).take(word_dict.indices)
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(text_offsets), word_ids.values
    )


def decode_batch(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists into texts."""
    offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
    surfaces = pa.ListArray.from_arrays(
        offsets, vocabulary.surfaces.take(ids.flatten())
    )
    prefix = " " * vocabulary.adds_space
    raw_texts = pc.binary_join(surfaces, b"").to_pylist()
    return pa.array(
        [raw.decode(errors="replace").removeprefix(prefix) for raw in raw_texts],
        "string",
    )


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _broadcast_vocabulary(
    spark: SparkSession, model_file: str
) -> Callable[[], Vocabulary]:
    ship_library(spark)
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    return lambda: _vocabulary(model.value)


def _split_words(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading spaces, and the index of each text's first word."""
    data, offsets = get_bytes_and_offsets(normalized)
    marker = SPACE_MARKER.encode()
    spaces = np.flatnonzero(data == marker[0])
    spaces = spaces[(data[spaces + 1] == marker[1]) & (data[spaces + 2] == marker[2])]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    is_boundary[spaces + len(marker)] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, offsets)


def _encode_words(words: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    code_points = to_code_points("".join(words))
    bounds = lengths_to_offsets([len(word) for word in words])
    index = SuffixArray(code_points, depth=vocabulary.patterns.shape[1])
    starts, pieces = index.occurrences(vocabulary.patterns)
    starts, pieces = np.divmod(
        np.sort(starts * vocabulary.size + pieces), vocabulary.size
    )
    in_word = (
        starts + vocabulary.lengths[pieces]
        <= np.repeat(bounds[1:], np.diff(bounds))[starts]
    )
    lattice = _Lattice(starts[in_word], pieces[in_word], len(code_points), vocabulary)

    ends = lattice.piece_ends()
    ids = lattice.reached_by[ends]
    unknown = np.flatnonzero(ids == _NO_PIECE)
    fallback_bytes = [
        chr(point).encode() for point in code_points[ends[unknown] - 1].tolist()
    ]
    token_counts = np.ones(len(ids), np.int64)
    token_counts[unknown] = [len(raw) for raw in fallback_bytes]
    ids = np.repeat(ids, token_counts)
    ids[ids == _NO_PIECE] = vocabulary.byte_ids[
        np.frombuffer(b"".join(fallback_bytes), np.uint8)
    ]
    offsets = lengths_to_offsets(token_counts)[
        np.searchsorted(ends, bounds, side="right")
    ]
    return pa.ListArray.from_arrays(offsets, ids)


class _Lattice:
    """A lattice of edges sorted by start position. Independent segments are relaxed in lockstep."""

    def __init__(
        self, starts: np.ndarray, pieces: np.ndarray, size: int, vocabulary: Vocabulary
    ):
        self._vocabulary = vocabulary
        self._starts, self._pieces = starts, pieces
        self._ends = starts + vocabulary.lengths[pieces]
        self._first_edge = lengths_to_offsets(np.bincount(starts, minlength=size))
        max_end = np.concatenate([[0], np.maximum.accumulate(self._ends)])[
            self._first_edge
        ]
        self._is_border = max_end <= np.arange(size + 1)
        self._borders = np.flatnonzero(self._is_border)
        self.reached_by = np.full(size + 1, _NO_PIECE, np.int32)

    def piece_ends(self) -> np.ndarray:
        """Relax all edges, then backtrack from segment borders to find the chosen pieces' ends."""
        self._relax()
        is_end = self._is_border.copy()
        positions = self._borders[self.reached_by[self._borders] != _NO_PIECE]
        while len(positions):
            positions = positions - self._vocabulary.lengths[self.reached_by[positions]]
            positions = positions[~is_end[positions]]
            is_end[positions] = True
        return np.flatnonzero(is_end)[1:]

    def _relax(self) -> None:
        positions = self._borders[:-1]
        edges = self._edges_at(positions)
        while True:
            self.reached_by[self._ends[edges]] = self._pieces[edges]
            positions = positions[~self._is_border[positions + 1]] + 1
            if len(positions) < MIN_WORDS_PER_STEP:
                return self._relax_singly(positions)
            edges = self._edges_at(positions)
            prev_pieces = self.reached_by[self._starts[edges]]
            edges = edges[self._vocabulary.may_follow(prev_pieces, self._pieces[edges])]

    def _relax_singly(self, positions: np.ndarray) -> None:
        may_follow = cache(
            lambda *pair: self._vocabulary.may_follow(*np.array([pair]).T)[0]
        )
        for start, end, piece in self._remaining_edges(positions):
            if self.reached_by[end] == _NO_PIECE and may_follow(
                self.reached_by[start], piece
            ):
                self.reached_by[end] = piece

    def _remaining_edges(self, positions: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for pos, border in zip(
            positions, self._borders[np.searchsorted(self._borders, positions)]
        ):
            remaining = slice(self._first_edge[pos], self._first_edge[border])
            yield from zip(
                self._starts[remaining], self._ends[remaining], self._pieces[remaining]
            )

    def _edges_at(self, positions: np.ndarray) -> np.ndarray:
        first_edges = self._first_edge[positions]
        return concat_ranges(first_edges, self._first_edge[positions + 1] - first_edges)
