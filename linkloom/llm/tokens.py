"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linkloom.llm.blocks import iter_block_slices, get_bytes_and_offsets, map_blocks
from linkloom.llm.corpus import null_to_empty
from linkloom.llm.words import WordBatch

# Bytes of text per word lookup batch, and the size limit for the words in the token id cache.
BATCH_BYTES = 1 << 23
CACHE_BYTES = 1 << 25

# Uncached words are tokenized in blocks of about this size.
_RUN_BYTES = 1 << 16

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into ``capacity``-token pieces.

    A document's last piece may be shorter. Each piece has a ``doc_id``, a ``piece`` index, its
    ``start`` offset in the document, its ``length`` and ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers. With ``with_ids`` it also has the packed ``ids``, which take 16
    bits each if the vocabulary is small enough. A null or empty text yields only the end token.
    ``tokenizer_file`` only needs to exist on the driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_block(block: pa.RecordBatch) -> dict[str, tuple]:
        encoded = _get_encoder(definition.value).encode(block["text"])
        tokens_per_doc = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        pieces = []
        for doc_id, tokens in zip(block["doc_id"].to_pylist(), tokens_per_doc):
            tokens_with_eos = np.append(tokens, tokens.dtype.type(end_id))
            for piece_idx, start in enumerate(range(0, len(tokens_with_eos), capacity)):
                ids = tokens_with_eos[start : start + capacity]
                checksum = zlib.crc32(ids.astype("<u4"))
                pieces.append(
                    (doc_id, piece_idx, start, len(ids), checksum, ids.tobytes())
                )
        return dict(
            zip(
                ("doc_id", "piece", "start", "length", "ids_crc32", "ids"), zip(*pieces)
            )
        )

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return map_blocks(
        texts,
        tokenize_block,
        f"{_PIECE_SCHEMA}, ids BINARY" if with_ids else _PIECE_SCHEMA,
        BATCH_BYTES,
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        fits_16_bits = self._tokenizer.get_vocab_size() <= 1 << 16
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array(
            [], pa.list_(pa.uint16() if fits_16_bits else pa.uint32())
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._ends_word[token_id] = bool(suffix) and token.endswith(suffix)
        probe = pa.array(
            ["".join(f"It's{sep}so, 1 a.b.{sep * 2}" for sep in string.whitespace)]
        )
        self._by_word = self._encode_whole(probe) == self._encode_by_word(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = WordBatch.of(_separate_punctuation(texts))
        word_dict = words.values.dictionary_encode()
        word_ids = self._look_up(word_dict.dictionary).take(word_dict.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(words.offsets), word_ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of ``distinct_words``, tokenizing only the cache misses."""
        if self._known_words.nbytes > CACHE_BYTES:
            self._known_words, self._known_ids = (
                self._known_words[:0],
                self._known_ids[:0],
            )
        match_idx = pc.index_in(self._known_words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx.drop_null()] = np.flatnonzero(match_idx.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        # Group purely alphabetic words together, since they can be encoded as one text.
        misses = misses[
            np.argsort(pc.utf8_is_alpha(distinct_words.take(misses)), stable=True)
        ]
        cache_idx[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        blocks = (
            new_words[block] for block in iter_block_slices(new_words, _RUN_BYTES)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, blocks)]
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return self._known_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text, which is twice as fast, if the tokens mark word boundaries."""
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            ids = self._encode_whole(pa.array([" ".join(words.to_pylist())])).values
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, ends), ids)
        return self._encode_whole(words)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        def encode_block(block: pa.Array) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], self._known_ids.type
            )

        return pa.concat_arrays(
            [encode_block(texts[block]) for block in iter_block_slices(texts)]
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a period or comma, for fewer distinct words."""
    data, offsets = get_bytes_and_offsets(texts)
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(punct_idx, offsets), np.insert(
        data, punct_idx, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
