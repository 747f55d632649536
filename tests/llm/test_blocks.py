"""Tests for text blocks, word window hashing and the CLI."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.__main__ import main
from linkloom.llm.blocks import ROW_BYTES, iter_block_slices
from linkloom.llm.corpus import read_corpus
from linkloom.llm.words import WordBatch, chain, sliding_window_reduce
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("ab \t\n\x0b\x0c\r\x1f\x85\xa0é", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_blocks_cover_all_texts_and_fit_size_limit_excluding_first_text(texts):
    blocks = [texts[block] for block in iter_block_slices(pa.array(texts), 200)]
    assert sum(blocks, []) == texts
    assert all(
        sum(len(text.encode()) + ROW_BYTES for text in block[1:]) < 200
        for block in blocks
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    word_batch = WordBatch.of(pa.array(["skipped", *texts])[1:])
    tokenized = [split_words(text) for text in texts]
    assert word_batch.values.to_pylist() == sum(tokenized, [])
    windows = [
        tuple(words[i : i + width])
        for words in tokenized
        for i in range(len(words) - width + 1)
    ]
    hashes = sliding_window_reduce(word_batch.hashes(), width, chain)[
        word_batch.window_starts(width)
    ].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_cli_writes_output_and_refuses_to_overwrite(spark, sample, tmp_path):
    argv = ["page_texts", sample, f"{tmp_path}/texts"]
    main(argv)
    assert (
        spark.read.parquet(argv[-1]).count()
        == read_corpus(spark, sample, "pages").count()
    )
    with pytest.raises(FileExistsError):
        main(argv)
