"""Tests for suffix-array encoding against the SentencePiece library."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from linkloom.llm.blocks import to_code_points
from linkloom.llm.corpus import get_tokenizer_path
from linkloom.llm.piece_vocabulary import SPACE_MARKER, Vocabulary
from linkloom.llm.queries import SENTENCEPIECE_MODEL_FILE
from linkloom.llm.sentence_pieces import (
    decode_batch,
    decode_pieces,
    encode_batch,
    encode_pieces,
)
from linkloom.llm.suffix_array import SuffixArray
from linkloom.runtime.workspace import materialize, create_local_table
from tests.comparison import collect_rows
from tests.llm.corpora import make_documents, edge_case_rows

MODEL = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(MODEL).read_bytes())


def assert_matches_sentencepiece(texts, vocabulary):
    ids = encode_batch(pa.array(texts), vocabulary)
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts)
    assert decode_batch(ids, vocabulary).to_pylist() == [
        text.replace(SPACE_MARKER, " ") for text in texts
    ]


@settings(deadline=None)
@given(
    st.text("ab\x00😀", max_size=40),
    st.lists(st.text("abc\x00😀", max_size=5), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    padded_patterns = np.array(
        [[*map(ord, pattern), *[-1] * (5 - len(pattern))] for pattern in patterns]
    )
    assert sorted(
        zip(*SuffixArray(to_code_points(text), 5).occurrences(padded_patterns))
    ) == [
        (start, pattern_idx)
        for start in range(len(text))
        for pattern_idx, pattern in enumerate(patterns)
        if pattern and text.startswith(pattern, start)
    ]


def test_matches_sentencepiece_on_randomly_concatenated_pieces(vocabulary):
    rng = random.Random(0)
    pieces = REFERENCE_TOKENIZER.id_to_piece(list(range(len(REFERENCE_TOKENIZER))))
    texts = [
        "".join(rng.choices(pieces[:n], k=8)) for n in [600, 3000, len(pieces)] * 2000
    ]
    assert_matches_sentencepiece(
        [*texts, *[text.replace(SPACE_MARKER, "") for text in texts]], vocabulary
    )


def test_matches_sentencepiece_on_repeated_characters(vocabulary):
    texts = [f"{char * length}x" for char in " -a\n𒀀" for length in (*range(40), 5000)]
    assert_matches_sentencepiece(texts, vocabulary)


@settings(deadline=None, max_examples=40)
@given(texts=st.lists(st.text(), min_size=1))
def test_matches_sentencepiece_on_arbitrary_text(vocabulary, texts):
    assert_matches_sentencepiece(texts, vocabulary)


def test_encode_decode_round_trip_on_edge_cases(spark):
    rows = [*edge_case_rows(), (1, f"a{SPACE_MARKER}b")]
    encoded_df = materialize(
        encode_pieces(make_documents(spark, rows).coalesce(1), MODEL)
    )
    decoded_df = decode_pieces(
        encoded_df.withColumn("original", encoded_df.text), MODEL
    )
    results = collect_rows(decoded_df.select("original", "ids", "lossless", "text"))
    assert len(results) == len(rows)
    for original, ids, lossless, text in results:
        assert ids == REFERENCE_TOKENIZER.encode(
            original or ""
        ) and text == REFERENCE_TOKENIZER.decode(ids)
        assert (
            lossless == (text == (original or "")) == (original != f"a{SPACE_MARKER}b")
        )


def test_handles_edge_case_token_ids_and_empty_table(spark):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    lead_byte_id = REFERENCE_TOKENIZER["<0xE2>"]
    rows = [
        (None,),
        ([None],),
        ([REFERENCE_TOKENIZER.bos_id(), *word_ids, REFERENCE_TOKENIZER.eos_id()],),
        ([lead_byte_id],),
    ]
    decoded_df = decode_pieces(
        create_local_table(spark, rows, "ids ARRAY<INT>").coalesce(1), MODEL
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "word", "\ufffd"]
    assert encode_pieces(make_documents(spark, []), MODEL).collect() == []
