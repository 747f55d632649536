"""Tests for sequence packing: tokenizer parity, sequence validity and genetic search quality."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkloom.llm.corpus import get_tokenizer_path
from linkloom.llm.genetic import Island
from linkloom.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from linkloom.llm.queries import WORD_TOKENIZER_FILE
from linkloom.llm.tokens import tokenize_into_pieces
from linkloom.runtime.workspace import materialize, create_local_table
from tests.llm.corpora import row_multiset, make_documents, edge_case_rows, random_text

PIECE_COLUMNS = "doc_id", "piece", "start", "length", "ids_crc32"


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces[doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids)] += 1
    return pieces


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements_df.collect()):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def make_piece_table(spark, lengths):
    rows = [(doc_id, 0, length, 0) for doc_id, length in enumerate(lengths)]
    return create_local_table(
        spark, rows, "doc_id BIGINT, piece INT, length BIGINT, ids_crc32 BIGINT"
    )


def test_packing_is_lossless_and_near_optimal_on_edge_cases(spark):
    rows = [
        (seed, random_text(seed * 7 % 400, seed)) for seed in range(150)
    ] + edge_case_rows()
    rows += [(200 + extra, "a " * (2046 + extra)) for extra in range(3)]
    rows.append((300, "It's ΟΔΟΣ e \u0301 x\x1fy z <|endoftext|> can 't"))
    rows += [(301, "so... a,b!. it's, é. end"), (302, ". start")]
    packed_df = materialize(
        pack_documents(
            make_documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER_FILE)
        )
    )
    expected = expected_pieces(rows, WORD_TOKENIZER_FILE, 2048)
    assert row_multiset(packed_df, *PIECE_COLUMNS) == expected
    n_tokens = sum(piece[3] for piece in expected.elements())
    assert count_valid_sequences(packed_df, 2048) <= math.ceil(n_tokens / 2048) + 1

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.drop("ids").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u2").astype("<u4")
        assert zlib.crc32(ids[row.offset : row.offset + row.length]) == row.ids_crc32


def test_whitespace_preserving_tokenizer_encodes_unsplit_text(spark):
    rows = [(1, "two  words\n\n and more "), (2, None)]
    tokenizer_file = "byte_bpe_50k.json"
    pieces_df = tokenize_into_pieces(
        make_documents(spark, rows),
        get_tokenizer_path(tokenizer_file),
        capacity=3,
        end_id=0,
    )
    assert row_multiset(pieces_df, *PIECE_COLUMNS) == expected_pieces(
        rows, tokenizer_file, 3
    )


def test_genetic_search_improves_on_baseline_and_is_deterministic(spark):
    rng = random.Random(0)
    pieces_df = make_piece_table(spark, [rng.randint(400, 1100) for _ in range(300)])
    baseline_df = pack_pieces(
        pieces_df, evolution=GeneticSearchConfig(100, 1, 1, generations_per_epoch=0)
    )
    config = GeneticSearchConfig(shard_pieces=100, generations_per_epoch=150)
    optimized_df = materialize(pack_pieces(pieces_df, evolution=config))
    assert (
        count_valid_sequences(optimized_df, 2048)
        <= count_valid_sequences(baseline_df, 2048) - 3
    )
    assert row_multiset(
        pack_pieces(pieces_df.repartition(3), evolution=config), "*"
    ) == row_multiset(optimized_df, "*")


def test_crossover_injects_whole_bins_and_removes_only_overlapping_bins():
    sizes = np.full(40, 5)
    recipient = np.arange(40) // 2
    donor = (np.arange(40) + 1) % 40 // 2
    child = Island(sizes, 10, seed=[0]).crossover(recipient, donor)

    def get_bins(genome):
        return {
            frozenset(np.flatnonzero(genome == bin_id)) for bin_id in set(genome) - {-1}
        }

    injected = get_bins(child) & get_bins(donor)
    overlapping = {
        items
        for items in get_bins(recipient)
        if any(items & other for other in injected)
    }
    assert injected and get_bins(child) == injected | get_bins(recipient) - overlapping


def test_accepts_empty_table_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_documents(
            make_documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_piece_table(spark, [5, None, 2049]))
