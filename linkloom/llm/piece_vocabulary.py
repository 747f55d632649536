"""SentencePiece BPE vocabulary, with a check for which pieces may be adjacent.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
This reduces encoding to a path search, which needs no merge loop.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from linkloom.llm.blocks import to_code_points

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


class Vocabulary:
    """A model's pieces as arrays. SentencePiece is only used to read the model and normalize text."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.normalize = processor.normalize
        self.adds_space = processor.normalize("a").startswith(SPACE_MARKER)
        self.size = len(processor)
        self.byte_ids = np.array(
            [processor[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        # The lower a piece's rank, the earlier it is merged.
        self._ranks = np.array(
            [-processor.get_score(piece_id) for piece_id in range(self.size)]
        )
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        if (
            (self._ranks % 1).any()
            or spans_words
            or not processor.is_byte(int(self.byte_ids[0]))
        ):
            raise ValueError(
                "the model must be BPE, split at spaces and fall back to bytes"
            )

        surfaces = [
            processor.decode([piece_id]).encode() for piece_id in range(self.size)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.patterns = np.full((self.size, max(map(len, self._ids))), -1)
        self._halves = np.full((2, self.size), -1)
        merges = {}
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
            for split in range(1, len(piece)):
                if piece[:split] in self._ids and piece[split:] in self._ids:
                    merges[
                        self._ids[piece[:split]] * self.size + self._ids[piece[split:]]
                    ] = piece_id
            if merge_pair := self._last_merge(piece):
                self._halves[:, piece_id] = merge_pair
            if merge_pair or len(piece) == 1:
                self.patterns[piece_id, : len(piece)] = to_code_points(piece)
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = (self.patterns >= 0).sum(axis=1, dtype=np.int32)
        self._born = np.where(self._halves[0] >= 0, self._ranks, -math.inf)
        self._joins = pd.Index(list(merges), np.int64)
        self._join_ranks = np.append(self._ranks[list(merges.values())], math.inf)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair, whether BPE encodes its concatenated text as exactly those pieces.

        The merges that produced the two pieces are undone in reverse order. A pair is rejected if,
        at any step, a merge across the boundary would precede the next merge on either side.
        """
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_rank_limit = right_rank_limit = np.full(len(left), math.inf)
        while len(pending):
            boundary_rank = self._join_ranks[
                self._joins.get_indexer(left * np.int64(self.size) + right)
            ]
            # Ties in rank go to the leftmost merge.
            merges_across = (boundary_rank < left_rank_limit) & (
                boundary_rank <= right_rank_limit
            )
            allowed[pending[merges_across]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            unresolved = np.flatnonzero(
                ~merges_across & (undo_left | (right_rank > -math.inf))
            )
            pending = pending[unresolved]
            left_rank_limit = np.where(undo_left, left_rank, left_rank_limit)[
                unresolved
            ]
            right_rank_limit = np.where(undo_left, right_rank_limit, right_rank)[
                unresolved
            ]
            left = np.where(undo_left, self._halves[1][left], left)[unresolved]
            right = np.where(undo_left, right, self._halves[0][right])[unresolved]
        return allowed

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """Return the ids of the two pieces BPE merges into ``piece``, or None if it never does."""
        parts = list(piece)
        while len(parts) > 2:
            candidates = [
                (self._ranks[self._ids[merged]], pos)
                for pos in range(len(parts) - 1)
                if (merged := parts[pos] + parts[pos + 1]) in self._ids
            ]
            if not candidates:
                return None
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        merge_pair = tuple(self._ids.get(part) for part in parts)
        return merge_pair if len(merge_pair) == 2 and None not in merge_pair else None
