"""Deobfuscate text with a noisy-channel model.

Authors evade filters by replacing letters with homoglyphs, inserting separators or repeating
letters. Each observed character therefore has several candidate outputs, which form a lattice.
Viterbi decoding finds the path that minimizes the channel cost plus the cost under a character
n-gram model trained on the whole corpus. The model's context resets at word boundaries, so each
ambiguous span is decoded independently and the remaining text is passed through.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.blocks import to_code_points, map_blocks, map_texts
from linkloom.llm.corpus import null_to_empty

# Maps digits, symbols and Cyrillic or Greek letters to the Latin letters they commonly replace.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "α": "a",
    "ι": "i",
    "ο": "o",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}
# Separators inserted between letters; the last four are invisible.
FILLER_CHARS = "*,-./^_~\u00ad\u200b\u200c\u200d"

# Channel costs, as negative log probabilities.
HOMOGLYPH_COST = 2.0
# Cost of keeping a symbol or digit that directly precedes a letter.
UNUSUAL_SYMBOL_COST = 4.0
# Cost of deleting a separator between single characters, or one of three or more repeats.
LIKELY_DELETION_COST = 0.3
# Cost of deleting any other filler, or one character of a doubled pair.
UNLIKELY_DELETION_COST = 4.0
# A doubled letter is ambiguous only if the surprisal of a nearby n-gram exceeds this.
SURPRISAL_THRESHOLD = 7.0

ORDER, N_SYMBOLS = 4, 32
# Pseudo-count weight of the next lower-order model in each prediction.
BACKOFF_WEIGHT = 8.0

_N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)
# Symbols 1 to 26 are a to z. All other letters are hashed into the symbols after _DIGIT.
_EDGE, _DIGIT = 0, 27
_OTHER, _LETTER, _LOOK_ALIKE, _FILLER, _SPACE = range(5)
# NFKC normalization replaces every no-break space, so it is safe to use as a delimiter.
_TEXT_TERMINATOR = "\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class CharNgramModel:
    """A character 4-gram model, stored as negative log probabilities indexed by encoded n-gram."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharNgramModel:
        """Fit the model on unobfuscated words. Collects at most ``32 ** 4`` counts to the driver."""
        texts = docs.select(null_to_empty("text").alias("text"))
        block_counts = map_blocks(
            texts, _count_ngrams, "gram BIGINT, n BIGINT", block_bytes=1 << 22
        )
        totals = block_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(N_SYMBOLS**ORDER)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()

        probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS)
        for context_length in range(ORDER):
            observed = counts.reshape(-1, N_SYMBOLS**context_length, N_SYMBOLS).sum(
                axis=0
            )
            smoothed = observed + BACKOFF_WEIGHT * np.resize(probs, observed.shape)
            probs = smoothed / smoothed.sum(axis=1, keepdims=True)
        costs = -np.log(probs).astype(np.float32).ravel()
        costs[_EDGE] = 0
        return cls(costs)

    def restore(self, texts: pa.Array) -> list[str]:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        normalized = _normalize_and_concat(texts)
        code_points = to_code_points(normalized)
        costs = memoryview(self.costs)
        decode = cache(lambda span: viterbi(build_lattice(span), costs))
        parts, prev_end = [], 0
        for start, end in _find_ambiguous_spans(
            code_points, self._odd_doubles(code_points)
        ).tolist():
            parts += normalized[prev_end:start], decode(normalized[start:end])
            prev_end = end
        return "".join([*parts, normalized[prev_end:]]).split(_TEXT_TERMINATOR)[:-1]

    def _odd_doubles(self, code_points: np.ndarray) -> np.ndarray:
        ngrams = _encode_ngrams(code_points)
        doubled = np.flatnonzero(
            (code_points == np.roll(code_points, 1)) & (ngrams % N_SYMBOLS != _EDGE)
        )
        nearby_ngrams = ngrams.take(
            doubled[:, None] + np.arange(ORDER - 1), mode="clip"
        )
        return doubled[(self.costs[nearby_ngrams] > SURPRISAL_THRESHOLD).any(axis=1)]


def deobfuscate_texts(docs: DataFrame, model: CharNgramModel) -> DataFrame:
    """Add a ``restored`` column with the lowercase deobfuscated text, empty for null text."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def restore(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.restore(texts), pa.string())

    return docs.withColumn("restored", map_texts("text", restore, "string"))


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate ``(output, channel cost)`` arcs for each character in ``span``."""
    padded = f"  {span}  "
    is_glyph = [char.isalpha() or char in HOMOGLYPHS for char in padded]
    for i, char in enumerate(span, start=2):
        is_unusual = char != " " and not char.isalpha() and padded[i + 1].isalpha()
        arcs = [(char, UNUSUAL_SYMBOL_COST * is_unusual)]
        arcs += [(letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS.get(char, "")]
        if not is_glyph[i]:
            is_likely = not is_glyph[i - 2] and not is_glyph[i + 2]
            arcs.append(
                ("", LIKELY_DELETION_COST if is_likely else UNLIKELY_DELETION_COST)
            )
        elif char == padded[i - 1]:
            is_likely = char in (padded[i - 2], padded[i + 1])
            arcs.append(
                ("", LIKELY_DELETION_COST if is_likely else UNLIKELY_DELETION_COST)
            )
        yield arcs


def viterbi(lattice: Iterator[list[tuple[str, float]]], costs: memoryview) -> str:
    """Decode the lowest-cost path through ``lattice``, starting and ending at a word boundary."""
    states: dict[int, tuple[float, tuple | None]] = {_EDGE: (0.0, None)}
    for arcs in lattice:
        next_states: dict[int, tuple[float, tuple | None]] = {}
        for output, arc_cost in arcs:
            symbol = symbol_of(output)
            for context, (path_cost, path) in states.items():
                if output:
                    ngram = context * N_SYMBOLS + symbol
                    path_cost += costs[ngram]
                    context = ngram % _N_CONTEXTS if symbol != _EDGE else _EDGE
                if path_cost + arc_cost < next_states.get(context, (math.inf,))[0]:
                    next_states[context] = path_cost + arc_cost, (path, output)
        states = next_states
    path = states[
        min(states, key=lambda context: states[context][0] + costs[context * N_SYMBOLS])
    ][1]
    backtrace = []
    while path:
        path, output = path
        backtrace.append(output)
    return "".join(reversed(backtrace))


@cache
def symbol_of(char: str) -> int:
    """Return the language model's symbol id for a character."""
    if not char.isalpha():
        return _DIGIT if char.isdigit() else _EDGE
    if char in string.ascii_lowercase:
        return string.ascii_lowercase.index(char) + 1
    return _DIGIT + 1 + ord(char) % (N_SYMBOLS - _DIGIT - 1)


def is_alphanumeric(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters or digits."""
    return _build_lookup_tables()[0].take(code_points, mode="clip") != _EDGE


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the symbol id and character class tables for the Basic Multilingual Plane.

    Higher code points are treated as non-alphanumeric.
    """
    chars = [chr(code_point) for code_point in range(1 << 16)]
    symbols = np.array([symbol_of.__wrapped__(char) for char in chars], np.uint8)
    char_classes = np.zeros(len(chars), np.uint8)
    # Latin letters end at U+0250, where the IPA Extensions block begins.
    char_classes[[ord(char) for char in chars[:0x250] if char.isalpha()]] = _LETTER
    for members, char_class in (
        (HOMOGLYPHS, _LOOK_ALIKE),
        (FILLER_CHARS, _FILLER),
        (" ", _SPACE),
    ):
        char_classes[[ord(char) for char in members]] = char_class
    return symbols, char_classes


def _normalize_and_concat(texts: pa.Array) -> str:
    """NFKC-normalize, lowercase and concatenate ``texts``, ending each with ``_TEXT_TERMINATOR``."""
    normalized = [
        unicodedata.normalize("NFKC", text).lower() for text in texts.to_pylist()
    ]
    return _TEXT_TERMINATOR.join([*normalized, ""])


def _encode_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Encode the n-gram ending at each character as an integer, resetting at word boundaries."""
    symbols = _build_lookup_tables()[0].take(code_points, mode="clip").astype(np.uint32)
    ngrams, in_word = symbols, symbols != _EDGE
    for _ in range(ORDER - 1):
        ngrams = np.roll(ngrams * in_word, 1) * N_SYMBOLS + symbols
    return ngrams


def _find_ambiguous_spans(
    code_points: np.ndarray, extra_positions: np.ndarray | list[int]
) -> np.ndarray:
    """Return the start and end of each word or run of single letters that may be obfuscated."""
    char_classes = _build_lookup_tables()[1].take(code_points, mode="clip")
    letter = char_classes == _LETTER
    homoglyph = char_classes == _LOOK_ALIKE
    filler = char_classes == _FILLER
    glyph = letter | homoglyph
    after_glyph = np.roll(glyph, 1)
    before_glyph = np.roll(glyph, -1)
    isolated = glyph & ~after_glyph & ~before_glyph
    gap = (char_classes == _SPACE) & np.roll(isolated, 1) & np.roll(isolated, -1)
    doubled = code_points == np.roll(code_points, 1)
    ambiguous = (
        homoglyph & (np.roll(letter, 1) | np.roll(letter, -1))
        | filler & (after_glyph | np.roll(filler, 1)) & np.roll(letter, -1)
        | letter & doubled & np.roll(doubled, 1)
        | gap & np.roll(gap, 2)
    )
    ambiguous[extra_positions] = True
    in_span = glyph | filler | gap
    spans = np.flatnonzero(in_span != np.roll(in_span, 1)).reshape(-1, 2)
    span_indices = (
        np.searchsorted(spans[:, 0], np.flatnonzero(ambiguous & in_span), side="right")
        - 1
    )
    return spans[np.unique(span_indices)]


def _count_ngrams(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    code_points = to_code_points(_normalize_and_concat(block["text"])).copy()
    for start, end in _find_ambiguous_spans(code_points, []).tolist():
        code_points[start:end] = ord(" ")
    counts = np.bincount(_encode_ngrams(code_points), minlength=1)
    counts[_EDGE] = 0
    observed_ngrams = np.flatnonzero(counts)
    return {"gram": observed_ngrams, "n": counts[observed_ngrams]}
