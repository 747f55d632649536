"""Small synthetic corpora and text helpers for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.llm.corpus import SCHEMAS
from linkloom.runtime.workspace import create_local_table
from tests.comparison import collect_rows

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row_id doc key digest rank size label score kept findings spans ids length piece start offset "
    "n_rows n_lines n_words owner toxic restored fingerprint component_id sequence_id content"
).split()
_DIGITS_TO_LETTERS = str.maketrans("0123456789", "àèìòùáéíóú")


def random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows(first_id: int = 9000) -> Rows:
    """Return rows covering common edge cases.

    Includes null, empty, blank and very long texts, duplicate rows, and duplicate, null and
    extreme IDs.
    """
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c"),
        (
            first_id + 3,
            random_text(100_000, seed=900, vocabulary=10**6).translate(
                _DIGITS_TO_LETTERS
            ),
        ),
        (first_id + 4, "Ünï cödé 😀 \x00 İ   end"),
        *[(first_id + 5, random_text(60, seed=901))] * 2,
        (first_id + 5, random_text(60, seed=902)),
        (None, random_text(60, seed=901)),
        *[(None, random_text(60, seed=903))] * 2,
        (None, None),
        (-(2**63), "smallest id"),
        (2**63 - 1, "largest id"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples.

    The remaining fields are null. ``CONFLICTING_COLUMNS`` are added to expose name collisions.
    """
    padded_rows = [
        (doc_id, text, None, next(iter(source), None), None)
        for doc_id, text, *source in rows
    ]
    df = create_local_table(spark, padded_rows, SCHEMAS["documents"])
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(collect_rows(df.select(*columns)))
