"""Column expressions for titles, anchor text and report lines."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def tokenize_title(title: Column) -> Column:
    """Split a title into distinct tokens, with A-Z lowercased.

    A token is a maximal run of ASCII letters, digits and non-ASCII characters.
    """
    token_pattern = lit(r"[a-z0-9\x{80}-\x{10FFFF}]++")
    return array_distinct(regexp_extract_all(ascii_lower(title), token_pattern, 0))


def normalize_anchor_text(anchor: Column) -> Column:
    """Lowercase A-Z, collapse each run of whitespace to a single space, and trim."""
    return trim(regexp_replace(ascii_lower(anchor), r"[\x00-\x20]++", " "))


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR or LF with a space. Null becomes an empty string."""
    return translate(coalesce(text, lit("")), "\r\n", "  ")


def format_report_line(title: Column, rank: Column) -> Column:
    """Format an unescaped ``(title,rank)`` line, such as ``(Harbor,7.90436105E-4)``."""
    title_text = coalesce(title, lit(""))
    return concat(lit("("), title_text, lit(","), rank.cast("string"), lit(")"))


def parse_report_line(line: Column) -> list[Column]:
    """Parse a report line into ``title`` and ``rank``, splitting on the last comma."""
    pattern = r"(?s)\A\((.*),([^,]*)\)\z"
    return [
        regexp_extract(line, pattern, 1).alias("title"),
        regexp_extract(line, pattern, 2).cast("double").alias("rank"),
    ]
