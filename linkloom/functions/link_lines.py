"""Parse and validate link lines of the form ``source: target target ...``.

Whitespace is any character up to U+0020 and an id is 1 to 18 ASCII digits. A valid line has one id
before its first colon, followed by zero or more whitespace-separated ids up to a second colon or
the end of the line. Anything after a second colon is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_WHITESPACE_PATTERN = r"[\x00-\x20]*+"
_ID_PATTERN = r"[0-9]{1,18}+(?![0-9])"
_SOURCE_PATTERN = rf"\A{_WHITESPACE_PATTERN}({_ID_PATTERN}){_WHITESPACE_PATTERN}:"
_VALID_LINE_PATTERN = rf"{_SOURCE_PATTERN}{_WHITESPACE_PATTERN}(?:{_ID_PATTERN}{_WHITESPACE_PATTERN})*+(?::|\z)"


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return line.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def is_valid(line: Column) -> Column:
    """Return whether the line matches the link line format."""
    return line.rlike(_VALID_LINE_PATTERN)


def is_malformed(line: Column) -> Column:
    """Return whether the line is neither valid nor blank."""
    return ~is_valid(line) & ~is_blank(line)


def get_invalid_reason(line: Column) -> Column:
    """Return why a line is invalid (blank, no_colon, bad_source, bad_target), or null if valid."""
    return when(
        ~is_valid(line),
        when(is_blank(line), "blank")
        .when(~line.contains(":"), "no_colon")
        .when(~line.rlike(_SOURCE_PATTERN), "bad_source")
        .otherwise("bad_target"),
    )


def has_second_colon(line: Column) -> Column:
    """Return whether the line has a second colon, after which its content is ignored."""
    return line.rlike(r"\A[^:]*+:[^:]*+:")


def parse_source_id(line: Column) -> Column:
    """Extract the source id from a valid line."""
    return regexp_extract(line, _SOURCE_PATTERN, 1).try_cast("bigint")


def targets(line: Column) -> Column:
    """Extract the target ids from a valid line, preserving order and duplicates."""
    targets_text = substring_index(substring_index(line, ":", 2), ":", -1)
    return regexp_extract_all(targets_text, lit("[0-9]++"), 0).try_cast("array<bigint>")
