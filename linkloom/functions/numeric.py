"""Column expressions for rank ordering and deterministic pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log10,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

SIGNIFICANT_DIGITS = 9


def rounded_sort_key(column: str) -> Column:
    """Return an integer sort key for a positive value rounded to nine significant digits.

    Mathematically equal floating-point sums can differ in their last bits depending on summation
    order; this key makes them tie. Zero maps to null, which sorts lowest.
    """
    exponent = floor(log10(column))
    scale = 10 ** (SIGNIFICANT_DIGITS - 1)
    mantissa = floor(try_divide(col(column), F.pow(lit(10.0), exponent)) * scale + 0.5)
    return exponent * (9 * scale) + mantissa


def ranking_order(
    value_col: str = "rank", tie_break_col: str = "page_id"
) -> list[Column]:
    """Return the ranking order: rounded ``value_col`` descending, ``tie_break_col`` ascending."""
    return [rounded_sort_key(value_col).desc(), col(tie_break_col).asc()]


def hashed_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), which is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def or_zero(column: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return coalesce(column, lit(0))
