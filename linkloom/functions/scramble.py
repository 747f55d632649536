"""An invertible pseudo-random permutation of the 64-bit integers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftleft, shiftrightunsigned, xxhash64

_LOW_32_BITS_MASK = 2**32 - 1
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class IdPermutation:
    """Map each id to a unique pseudo-random label determined by ``seed``.

    If set, the id ``lowest`` maps to the minimum label. Uses a two-round Feistel network: each half
    of the id is XORed with a hash of the other, and running the rounds in reverse inverts it.
    """

    seed: int
    lowest: int | None = None

    def label(self, page_id: Column) -> Column:
        """Map a page id to its label."""
        return self._flip_high(self._flip_low(page_id)).bitwiseXOR(self._offset())

    def page(self, label: Column) -> Column:
        """Map a label back to its page id."""
        return self._flip_low(self._flip_high(label.bitwiseXOR(self._offset())))

    def _flip_low(self, value: Column) -> Column:
        round_hash = xxhash64(shiftrightunsigned(value, 32), lit(self.seed))
        return value.bitwiseXOR(round_hash.bitwiseAND(_LOW_32_BITS_MASK))

    def _flip_high(self, value: Column) -> Column:
        round_hash = xxhash64(lit(self.seed), value.bitwiseAND(_LOW_32_BITS_MASK))
        return value.bitwiseXOR(shiftleft(round_hash, 32))

    def _offset(self) -> Column:
        if self.lowest is None:
            return lit(0).cast("bigint")
        raw_label = self._flip_high(self._flip_low(lit(self.lowest).cast("bigint")))
        return raw_label.bitwiseXOR(lit(_MIN_LONG))
