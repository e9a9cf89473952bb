"""Deterministic random values derived from a key, unaffected by partitioning or task retries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.literals import typed_literal

_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class RowRandom:
    """Per-row random value generator. Values drawn with different salts are independent."""

    key: Sequence[Column]

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(*self.key, F.lit(salt))

    def integer(self, salt: str, low: int, high: Column | int) -> Column:
        """Return a random integer from ``low`` to ``high`` inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.integer(salt, 1, _RESOLUTION) <= round(probability * _RESOLUTION)

    def pick(self, salt: str, options: Column | Sequence[str]) -> Column:
        """Return a random element of an array column or list; an option listed twice is twice as likely."""
        array = options if isinstance(options, Column) else typed_literal(options)
        return F.get(array, self.integer(salt, 0, F.size(array) - 1).cast("int"))

    def uuid(self, salt: str) -> Column:
        """Return a version 4 UUID."""
        digest = F.md5(F.concat_ws(":", *self.key, F.lit(salt)))
        version = F.concat(F.lit("4"), digest.substr(14, 3))
        variant = F.concat(F.lit("a"), digest.substr(18, 3))
        return F.concat_ws(
            "-",
            digest.substr(1, 8),
            digest.substr(9, 4),
            version,
            variant,
            digest.substr(21, 12),
        )
