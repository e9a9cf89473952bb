"""Joining very many hashes, of which few match, without shuffling them all. Built-in functions only."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import broadcast_if_small

# The filter has at most 2**21 words of 64 bits, however many keys there are. Of ten million, it passes 1% of the rest.
_WORD_BITS = 21
_BITS_PER_KEY = 4


def bloom_join(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The inner join on a 64-bit hash. If ``stored`` is too large to broadcast, a Bloom filter of its keys is instead.

    That loses no match, and only the rows that pass it are shuffled.
    """
    marked = broadcast_if_small(stored)
    return (bloom_filter_rows(rows, stored, key) if marked is stored else rows).join(
        marked, key
    )


def bloom_filter_rows(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """All rows whose hash is in ``stored``, and a few others."""
    return bloom_split(rows, stored, key)[0]


def bloom_split(
    rows: DataFrame, stored: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash may be in ``stored``, and the rest. A key's bits share one word, for a single lookup."""
    word = F.shiftrightunsigned(key, 64 - _WORD_BITS).alias("bloom_word")
    places = [
        F.shiftright(key, 6 * number).bitwiseAND(63).cast("int")
        for number in range(_BITS_PER_KEY)
    ]
    single = [
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    ]
    bits = reduce(lambda one, other: one.bitwiseOR(other), single)
    words = F.broadcast(stored.groupBy(word).agg(F.bit_or(bits).alias("bloom_bits")))
    looked_up = rows.select("*", word).join(words, "bloom_word", "left")
    passes = F.col("bloom_bits").bitwiseAND(bits) == bits
    flagged = looked_up.where(passes)
    rest = looked_up.where(~passes.eqNullSafe(True))
    return flagged.select(*rows.columns), rest.select(*rows.columns)
