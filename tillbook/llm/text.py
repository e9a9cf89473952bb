"""Column expressions for tokenization and shingling. Null text is treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, for comparing texts regardless of punctuation."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def lines(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Otherwise the optimizer may inline it into a higher-order function's lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive items, in order. Shorter arrays yield no windows."""

    def build_windows(arr: Column) -> Column:
        heads = F.slice(arr, 1, F.greatest(F.size(arr) - (width - 1), F.lit(0)))
        return F.transform(
            heads,
            lambda head, i: combine(
                head, *[arr[i + offset] for offset in range(1, width)]
            ),
        )

    return bind(items, build_windows)


def shingles(items: Column, width: int) -> Column:
    """Build space-separated shingles of ``width`` consecutive words."""
    return sliding_windows(items, width, lambda *window: F.concat_ws(" ", *window))


def shingle_hashes(items: Column, width: int) -> Column:
    """Compute a 64-bit hash of each ``width``-word shingle, equal to ``xxhash64`` of its words as an array."""
    return sliding_windows(items, width, F.xxhash64)
