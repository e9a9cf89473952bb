"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.scratch import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "group",
    "shard",
    "slot",
    "position",
    "count",
    "given",
    "ticket",
    "rate",
    "copies",
    "target",
    "hash",
    "text_hash",
    "fingerprint",
    "score",
    "point",
    "scope",
    "kept",
    "lines",
    "removed_lines",
    "row",
    "words",
    "license",
    "host",
    "rule",
    "features",
    "probability",
    "_group",
    "_range",
    "odd.name",
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "da", "pe", "gu")


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, optionally followed by a language and a source."""
    return table(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words grouped into sentences, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 9 == 8 else word.title() if i % 9 == 0 else word
        for i, word in enumerate(words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, and duplicate texts, rows and ids."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c", None, "web"),
        (4, "One", "en", None),
        (5, generate_text(1, 60), None, None),
        (6, generate_text(1, 60), "de", "books"),
        (7, generate_text(2, 80), "en", "web"),
        (7, generate_text(2, 80), "en", "web"),
        (8, generate_text(3, 70), "en", "web"),
        (8, generate_text(4, 70), "en", "web"),
        (None, generate_text(5, 90), "en", "web"),
        (9, "ÉTÉ İstanbul 𝒳 😀\u00a0x a\u2028b #<>\n\nSAME\nSAME\n", "fr", "Web"),
        (-3, generate_text(6, 70_000), "en", "web"),
    ]
