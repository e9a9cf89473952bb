"""Document keys, and helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bloom import bloom_split
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.sources.scratch import materialize

# The text hash distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` expressions for a DataFrame with ``doc_id`` and ``text`` columns."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def pack_columns(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``given`` struct alongside ``extra_cols`` to avoid name collisions."""
    return rows.select(F.struct(F.col("*")).alias("given"), *extra_cols)


def unpack_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``given`` struct and append ``extra_cols``, which replace any columns of the same name."""
    names = [
        name
        for name in rows.schema["given"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *[F.col("given")[name].alias(name) for name in names], *extra_cols
    )


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``unwanted``, unchanged (anti join)."""
    return _filter_by_key(docs, unwanted, "left_anti")


def only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is in ``wanted``, unchanged (semi join)."""
    return _filter_by_key(docs, wanted, "left_semi")


def _filter_by_key(docs: DataFrame, filter_keys: DataFrame, how: str) -> DataFrame:
    """Filter by key. If the keys are too large to broadcast, broadcast a Bloom filter and shuffle only its matches."""
    keys = materialize(filter_keys.select(*DOCUMENT_KEY).distinct())
    rows = pack_columns(docs, *document_key())
    if (broadcast_keys := broadcast_if_small(keys)) is not keys:
        return unpack_columns(join_back(rows, broadcast_keys, DOCUMENT_KEY, how))
    key_hash = F.xxhash64(*DOCUMENT_KEY).alias("key_hash")
    candidates, unmatched = bloom_split(
        rows.select("*", key_hash), keys.select(key_hash), "key_hash"
    )
    filtered = join_back(candidates, keys, DOCUMENT_KEY, how)
    return unpack_columns(filtered.union(unmatched) if how == "left_anti" else filtered)
