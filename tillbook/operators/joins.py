"""Helpers for joining per-key aggregates back onto rows whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def join_back(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary``, which has one row per key, onto ``rows`` using null-safe equality.

    Adaptive query execution broadcasts the summary if it is small at runtime. Otherwise it splits skewed partitions
    across tasks, but only if each side reads directly from its own shuffle, which a summary just grouped by the join
    keys does not. Null-safe keys are partitioned differently, which forces that shuffle.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = 2**26
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within both limits; otherwise return it unchanged.

    ``max_bytes`` limits the uncompressed size of string, binary and nested values, which can far exceed the file size.
    """
    column_sizes = [
        size for field in df.schema if (size := _unbounded_size(field)) is not None
    ]
    row_count, size = df.agg(
        F.count("*"), F.sum(sum(column_sizes, F.lit(0).cast("long")))
    ).first()
    return F.broadcast(df) if row_count <= max_rows and (size or 0) <= max_bytes else df


def _unbounded_size(field: StructField) -> Column | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return None
