"""Best-fit bin packing of documents into shards, keeping each group in a single shard."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.hashing import fingerprint
from tillbook.llm.best_fit import BinAssignment, best_fit_decreasing, balanced_capacity
from tillbook.llm.rows import unpack_columns, pack_columns
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.operators.ranking import with_row_number, with_running_totals
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

RECORD_OVERHEAD = 16

# Skew threshold: a row with more duplicates than this is spread across tasks. Does not affect shards or slot ranges.
_DUPLICATES_PER_TASK = 10_000


def stored_bytes() -> Column:
    """Return a document's storage size: the UTF-8 byte length of its text (0 if null) plus the record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def pack_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
    size_bits: int = 13,
) -> DataFrame:
    """Add contiguous, 0-based ``shard`` and ``slot`` columns. Each ``group`` gets adjacent slots in one shard.

    Pass ``capacity`` to use as few shards of that size as best-fit-decreasing allows, or ``shards`` to balance rows
    across that many. By default, rows are sized by ``stored_bytes`` and grouped by identical text. Only a histogram of
    group sizes is collected to the driver; groups are assigned to shards by their rank in the packing order. Histogram
    sizes are rounded up to ``size_bits`` significant bits: 13 bits add under 0.03% and leave fewer than 220,000
    distinct values, while 63 bits keep exact sizes.

    An oversized group gets its own shard, and trailing shards stay empty if there are fewer groups than ``shards``.
    Null is treated as a regular group, a null size counts as 0, and ties are broken by group, then ``doc_id``. Every
    duplicate row gets its own slot. Existing ``shard`` and ``slot`` columns are overwritten. Empty input returns an
    empty DataFrame.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    size = stored_bytes() if size is None else size
    group = fingerprint("text") if group is None else group
    df = pack_columns(
        docs,
        group.alias("group"),
        F.col("doc_id"),
        F.coalesce(size, F.lit(0)).alias("size"),
    )
    members = materialize(
        df.groupBy("group", "doc_id").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    assigned = join_back(
        members,
        _assign_groups_to_shards(members, capacity, shards, size_bits),
        ["group"],
    )
    running_totals = with_running_totals(
        assigned, ["group", "doc_id"], {"rows": F.col("rows")}, within=["shard"]
    )
    join_key = fingerprint("group", "doc_id").alias("member")
    slots = running_totals.select(
        join_key, "rows", "shard", (F.col("rows_so_far") - F.col("rows")).alias("slot")
    )
    df = df.select("given", "size", join_key)
    max_duplicates = members.agg(F.max("rows")).first()[0] or 1
    if max_duplicates <= _DUPLICATES_PER_TASK:
        return _assign_slots_by_key(df, slots, has_repeats=max_duplicates > 1)
    skewed_slots = broadcast_if_small(
        materialize(slots.where(F.col("rows") > _DUPLICATES_PER_TASK))
    )
    non_skewed_df = df.join(skewed_slots, "member", "left_anti")
    return _assign_slots_by_key(non_skewed_df, slots, has_repeats=True).union(
        _assign_slots_by_range(df, skewed_slots)
    )


def write_shards(packed: DataFrame, path: str) -> None:
    """Write packed rows to a new directory partitioned by ``shard``. Files sorted by name are in slot order."""
    sorted_df = packed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_slots_by_key(
    df: DataFrame, slots: DataFrame, has_repeats: bool
) -> DataFrame:
    """Assign slots, joining and numbering duplicates on the same non-null key so rows are shuffled only once."""
    packed = df.join(slots.hint("merge"), "member")
    if has_repeats:
        slot_offset = (
            F.row_number().over(Window.partitionBy("member").orderBy("size")) - 1
        )
        packed = packed.withColumn("slot", F.col("slot") + slot_offset)
    return unpack_columns(packed, "shard", "slot")


def _assign_slots_by_range(df: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign slots for skewed keys, materializing a unique row id so range partitions are stable across retries."""
    indexed_df = materialize(
        df.join(slots, "member").withColumn("row", F.monotonically_increasing_id())
    )
    packed = with_row_number(indexed_df, ["size", "row"], within=["member"])
    return unpack_columns(
        packed.withColumn("slot", F.col("slot") + F.col("position") - 1),
        "shard",
        "slot",
    )


def _assign_groups_to_shards(
    members: DataFrame, capacity: int | None, shards: int | None, size_bits: int
) -> DataFrame:
    group_sizes = members.groupBy("group").agg(
        F.greatest(F.sum("size"), F.lit(1)).cast("long").alias("size")
    )
    groups = materialize(
        group_sizes.withColumn("size", _round_up_size(F.col("size"), size_bits))
    )
    histogram = [tuple(row) for row in groups.groupBy("size").count().collect()]
    assignments = best_fit_decreasing(
        histogram, capacity or balanced_capacity(histogram, shards), shards
    )
    ranked = with_row_number(groups, [F.desc("size"), "group"])
    return materialize(
        ranked.select(
            "group", _shard_for_position(F.col("position"), assignments).alias("shard")
        )
    )


def _round_up_size(size: Column, bits: int) -> Column:
    step = F.pow(2, F.greatest(F.length(F.bin(size)) - bits, F.lit(0))).cast("long")
    return size + F.pmod(-size, step)


def _shard_for_position(position: Column, assignments: list[BinAssignment]) -> Column:
    """Look up a group's shard by its 1-based position. There is one assignment per size, plus a few per shard."""
    shard_ids = np.array([assignment.number for assignment in assignments], np.int32)
    end_positions = np.cumsum(
        [assignment.items for assignment in assignments], dtype=np.int64
    )

    @F.pandas_udf("int")
    def lookup_shard(positions: pd.Series) -> pd.Series:
        return pd.Series(
            shard_ids[np.searchsorted(end_positions, positions.to_numpy())]
        )

    return lookup_shard(position)


def best_fit_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a slot in one of ``shards`` size-balanced shards, co-locating identical texts."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_bytes().alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        fingerprint("text").alias("digest"),
    )
    packed = pack_shards(
        materialize(doc_metadata),
        shards=shards,
        size=F.col("size"),
        group=F.col("digest"),
    )
    return packed.select(
        "doc_id",
        "size",
        F.coalesce("text_crc32", F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
