"""Tree aggregation for summing large integer vectors, one per task.

Vectors are shuffled as sparse blocks, with nonzero values stored in the narrowest dtype that fits. The fan-in caps how
many copies of a block a task reads, regardless of the number of senders. Integer sums are exact, so the result does not
depend on the shape of the tree.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "sender long, block long, filled binary, kind string, cells binary"

_CELLS_PER_BLOCK = 8192


def split_into_blocks(vector: np.ndarray, sender_id: int) -> Iterator[pa.RecordBatch]:
    """Split one sender's vector into record batches matching ``BLOCK_SCHEMA``."""
    for block_id, start in enumerate(range(0, len(vector), _CELLS_PER_BLOCK)):
        yield _pack_block(sender_id, block_id, vector[start : start + _CELLS_PER_BLOCK])


def sum_blocks(
    blocks: DataFrame, n_senders: int, size: int, fan_in: int = 64
) -> np.ndarray:
    """Sum vectors of length ``size`` into a float32 array. Sender ids are 0-based, and a sender may emit no blocks."""
    n_blocks = -(-size // _CELLS_PER_BLOCK)
    while n_senders > 1:
        rekeyed_df = blocks.withColumn("sender", F.floor(F.col("sender") / fan_in))
        partition_id = ((F.col("sender") * n_blocks + F.col("block")) % n_senders).cast(
            "int"
        )
        sorted_df = rekeyed_df.repartitionById(
            n_senders, partition_id
        ).sortWithinPartitions("sender", "block")
        blocks = sorted_df.mapInArrow(_sum_sorted_blocks, BLOCK_SCHEMA)
        n_senders = -(-n_senders // fan_in)
    total = np.zeros((n_blocks, _CELLS_PER_BLOCK), np.float32)
    for _, block_id, values in _unpack_blocks(blocks.toArrow().to_batches()):
        total[block_id] = values
    return total.ravel()[:size]


def _sum_sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, group in groupby(_unpack_blocks(batches), itemgetter(0, 1)):
        yield _pack_block(*key, sum(values for *_, values in group))


def _pack_block(sender_id: int, block_id: int, values: np.ndarray) -> pa.RecordBatch:
    is_nonzero = values != 0
    dtype = np.min_scalar_type(-np.abs(values).max() - 1)
    row = (
        sender_id,
        block_id,
        np.packbits(is_nonzero).tobytes(),
        dtype.str,
        values[is_nonzero].astype(dtype).tobytes(),
    )
    return pa.record_batch(
        [[field] for field in row], names=["sender", "block", "filled", "kind", "cells"]
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            sender_id, block_id, bitmap, dtype, buffer = (
                field.as_py() for field in row
            )
            values = np.zeros(_CELLS_PER_BLOCK, np.int64)
            nonzero_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
            )
            values[nonzero_indices] = np.frombuffer(buffer, dtype)
            yield sender_id, block_id, values
