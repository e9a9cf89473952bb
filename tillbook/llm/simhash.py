"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes, so each one is indexed by its
bytes and their positions. A single-byte posting list would hold 1/256 of the corpus, so lists are intersected up
front: each key combines several positional bytes, with enough combinations that no such pair is missed. Within a
posting list, the Hamming distance is computed only for candidate pairs that share at least ``8 - d`` bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.rows import (
    DOCUMENT_KEY,
    unpack_columns,
    document_key,
    pack_columns,
    without,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_back
from tillbook.session import get_task_count
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 65_536
_LENGTH_SAMPLE_STEP = 64


def simhash(text: Column, width: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of the XXH64 hashes of its ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle. Null text and text with
    no words hash to 0.
    """

    @F.pandas_udf("long")
    def compute_fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_fingerprint(encoded or b"", width) for encoded in texts],
            dtype=np.int64,
        )

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(encoded: bytes, width: int) -> int:
    words = encoded.lower().split()
    shingles = zip(
        *[islice(words, start, None) for start in range(min(width, len(words)))]
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        total += len(chunk)
    return np.packbits(2 * bit_counts > total).view(np.int64)[0]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int = 3,
    block_size: int = 2048,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect near-duplicates among distinct ``fingerprint`` values.

    Each posting list emits a spanning forest, which has the same connectivity as all its pairs within ``max_distance``.
    Lists longer than ``block_size`` are split into blocks, and each pair of blocks is compared in its own task.
    ``key_bytes`` trades index size against list length: 3 suits tens of billions of fingerprints. Neither
    ``block_size`` nor ``key_bytes`` affects the connected components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Fingerprints are sure to share a byte only at distances from 0 to 7."
        )
    masks = _key_masks(min(key_bytes, _FINGERPRINT_BYTES - max_distance), max_distance)
    sample = fingerprints.where(
        F.pmod(F.xxhash64("fingerprint"), _LENGTH_SAMPLE_STEP) == 0
    )
    n_blocks = F.ceil(F.count("*") * _LENGTH_SAMPLE_STEP / block_size).alias("blocks")
    skewed_lists = materialize(
        _build_postings(sample, masks)
        .groupBy("list")
        .agg(n_blocks)
        .where(F.col("blocks") > 1)
    )
    index_df = join_back(
        _build_postings(fingerprints, masks), skewed_lists, ["list"], "left"
    ).fillna(1, ["blocks"])
    block_pairs = index_df.select(
        "list",
        "fingerprint",
        F.pmod(F.hash("fingerprint"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    block_pair_key = F.xxhash64(
        "list", F.least("block", "partner"), F.greatest("block", "partner")
    )
    postings = block_pairs.select(block_pair_key.alias("list"), "fingerprint")
    sorted_df = postings.repartition(
        get_task_count(fingerprints.sparkSession), "list"
    ).sortWithinPartitions("list")
    return sorted_df.mapInArrow(
        partial(_link_sorted_lists, max_distance=max_distance), "one long, other long"
    )


def _key_masks(key_bytes: int, max_distance: int) -> list[int]:
    """Build a bitmask for each combination of byte positions used as an index key.

    A near-duplicate pair always shares ``key_bytes`` of its first ``key_bytes + max_distance`` bytes.
    """
    return [
        int.from_bytes(
            bytes(0xFF * (pos in positions) for pos in range(_FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for positions in combinations(range(key_bytes + max_distance), key_bytes)
    ]


def _build_postings(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return masked.select(key.alias("list"), "fingerprint")


def _link_sorted_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for sorted posting lists. Lists can span batches, so each batch's last list is carried over."""
    list_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        list_ids = np.append(list_ids, batch["list"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_list_start = np.searchsorted(list_ids, list_ids[-1])
        yield _find_spanning_edges(
            list_ids[:last_list_start], fingerprints[:last_list_start], max_distance
        )
        list_ids = list_ids[last_list_start:]
        fingerprints = fingerprints[last_list_start:]
    yield _find_spanning_edges(list_ids, fingerprints, max_distance)


def _find_spanning_edges(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing entries at increasing offsets, vectorized across all posting lists."""
    roots = np.arange(len(list_ids))
    indices = np.arange(len(list_ids))
    max_offsets = np.searchsorted(list_ids, list_ids, "right") - indices - 1
    for offset in count(1):
        indices = indices[max_offsets[indices] >= offset]
        if not len(indices):
            break
        diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_sets(roots, matches, matches + offset)
    has_parent = roots != np.arange(len(list_ids))
    return pa.record_batch(
        {"one": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. Path compression keeps ``roots`` pointing at each set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_near_duplicates(
    docs: DataFrame, width: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and whether it ``is_first`` in its component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Fingerprints are deduplicated before the search.

    Null, empty and blank texts all have fingerprint 0, and long texts are not truncated. ``component_id`` is null only
    if every id in the component is null, and ties on id are broken by text hash. Duplicate rows get identical results.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    hashed = materialize(
        docs.select(*document_key(), simhash(F.col("text"), width).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    distinct_hashes = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_hashes.select("fingerprint"), max_distance)
    )
    nodes = join_back(
        distinct_hashes,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    nodes = materialize(nodes.withColumn("root", F.coalesce("root", "fingerprint")))
    first_docs = join_back(
        nodes.drop("first"),
        nodes.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    component_cols = [
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    ]
    return join_back(hashed, first_docs, ["fingerprint"]).select(
        *DOCUMENT_KEY, "fingerprint", *component_cols
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Exact duplicates of it are dropped too."""
    components = materialize(find_near_duplicates(docs, width, max_distance))
    first_docs = without(docs, components.where(~F.col("is_first")))
    if (
        components.where("is_first")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return first_docs
    return unpack_columns(
        pack_columns(first_docs, *document_key()).dropDuplicates(DOCUMENT_KEY)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its component, linking at Hamming distance <= 4."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
