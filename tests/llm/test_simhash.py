"""Tests for SimHash fingerprints against Spark's xxhash64, and the byte index against all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset, read_rows, collect_tuples
from tillbook.llm import simhash
from tillbook.session import overridden

_UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def is_within_hamming_distance(left, right, max_distance=4):
    return ((left ^ right) & _UINT64_MASK).bit_count() <= max_distance


def test_single_shingle_fingerprint_equals_xxhash64(spark):
    df = table(spark, [("Ab  É\tc",)], "text string")
    actual, expected = df.select(
        simhash.simhash(F.col("text")), F.xxhash64(F.lit("ab É c"))
    ).first()
    assert actual == expected


@pytest.mark.parametrize(
    "distance, key_bytes, block_size",
    [(4, 3, 2048), (4, 1, 64), (4, 4, 32), (7, 3, 2048), (0, 3, 64)],
)
def test_index_finds_same_components_as_all_pairs_comparison(
    spark, distance, key_bytes, block_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in centres * 6
    ]
    dense_cluster = [
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(14), rng.randint(1, 7)))
        for _ in range(600)
    ]
    values = sorted({value - 2**63 for value in neighbours + dense_cluster})
    df = table(spark, [(value,) for value in values], "fingerprint long")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        edges = collect_tuples(
            simhash.link_fingerprints(df, distance, key_bytes, block_size)
        )
    close_pairs = [
        pair
        for pair in combinations(values, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    components = simhash.find_near_duplicates(docs)
    fingerprints = [
        (doc_id, value & _UINT64_MASK)
        for doc_id, value in collect_tuples(components, "doc_id", "fingerprint")
    ]
    assert sorted(fingerprints, key=str) == sorted(
        [(row[0], reference_simhash(row[1])) for row in rows], key=str
    )
    assert dict(collect_tuples(components, "doc_id", "component_id")) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        None: None,
        9: 9,
        -3: -3,
    }
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated, "doc_id") == {
        (doc_id,): 1 for doc_id in (1, 4, 5, 7, None, 9, -3)
    } | {(8,): 2}


def test_drops_near_duplicate_of_long_text_and_keeps_distinct_texts(spark):
    docs = documents(
        spark,
        [
            (5, generate_text(1, 3000)),
            (2, generate_text(1, 3000) + " more"),
            (9, generate_text(2, 3000)),
        ],
    )
    assert sorted(collect_tuples(simhash.drop_near_duplicates(docs), "doc_id")) == [
        (2,),
        (9,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    hashes = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(small_dir, "documents")
    }
    roots = reference_connected_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if is_within_hamming_distance(hashes[a], hashes[b])
        ],
    )
    expected = {
        (doc_id, f"{value:016x}", roots[doc_id]) for doc_id, value in hashes.items()
    }
    assert set(collect_tuples(simhash.simhash_components(spark, small_dir))) == expected
