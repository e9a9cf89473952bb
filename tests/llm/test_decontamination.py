"""Test sketch-based contamination detection against exact containment for every document-item pair."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    row_multiset,
    executed_plan,
    collect_tuples,
)
from tillbook.llm import bloom
from tillbook.llm.decontamination import (
    benchmark_leaks,
    drop_contaminated,
    find_contamination,
)
from tillbook.sql_definitions import load_sql_definition

ITEMS_SCHEMA = "item_id long, text string"


def shingle_set(text, width):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize(
    ("threshold", "broadcasts"), [(0.8, True), (0.5, True), (1.0, True), (0.8, False)]
)
def test_finds_exactly_the_partial_overlaps_at_or_above_threshold(
    spark, monkeypatch, threshold, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(bloom, "broadcast_if_small", lambda df: df)
    rng = random.Random(1)
    boilerplate = "which of the following is true of"
    items = [
        (i, f"{boilerplate} {generate_text(i, length)}")
        for i, length in enumerate((3, 7, 12, 13, 29, 30, 61, 200))
    ]
    docs = []
    for doc_id in range(160):
        words = rng.choice(items)[1].split()
        excerpt = words[rng.randint(0, len(words) // 3) :]
        if doc_id % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        docs.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, rng.choice((0, 50, 2000)))}\n{' '.join(excerpt).upper()}, {boilerplate}",
            )
        )
    expected = set()
    for doc_id, text in docs:
        doc_shingles = shingle_set(text, 5)
        for item_id, item in items:
            item_shingles = shingle_set(item, 5)
            if (
                len(item_shingles & doc_shingles)
                >= threshold * len(item_shingles) - 1e-9
            ):
                expected.add(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles),
                    )
                )
    matches_df = find_contamination(
        documents(spark, docs), table(spark, items, ITEMS_SCHEMA), threshold
    )
    assert sorted(
        collect_tuples(
            matches_df, "doc_id", "item_id", "item_shingles", "shared_shingles"
        )
    ) == sorted(expected)
    assert 0 < len(expected) < len(docs) * len(items)
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoopJoin", executed_plan(matches_df)
    )


def test_handles_edge_case_rows_and_conflicting_columns_in_both_inputs(spark):
    long_text_suffix = " ".join(generate_text(6, 70_000).split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (4, "b same SAME"),
        (5, generate_text(2, 30)),
        (5, generate_text(2, 30)),
        (None, generate_text(5, 20)),
        (6, long_text_suffix),
        (7, generate_text(4, 25)),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    assert row_multiset(
        find_contamination(docs, benchmark_df), "doc_id", "item_id"
    ) == dict.fromkeys([(4, 3), (9, 4), (7, 5), (None, None), (-3, 6), (8, 7)], 1)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sorted(collect_tuples(clean_df, "doc_id")) == [
        (doc_id,) for doc_id in (1, 2, 3, 5, 6, 8)
    ]
    assert drop_contaminated(docs, benchmark_df, min_words=3).count() == 7


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "_WORD_BITS", 10)
    df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS hash")
    filtered_df = bloom.bloom_filter_rows(
        df, df.where("id < 4900").select("hash"), "hash"
    )
    assert (
        filtered_df.where("id < 4900").count() == 4900
        and filtered_df.count() < 4900 + 0.012 * 200_000
    )


def test_finds_no_contamination_when_either_input_is_empty(spark):
    docs = documents(spark, [(1, generate_text(1, 30))])
    items = table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), items).collect() == []
    assert drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count() == 1


def test_benchmark_leaks_match_sql_definition(spark, small_dir):
    leaks = benchmark_leaks(spark, small_dir)
    assert_matches_sql(leaks, small_dir, load_sql_definition(benchmark_leaks))
    assert not leaks.isEmpty()
