"""Tests for semi- and anti-joining documents by key, with and without broadcasting the keys."""

import pytest

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import row_multiset
from tillbook.llm import bloom, rows
from tillbook.session import overridden


@pytest.fixture
def no_broadcast_of_keys(spark, monkeypatch):
    monkeypatch.setattr(rows, "broadcast_if_small", lambda df: df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("word_bits", [None, 1, 21])
def test_semi_and_anti_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, request, monkeypatch, word_bits
):
    if word_bits:
        request.getfixturevalue("no_broadcast_of_keys")
        monkeypatch.setattr(bloom, "_WORD_BITS", word_bits)
    input_rows = (
        edge_case_rows()
        + [(None, None, "en", "web")]
        + [(100 + i, f"text {i % 50}", "en", "web") for i in range(300)]
    )
    docs = with_conflicting_columns(documents(spark, input_rows))
    key_rows = input_rows[::2]
    keys = documents(spark, key_rows).select(*rows.document_key())
    for filter_fn, keeps_matches in ((rows.only, True), (rows.without, False)):
        expected = documents(
            spark, [row for row in input_rows if (row in key_rows) == keeps_matches]
        )
        assert row_multiset(filter_fn(docs, keys)) == row_multiset(
            with_conflicting_columns(expected)
        )


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle_join(
    spark, monkeypatch, no_broadcast_of_keys
):
    original_join, input_counts = rows.join_back, []
    monkeypatch.setattr(
        rows,
        "join_back",
        lambda left, *args: input_counts.append(left.count())
        or original_join(left, *args),
    )
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    assert (
        rows.without(
            docs, docs.where("doc_id < 10000").select(*rows.document_key())
        ).count()
        == 190_000
    )
    assert 10_000 <= input_counts[0] < 10_100


def test_empty_keys_match_no_rows(spark, no_broadcast_of_keys):
    docs = documents(spark, edge_case_rows())
    keys = documents(spark, []).select(*rows.document_key())
    assert (
        row_multiset(rows.without(docs, keys)) == row_multiset(docs)
        and rows.only(docs, keys).isEmpty()
    )
