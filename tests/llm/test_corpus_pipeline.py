"""Test each corpus pipeline stage on injected bad documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset, collect_tuples
from tillbook.sources.scratch import materialize


@pytest.fixture
def data_dir(spark, tmp_path):
    table(
        spark, [(1, generate_text(900, 25))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def run_stages(spark, docs, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return outputs


def test_drops_bad_documents_at_expected_stage_and_keeps_clean_ones(spark, data_dir):
    clean_rows = [
        (i, generate_text(i, 100 + i), "en", "abc"[i % 3]) for i in range(150)
    ]
    # The low-quality texts and the benchmark leak are synthetic.
    bad_rows = [
        (200, "too short", "en", "a"),
        (201, generate_text(201, 200).upper().replace(" ", "!! "), "en", "a"),
        (202, clean_rows[7][1], "en", "b"),
        (203, clean_rows[8][1].replace(" ", "  "), "en", "c"),
        (
            204,
            f"{generate_text(204, 300)} {generate_text(900, 25)} {generate_text(205, 300)}",
            "en",
            "a",
        ),
    ]
    docs = documents(spark, clean_rows + bad_rows)
    outputs = run_stages(spark, docs, data_dir)
    remaining_bad_ids = [
        {doc_id for (doc_id,) in collect_tuples(df, "doc_id")} - {*range(150)}
        for df in outputs.values()
    ]
    assert remaining_bad_ids == [{202, 203, 204}, {204}, set(), set(), set()]
    assert row_multiset(outputs["decontamination"]) == Counter(clean_rows)
    assert all(df.columns == docs.columns for df in list(outputs.values())[:-1])
    mixed_word_count = sum(
        len(text.split())
        for (text,) in collect_tuples(outputs["source_mixing"], "text")
    )
    assert mixed_word_count == pytest.approx(
        1.5 * sum(len(row[1].split()) for row in clean_rows), rel=0.01
    )
    assert row_multiset(outputs["sharding"], *docs.columns) == row_multiset(
        outputs["source_mixing"]
    )
    slot_counts = row_multiset(outputs["sharding"], "shard", "slot")
    assert set(slot_counts.values()) == {1} and {
        shard for shard, _ in slot_counts
    } == set(range(40))


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(spark, data_dir):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    id_counts = Counter((row[0],) for row in edge_case_rows())
    dropped = {
        "quality_rules": [1, 2, 3, 4, 9],
        "simhash_dedup": [2, 3, 6, 7],
        "decontamination": [],
        "sharding": [],
    }
    expected = {
        name: id_counts - Counter(zip(dropped_ids))
        for name, dropped_ids in dropped.items()
    }
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        if name == "source_mixing":
            # Small sources are upsampled to the 2x cap; texts with no words are kept once.
            copy_counts = row_multiset(
                result.where("doc_id IN (1, 2, 3, 4, 5, 6, 9)"), "doc_id"
            )
            assert copy_counts == Counter(zip([1, 2, 3] + [4, 5, 6, 9] * 2))
        else:
            assert row_multiset(result, "doc_id") == expected[name]
        assert result.columns == docs.columns or name == "sharding"
        assert (
            row_multiset(result.drop("shard", "slot")).keys()
            <= row_multiset(docs.drop("shard", "slot")).keys()
        )


def test_empty_input_produces_no_shards(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
