"""Tests for best-fit bin packing against a per-item reference, and for the resulting shards."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows, table, with_conflicting_columns
from tests.support import row_multiset, read_rows, collect_tuples
from tillbook.llm import best_fit
from tillbook.llm.sharding import best_fit_shards, pack_shards, write_shards
from tillbook.session import overridden


def reference_best_fit(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        bin_id = min(candidates)[1] if candidates else len(free_space) - 1
        free_space[bin_id] -= size
        assignments.append(bin_id)
    return assignments


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(20))
def test_run_length_packing_matches_per_item_reference(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice((5, 40, 130))) for _ in range(400)]
    runs = best_fit.best_fit_decreasing(list(Counter(sizes).items()), 100)
    assert [run.number for run in runs for _ in range(run.items)] == reference_best_fit(
        sizes, 100
    )


def test_packing_cost_does_not_grow_with_item_count():
    runs = best_fit.best_fit_decreasing([(7, 10**12), (3, 10**12)], 2 * 10**9)
    assert len({run.number for run in runs}) == 5001 and len(runs) < 10_000


def test_bins_inserted_in_sorted_order_do_not_exceed_recursion_limit():
    assert (
        len(
            best_fit.best_fit_decreasing(
                [(size, 1) for size in range(6000, 10_000)], 10_000
            )
        )
        == 4000
    )


def test_fixed_bin_count_is_balanced_despite_oversized_item():
    histogram = [(1000, 1), (10, 31)]
    loads = Counter()
    for run in best_fit.best_fit_decreasing(
        histogram, best_fit.balanced_capacity(histogram, 4), 4
    ):
        loads[run.number] += run.items
    assert sorted(loads.values()) == [1, 10, 10, 11]


def test_packing_by_capacity_uses_fewest_best_fit_shards(spark):
    sizes = [6, 6, 5, 5, 4, 4, 3, 3, 2, 2, 14]
    df = table(spark, list(enumerate(sizes)), "doc_id long, weight long")
    packed = pack_shards(df, capacity=10, size=F.col("weight"), group=F.col("doc_id"))
    assert sorted(
        load for _, load in collect_tuples(packed.groupBy("shard").sum("weight"))
    ) == [10, 10, 10, 10, 14]


def test_unrounded_sizes_fill_shard_to_exact_capacity(spark):
    df = table(spark, [(1, 600_001), (2, 399_999)], "doc_id long, weight long")
    for size_bits, expected_shards in ((63, 1), (13, 2)):
        packed = pack_shards(
            df,
            capacity=10**6,
            size=F.col("weight"),
            group=F.col("doc_id"),
            size_bits=size_bits,
        )
        assert len(row_multiset(packed, "shard")) == expected_shards


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    packed = pack_shards(docs, shards=4)
    assert row_multiset(packed.drop("shard", "slot")) == row_multiset(
        docs.drop("shard", "slot")
    )
    assert_contiguous_slots(collect_tuples(packed, "shard", "slot"))
    assert len(set(collect_tuples(packed, "text", "shard"))) == len(
        set(collect_tuples(packed, "text"))
    )
    write_shards(packed.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_slot_assignment_for_skewed_key_is_spread_across_tasks(spark):
    hot_key_count = 30_000
    key = F.when(F.col("id") >= hot_key_count, F.floor(F.col("id") / 2))
    docs = spark.range(3 * hot_key_count).select(
        key.alias("doc_id"), key.cast("string").alias("text"), "id"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_tuples(
            pack_shards(docs, shards=4).select(
                "id", "shard", "slot", F.spark_partition_id()
            )
        )
    assert sorted(row_id for row_id, *_ in rows) == list(range(3 * hot_key_count))
    assert_contiguous_slots((shard, slot) for _, shard, slot, _ in rows)
    shards, slots, partition_ids = zip(
        *[assignment for row_id, *assignment in rows if row_id < hot_key_count]
    )
    assert len(set(shards)) == 1 and max(slots) - min(slots) == hot_key_count - 1
    assert max(Counter(partition_ids).values()) < 0.75 * hot_key_count


def test_empty_input_returns_no_rows_and_missing_limit_raises(spark):
    assert pack_shards(documents(spark, []), shards=40).collect() == []
    with pytest.raises(ValueError):
        pack_shards(documents(spark, []))


def test_job_produces_forty_balanced_shards(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    rows = best_fit_shards(spark, medium_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert_contiguous_slots((row.shard, row.slot) for row in rows)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    assert len(loads) == 40 and max(loads.values()) < 1.01 * min(loads.values())
