"""Tests for per-source targets, length-tilted sampling rates, and rounding rates to copy counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows, table, with_conflicting_columns
from tests.support import row_multiset, read_rows, collect_tuples
from tillbook.llm import mixing


def reference_capped_allocation(sizes, weights, share, max_rate):
    """Allocate the budget by weight, capping sources that exceed max_rate and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = {
            name: max_rate * sizes[name]
            for name in uncapped
            if targets[name] > max_rate * sizes[name]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def rates_by_bisection(sizes, target, max_rate):
    """Return the sampling rate for each size, solving for the multiplier by bisection."""
    low, high = -5.0, 5.0
    for _ in range(100):
        mid = (low + high) / 2
        rates = {size: min(max_rate, math.exp(mid * size)) for size in sizes}
        low, high = (
            (low, mid)
            if sum(size * rates[size] for size in sizes) > target
            else (mid, high)
        )
    return rates


def reference_copy_counts(sizes, rates):
    """Yield (size, copies), longest first, rounding up when the carried word deficit exceeds half the size."""
    deficit = 0.0
    for size in sorted(sizes, reverse=True):
        whole, fraction = divmod(rates[size], 1)
        deficit += fraction * size
        is_rounded_up = fraction > 0 and deficit > size / 2
        deficit -= size * is_rounded_up
        yield size, int(whole) + is_rounded_up


@pytest.mark.parametrize("share", [0.4, 1.5])
def test_rates_and_copies_match_reference(spark, share):
    rng = random.Random(5)
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    counts = {"a": 400, "b": 300, "c": 200, "d": 30}
    sizes = {
        name: [rng.randint(1, 60) for _ in range(count)]
        for name, count in counts.items()
    }
    targets = reference_capped_allocation(
        {name: sum(doc_sizes) for name, doc_sizes in sizes.items()}, weights, share, 2
    )
    rates = {
        name: rates_by_bisection(doc_sizes, targets[name], 2)
        for name, doc_sizes in sizes.items()
    }
    expected = Counter(
        (name, *pair)
        for name, doc_sizes in sizes.items()
        for pair in reference_copy_counts(doc_sizes, rates[name])
    )

    rows = [
        ("w " * size, "en", name)
        for name, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    mixed = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs), mixing.MixConfig(share=share)
    ).collect()
    assert [row.rate for row in mixed] == pytest.approx(
        [rates[row.source][row.size] for row in mixed]
    )
    assert Counter((row.source, row.size, row.copies) for row in mixed) == expected


@pytest.mark.parametrize("ratio", [1e-6, 0.3, 1, 1.4, 1.999999])
def test_rates_meet_target_and_are_exponential_in_size_below_cap(ratio):
    sizes = np.array([20_000.0, 900, 300, 40, 1, 0])
    tokens = sizes * [1, 7, 50, 200, 3, 9]
    rates = mixing.solve_sampling_rates(tokens, sizes, ratio * tokens.sum(), 2)
    assert tokens @ rates == pytest.approx(ratio * tokens.sum(), rel=1e-9)
    assert rates == pytest.approx(
        np.exp(np.minimum(np.log(rates[4]) * sizes, np.log(2))), rel=1e-6
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = table(
        spark,
        [(name,) for name in ("b", None, "Z", "a", "😀", "\uff5e", "a")],
        "source string",
    )
    expected = {"Z": 5, "a": 2, "b": 1, "\uff5e": 5, "😀": 2, None: 1}
    assert dict(collect_tuples(mixing.assign_cyclic_weights(sources))) == expected


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 400, "e": 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 1, "e": 5}
    sizes_df = table(spark, sizes.items(), "source string, size long")
    weights_df = table(spark, weights.items(), "source string, weight int")
    actual = dict(
        collect_tuples(
            mixing.compute_source_targets(sizes_df, weights_df, 1.5, 2),
            "source",
            "target",
        )
    )
    assert actual == pytest.approx(reference_capped_allocation(sizes, weights, 1.5, 2))


def test_equal_size_documents_round_to_exact_share_and_unweighted_sources_are_dropped(
    spark,
):
    docs = documents(spark, [(i, "a b c d", "en", "xyz"[i % 3]) for i in range(300)])
    weights = table(spark, [("x", 3.0), ("y", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(
        docs, weights, mixing.MixConfig(share=0.6, tilt_by_length=False)
    )
    assert row_multiset(mixed, "source", "copies") == {
        ("x", 1): 65,
        ("x", 2): 35,
        ("y", 0): 55,
        ("y", 1): 45,
        ("z", 0): 100,
    }
    resampled = mixing.resample_sources(docs, weights, mixing.MixConfig(share=0.6))
    assert (
        row_multiset(resampled, "source") == {("x",): 135, ("y",): 45}
        and resampled.columns == docs.columns
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    mixed = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))
    assert row_multiset(mixed.drop(*mixing.MIX_COLUMNS)) == row_multiset(
        docs.drop(*mixing.MIX_COLUMNS)
    )
    assert set(
        collect_tuples(mixed.where(F.col("doc_id").isin(1, 2, 3)), "size", "copies")
    ) == {(0, 1)}
    assert {copies for (copies,) in collect_tuples(mixed, "copies")} <= {0, 1, 2}
    assert len(set(collect_tuples(mixed.where("doc_id = 7"), "copies"))) == 1


def test_rows_with_duplicate_ids_get_equal_and_deterministic_copy_counts(spark):
    docs = documents(
        spark, [(None if i % 3 == 0 else i, "a b c d") for i in range(900)]
    )
    first, second = (
        row_multiset(
            mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)),
            "doc_id",
            "copies",
        )
        for _ in "12"
    )
    assert first == second and first.total() == 900
    assert [count for (doc_id, _), count in first.items() if doc_id is None] == [300]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).collect() == []


def test_job_approximates_source_targets_and_is_deterministic(spark, medium_dir):
    sizes = Counter()
    for row in read_rows(medium_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = reference_capped_allocation(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    rows = mixing.entropy_balanced_mix(spark, medium_dir).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert sampled_words == pytest.approx(targets, rel=0.02)
    assert sorted(rows) == sorted(
        mixing.entropy_balanced_mix(spark, medium_dir).collect()
    )
