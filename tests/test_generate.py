"""Tests for synthetic data generation: exact row counts, expected distributions and deterministic output."""

import math
import uuid
from collections import Counter
from hashlib import md5
from pathlib import Path

import pytest

from tests.support import row_multiset, executed_plan, june, read_rows, collect_tuples
from tillbook.operators import generate
from tillbook.plans import seeding
from tillbook.schemas import FIELDS
from tillbook.session import overridden
from tillbook.sources.landing import LandingZone
from tillbook.sources.warehouse import Warehouse


def assert_proportions(values, expected):
    counts = Counter(values)
    assert set(counts) == set(expected)
    for value, share in expected.items():
        assert abs(counts[value] / len(values) - share) <= 5 * math.sqrt(
            share * (1 - share) / len(values)
        ), value


def make_messy_lines(spark, start_day, end_day, lines_per_day, **options):
    return generate.generate_messy_lines(
        generate.daily_volumes(spark, june(start_day), june(end_day), lines_per_day),
        **options,
    )


@pytest.mark.parametrize(
    ("lines", "copies"), [(0, 0), (1, 1), (99, 1), (400, 8), (600_049, 12_000)]
)
def test_line_and_duplicate_counts_are_exact(spark, lines, copies):
    histogram_df = (
        make_messy_lines(spark, 1, 1, lines)
        .groupBy(*FIELDS)
        .count()
        .groupBy("count")
        .agg({"order_id": "count"})
    )
    assert dict(collect_tuples(histogram_df)) == {
        frequency: count
        for frequency, count in {1: lines - copies, 2: copies}.items()
        if count
    }


def test_daily_lines_are_independent_of_date_range_and_partitioning(spark):
    single_day_rows = row_multiset(make_messy_lines(spark, 2, 2, 500))
    with overridden(spark, {"spark.sql.shuffle.partitions": 37}):
        assert (
            row_multiset(make_messy_lines(spark, 1, 3, 500).where("ds = '2026-06-02'"))
            == single_day_rows
        )
    assert (
        not row_multiset(make_messy_lines(spark, 2, 2, 500, seed=1)) & single_day_rows
    )


def test_order_id_is_hash_of_seed_day_and_line_number(spark):
    sales_df = generate.generate_sales(
        generate.daily_volumes(spark, june(1), june(1), 20), seed=7
    )
    for line_number, order_id in collect_tuples(sales_df, "line", "order_id"):
        digest = md5(f"7:20260601:{line_number}:order_id".encode()).hexdigest()
        assert order_id == str(
            uuid.UUID(f"{digest[:12]}4{digest[13:16]}a{digest[17:]}")
        )


def test_random_ordering_does_not_recompute_hash_in_sort(spark):
    (sort_node,) = [
        node
        for node in executed_plan(make_messy_lines(spark, 1, 1, 10)).splitlines()
        if "Sort [ds" in node
    ]
    assert "xxhash64" not in sort_node


def test_generate_range_randomizes_order_overwrites_days_and_skips_reversed_range(
    spark, tmp_path
):
    seeding.generate_range(spark, str(tmp_path / "reversed"), june(2), june(1))
    assert not (tmp_path / "reversed").exists()
    seeding.generate_range(spark, str(tmp_path), june(1), june(2), lines=1000)
    seeding.generate_range(spark, str(tmp_path), june(2), june(2), lines=100)
    assert row_multiset(LandingZone(spark, str(tmp_path)).read().lines, "ds") == {
        (june(1),): 1020,
        (june(2),): 102,
    }
    (file,) = Path(tmp_path, "ds=2026-06-01").glob("*.csv")
    records = file.read_text().splitlines()
    assert records[0].replace('"', "") == ",".join(FIELDS)
    assert (
        sum(previous == current for previous, current in zip(records, records[1:])) < 3
    )


def test_seeded_days_match_source_volumes_catalog_and_distributions(spark, medium_dir):
    seeded_rows = seeding.seed_date_range(spark, medium_dir).toArrow().to_pylist()
    source_counts = Counter(
        row["ds"] for row in read_rows(medium_dir, "raw_order_lines")
    )
    seeded_counts = Counter(row["ds"] for row in seeded_rows)
    assert len(seeded_counts) == (max(source_counts) - min(source_counts)).days + 1
    assert all(
        count == max(source_counts[day], 400) + max(source_counts[day], 400) // 50
        for day, count in seeded_counts.items()
    )

    catalog = {
        row["product"]: row["category"]
        for row in read_rows(medium_dir, "product_catalog")
    }
    categories = set(catalog.values())
    columns = {name: [row[name] for row in seeded_rows] for name in FIELDS}
    assert all(
        catalog[row["product"]] == row["category"]
        and row["order_date"] == str(row["ds"])
        for row in seeded_rows
    )
    assert all(uuid.UUID(order_id).version == 4 for order_id in columns["order_id"])
    assert all(columns["customer_name"])
    assert set(map(int, columns["customer_id"])) == set(range(1000, 1201))
    assert all(
        5 <= float(price) <= 500 and price[-3] == "."
        for price in columns["unit_price"]
        if price
    )
    assert_proportions(
        columns["region"], {None: 0.05, **dict.fromkeys(generate.REGIONS, 0.19)}
    )
    assert_proportions(
        columns["category"], dict.fromkeys(categories, 1 / len(categories))
    )
    assert_proportions(
        columns["quantity"],
        {"0": 0.05, "-1": 0.05, **{str(units): 0.9 / 8 for units in range(1, 9)}},
    )
    assert_proportions(
        columns["discount"],
        {"0": 3 / 7, **dict.fromkeys(["0.05", "0.1", "0.15", "0.2"], 1 / 7)},
    )
    assert_proportions(
        [price is None for price in columns["unit_price"]], {True: 0.03, False: 0.97}
    )


def test_seed_and_load_totals_match_expected_distributions(spark, medium_dir, tmp_path):
    daily_stats = seeding.seed_and_load_days(spark, medium_dir, str(tmp_path)).collect()
    source_counts = Counter(
        row["ds"] for row in read_rows(medium_dir, "raw_order_lines")
    )
    assert {day.ds: day.distinct_lines for day in daily_stats} == {
        day: max(count, 400) for day, count in source_counts.items()
    }
    for day in daily_stats:
        assert day.raw_lines == day.distinct_lines + day.distinct_lines // 50
        assert abs(day.orders - 0.873 * day.distinct_lines) <= 2 * math.sqrt(
            day.distinct_lines
        )
        assert abs(float(day.revenue) - 1055.09 * day.orders) <= 5200 * math.sqrt(
            day.orders
        )
        assert day.revenue == day.rollup_revenue == day.totals_revenue
    assert len(Warehouse(spark, str(tmp_path)).reports.partitions()) == 4


def test_large_catalog_is_sampled_uniformly(spark):
    catalog = generate.generate_catalog(spark, categories=3, products_each=50_000)
    sales_df = generate.generate_sales(
        generate.daily_volumes(spark, june(1), june(1), 6000), catalog
    )
    samples = collect_tuples(sales_df, "category", "product")
    assert all(
        product.startswith(f"Product {category[-1]}-") for category, product in samples
    )
    assert_proportions(
        [category for category, _ in samples],
        {f"Category {n}": 1 / 3 for n in (1, 2, 3)},
    )
    assert_proportions(
        [int(product.partition("-")[2]) > 25_000 for _, product in samples],
        {True: 0.5, False: 0.5},
    )
