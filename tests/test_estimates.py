"""Tests for sketches, sampling and fuzzy matching against exact brute-force results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    row_multiset,
    fact,
    make_fact_df,
    make_df,
    june,
    read_rows,
    rewritten,
    list_partition_files,
    collect_tuples,
)
from tillbook.analytics import sketches
from tillbook.audits import catalog, feed, sampling
from tillbook.functions.dates import list_days
from tillbook.schemas import CATALOG, SALE_COLUMNS, TEXT, build_schema
from tillbook.sources.scratch import create_local_dataframe


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_per_period_are_exact_at_low_cardinality(spark, data_dir):
    customers = defaultdict(set)
    for row in read_rows(data_dir, "fact_sales"):
        if None not in (row["customer_id"], row["region"]):
            day = row["order_date"]
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                customers[*period, row["region"]].add(row["customer_id"])
    assert row_multiset(sketches.approx_distinct_customers(spark, data_dir)) == Counter(
        (*key, len(ids)) for key, ids in customers.items()
    )


def test_rolling_distinct_customers_are_exact_at_low_cardinality(spark, data_dir):
    customers_by_day = defaultdict(set)
    for row in read_rows(data_dir, "fact_sales"):
        customers_by_day[row["order_date"]].add(row["customer_id"])
    assert row_multiset(sketches.approx_rolling_customers(spark, data_dir)) == Counter(
        (
            day,
            window_days,
            len(
                set().union(
                    *[
                        customers_by_day.get(day - timedelta(offset), ())
                        for offset in range(window_days)
                    ]
                )
                - {None}
            ),
        )
        for day in list_days(min(customers_by_day), max(customers_by_day))
        for window_days in (7, 30, 90)
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, warehouse
):
    order_date = F.date_add(F.lit(june(1)), (F.col("id") % 3).cast("int")).alias(
        "order_date"
    )
    facts_df = spark.range(300_000).select(
        F.col("id").alias("customer_id"), F.lit("North").alias("region"), order_date
    )
    table = sketches.refresh_customer_sketches(warehouse, facts_df)
    estimates = row_multiset(sketches.estimate_customers_per_period(table.read()))
    for grain, _, _, customers in estimates:
        assert customers == pytest.approx(
            100_000 if grain == "day" else 300_000, rel=0.04
        )
    assert table.read().agg(F.max(F.length("sketch"))).first()[0] < 140_000

    files_before = list_partition_files(table.path)
    sketches.refresh_customer_sketches(
        warehouse, facts_df.union(facts_df).repartition(5), [june(2)]
    )
    assert rewritten(files_before, table.path) == {"2026-06-02"}
    assert (
        row_multiset(sketches.estimate_customers_per_period(table.read())) == estimates
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, odd_dir):
    rng = random.Random(9)
    rows = read_rows(odd_dir, "fact_sales")
    rows += [
        fact(category="Large", revenue=f"{rng.lognormvariate(5, 4) % 9e9:.2f}")
        for _ in range(30_000)
    ]
    groups = defaultdict(list)
    for row in rows:
        if row["revenue"] is not None:
            groups[row["order_date"].replace(day=1), row["category"]].append(
                row["revenue"]
            )
    result = collect_tuples(
        sketches.estimate_revenue_quantiles(make_fact_df(spark, rows).repartition(7))
    )
    assert {row[:2] for row in result} == set(groups)
    for month, category, orders, *quantiles in result:
        values = sorted(groups[month, category])
        assert orders == len(values)
        for fraction, value in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * orders + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * orders <= max_rank + tolerance
            )


def assert_heavy_keys(reported, lines):
    for field in feed.HEAVY_KEY_FIELDS:
        counts = Counter(by_hand.null_if_missing(row[field]) for row in lines)
        estimates = {
            value: estimate for name, value, estimate in reported if name == field
        }
        assert None not in estimates
        assert {
            value
            for value, count in counts.items()
            if value and count >= 0.01 * len(lines)
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert counts[value] >= 0.005 * len(lines)
            assert abs(estimate - counts[value]) <= 0.001 * len(lines)


def test_finds_heavy_keys_in_raw_feed(spark, data_dir):
    assert_heavy_keys(
        collect_tuples(feed.approx_heavy_keys(spark, data_dir)),
        read_rows(data_dir, "raw_order_lines"),
    )


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    customer_id = F.when(row_id % 3 == 1, row_id % 90).otherwise(row_id).cast("string")
    raw_df = spark.range(0, 200_000, 1, 300).select(
        F.when(row_id < 2000, "exactly one percent")
        .otherwise(row_id.cast("string"))
        .alias("order_id"),
        F.when(row_id % 3 == 0, "NULL").otherwise(customer_id).alias("customer_id"),
        (row_id % 100).cast("string").alias("product"),
    )
    assert_heavy_keys(
        collect_tuples(feed.find_heavy_keys(raw_df)), raw_df.toArrow().to_pylist()
    )


def test_sample_has_exact_size_per_stratum_and_ignores_row_order(spark, data_dir):
    rows = read_rows(data_dir, "fact_sales")
    sample = row_multiset(sampling.stratified_audit_sample(spark, data_dir))
    stratum_sizes = Counter(
        (row["order_date"].replace(day=1), row["region"]) for row in rows
    )
    sample_sizes = {
        stratum: min(max(math.ceil(size / 100), 5), size)
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(
        (row[1].replace(day=1), row[4], row[-1]) for row in sample.elements()
    ) == {
        (*stratum, size / sample_sizes[stratum]): sample_sizes[stratum]
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:-1] for row in sample.elements()) <= Counter(
        tuple(map(row.get, SALE_COLUMNS)) for row in rows
    )
    assert (
        row_multiset(
            sampling.draw_stratified_sample(
                make_fact_df(spark, rows[::-1]).repartition(5)
            )
        )
        == sample
    )
    assert (
        row_multiset(
            sampling.draw_stratified_sample(make_fact_df(spark, rows), margin=0)
        )
        == sample
    )


def test_duplicate_rows_are_sampled_with_same_probability_as_unique_rows(spark):
    order_id = F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).otherwise(
        "repeated"
    )
    constants = {name: F.lit(value) for name, value in fact().items()}
    facts_df = spark.range(750_000).withColumns({**constants, "order_id": order_id})
    sample = row_multiset(sampling.draw_stratified_sample(facts_df), "order_id")
    assert sample.total() == 7500
    assert abs(sample["repeated",] - 2500) < 5 * math.sqrt(7500 * 2 / 9)


def reference_nearest_match(name, catalog_names):
    def normalize(text):
        return "".join(
            char.lower() if char.isascii() else char for char in text.strip(" ")
        )

    distance, match = min(
        (by_hand.edit_distance(normalize(name), normalize(candidate)), candidate)
        for candidate in catalog_names
    )
    return (match, distance) if distance <= 2 else (None, None)


def test_fuzzy_match_finds_all_names_within_edit_distance_two(spark):
    rng = random.Random(10)

    def generate_names(count):
        return {
            "".join(rng.choices("aAb éÉ\U0001f4a1", k=rng.randrange(10)))
            for _ in range(count)
        }

    catalog_names = generate_names(40)
    names = generate_names(1500) | {"a" * 7000}
    matches_df = catalog.fuzzy_match_products(
        create_local_dataframe(spark, zip(names), build_schema(product=TEXT)),
        make_df(
            spark,
            [{"product": name, "category": "Any"} for name in catalog_names],
            CATALOG,
        ),
    )
    assert row_multiset(matches_df) == Counter(
        (name, *reference_nearest_match(name, catalog_names)) for name in names
    )


def test_matches_misspelled_products_to_catalog(spark, data_dir):
    catalog_names = {row["product"] for row in read_rows(data_dir, "product_catalog")}
    orders_by_product = Counter(
        row["product"] for row in read_rows(data_dir, "fact_sales")
    )
    assert row_multiset(catalog.match_products_to_catalog(spark, data_dir)) == Counter(
        (name, orders, *reference_nearest_match(name, catalog_names))
        for name, orders in orders_by_product.items()
        if name not in {*catalog_names, None}
    )
